"""A quality classifier using histogram gradient-boosted trees on document-level text statistics.

Features are computed on the executors. The model is trained on a bounded sample of labelled
documents, then scores every document in one pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import build_list_array, flatten_lists
from ordertide.llm.batches import batched_text_udf
from ordertide.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from ordertide.llm.tables import bounded_sample
from ordertide.llm.text_statistics import text_statistics

MAX_TRAINING_ROWS = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a model to predict ``labels.quality`` from document ``text``, joined on ``doc_id``.

    At most ``max_training_rows`` labels are sampled by id hash, which bounds both the broadcast and
    the collect. Labels with a null id or a value other than 0 or 1 are ignored, and rows are
    deduplicated. A model trained without labels scores 0.5 for any text that has words.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double"))
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sampled_labels = bounded_sample(
        valid_labels, max_training_rows, "doc_id", valid_labels.count()
    ).distinct()
    statistics = batched_text_udf(_compute_feature_arrays, "array<double>")("text")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", statistics.alias("statistics"))
        .distinct()
        .orderBy("doc_id", "quality", "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    values, _ = flatten_lists(examples["statistics"].combine_chunks())
    features = values.reshape(len(examples), -1) if len(examples) else np.empty((0, 0))
    return fit_trees(features, examples["quality"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: BoostedTrees, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that a text is high quality.

    The score depends only on the text, which is never truncated, so identical texts score the same.
    Null texts and texts without words score 0. All rows and other columns pass through unchanged.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = text_statistics(texts)
        return pa.array(
            model.probabilities(_to_feature_matrix(statistics))
            * (statistics["words"] > 0)
        )

    return docs.withColumn("score", batched_text_udf(score_batch, "double")(text_col))


def _to_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(list(statistics.values()))


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    features = _to_feature_matrix(text_statistics(texts))
    return build_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )
