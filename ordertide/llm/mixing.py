"""Mix sources to target weights using Pareto order sampling.

Every document in a source first gets the same number of guaranteed copies, based on the source's
target. To fill the remainder, documents are ranked by random odds divided by their inclusion odds,
and the first in that order get one extra copy. The sample size is a fixed word count, not a random
one: sampling stops at the document that brings the source closest to its target.

Only a few numeric features per document are ranked, and range partitioning spreads a skewed source
over many tasks. The result is one cutoff per source, applied without having to sort the texts.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.frames import null_safe_join, union_by_name
from ordertide.llm.arrays import count_distinct
from ordertide.llm.batches import build_struct_array, batched_text_udf
from ordertide.llm.tables import (
    StagingTables,
    uniform_draw,
    unique_column_name,
    with_struct_fields,
)
from ordertide.llm.words import Words
from ordertide.operators.ranking import with_row_number, running_totals
from ordertide.operators.skew import broadcast_if_small

Weights = Mapping[str | None, float] | Sequence[float]

_ODDS_RANGE = (1e-9, 1e9)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``doc_id``, ``source``, ``text`` row the mix includes.

    The budget is ``budget_share`` times the total word count, split across sources by ``weights``:
    either a mapping (unlisted sources get 0) or a sequence assigned round-robin to sources in code
    point order, nulls last. Each target is capped at ``max_copies`` times the source's word count,
    and the excess is redistributed to the other sources. ``preference`` scales a document's odds
    of an extra copy. It defaults to the distinct word ratio, so repetitive text is rarely upsampled.

    Adds or replaces ``size`` (word count), ``source_size``, ``target`` and ``copies``. A source
    misses its target by at most half its largest document. A null source is treated like any other,
    and null ids are allowed. Texts without words get no copies. Rows with the same id and text tie
    and are sampled together as one larger document. Empty input returns an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_copies < 1
    ):
        raise ValueError(
            "give weights and a budget that are not negative, and allow one copy"
        )
    features_col = unique_column_name(docs, "measured")
    plan_col = unique_column_name(docs, "plan")
    rows = docs.withColumn(features_col, _sampling_features(preference, seed))
    with StagingTables(docs.sparkSession) as staging:
        doc_features = staging.stage(rows.select("source", f"{features_col}.*"))
        quotas = staging.stage(
            _compute_quotas(doc_features, weights, budget_share, max_copies)
        )
        cutoffs = _cutoffs(doc_features, quotas)
        plans = staging.keep(null_safe_join(quotas, cutoffs, ["source"], "left"))
    plan_structs = broadcast_if_small(plans).select(F.struct("*").alias(plan_col))
    features = F.col(features_col)
    plan = F.col(plan_col)
    is_sampled = F.coalesce(
        _pareto_rank(features, plan) <= plan["cutoff"], F.lit(False)
    )
    copies = F.when(
        features["size"] > 0, plan["whole_copies"] + is_sampled.cast("int")
    ).otherwise(0)
    fields = F.struct(
        features["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        copies.alias("copies"),
    )
    joined = rows.join(plan_structs, F.col("source").eqNullSafe(plan["source"]))
    return with_struct_fields(joined, fields).drop(features_col, plan_col)


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy_no``."""
    sampled = mixed.filter(F.col("copies") > 0)
    return sampled.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))


def _sampling_features(preference: Column | None, seed: int) -> Column:
    """Build a struct of a document's ``size``, ``preference`` and random ``draw``."""
    word_stats = batched_text_udf(
        _count_words, "struct<size: bigint, variety: double>"
    )("text")
    raw_preference = (
        word_stats["variety"] if preference is None else preference.cast("double")
    )
    lower, upper = map(F.lit, _ODDS_RANGE)
    return F.struct(
        word_stats["size"].alias("size"),
        F.least(F.greatest(F.nanvl(raw_preference, lower), lower), upper).alias(
            "preference"
        ),
        uniform_draw(seed, "doc_id", "text").alias("draw"),
    )


def _count_words(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    _, _, offsets = count_distinct(words.hashes(), words.offsets)
    return build_struct_array(
        size=words.counts, variety=np.diff(offsets) / np.maximum(words.counts, 1)
    )


def _compute_quotas(
    doc_features: DataFrame, weights: Weights, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole_copies`` and a word ``remainder``."""
    source_stats = doc_features.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("preference").alias("top_preference")
    )
    size = F.col("source_size")
    weight = F.col("weight")
    target = F.col("target")
    # Water-filling: sources reach their caps in this order as the words per unit of weight rise.
    cap_order = [F.try_divide(size, weight).asc_nulls_last(), F.col("source")]
    ranked = running_totals(
        _with_source_weights(source_stats, weights),
        cap_order,
        {"words": size, "weights": weight},
    )
    # Assuming only the preceding sources are capped gives a lower bound on that rate; take the max.
    remaining_budget = budget_share * F.col("all_words") - max_copies * (
        F.col("words") - size
    )
    remaining_weight = F.col("all_weights") - F.col("weights") + weight
    words_per_weight = (
        ranked.filter(weight > 0)
        .agg(F.max(F.try_divide(remaining_budget, remaining_weight)))
        .scalar()
    )
    targets = ranked.select(
        *source_stats.columns,
        F.least(
            max_copies * size, weight * F.coalesce(words_per_weight, F.lit(0.0))
        ).alias("target"),
    )
    whole_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return targets.withColumns(
        {"whole_copies": whole_copies, "remainder": target - whole_copies * size}
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        schema = pa.schema({"source": pa.string(), "weight": pa.float64()})
        weight_lookup = pa.table([list(weights), list(weights.values())], schema=schema)
        weight_lookup = sources.sparkSession.createDataFrame(weight_lookup)
        return null_safe_join(sources, weight_lookup, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "turn")
    return numbered.withColumn(
        "weight", F.get(weight_array, (F.col("turn") % len(weights)).cast("int"))
    )


def _pareto_rank(features: Column, quota: Column) -> Column:
    """Divide random odds by inclusion odds (the source's remainder odds, scaled by preference)."""
    source_odds = F.try_divide(
        quota["remainder"], quota["source_size"] - quota["remainder"]
    )
    inclusion_odds = source_odds * features["preference"] / quota["top_preference"]
    return F.try_divide(features["draw"] / (1 - features["draw"]), inclusion_odds)


def _cutoffs(doc_features: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the highest sampled Pareto rank for each source that samples any documents."""
    active_quotas = quotas.filter(F.col("remainder") > 0)
    rank = _pareto_rank(F.struct(*doc_features.columns), F.struct(*quotas.columns))
    ranked = (
        null_safe_join(doc_features, active_quotas, ["source"])
        .groupBy("source", "remainder", rank.alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    # A trailing row subtracts each source's word count, resetting the running total to zero.
    reset_rows = active_quotas.select("source", (-F.col("source_size")).alias("size"))
    order = [F.col("source"), F.asc_nulls_last("rank")]
    cumulative = running_totals(
        union_by_name(ranked, reset_rows), order, {"words": F.col("size")}
    )
    sampled = cumulative.filter(
        F.col("words") - F.col("size") / 2 <= F.col("remainder")
    )
    return sampled.groupBy("source").agg(F.max("rank").alias("cutoff"))
