"""An MLlib random forest whose training cost does not grow with the number of order lines.

The features are discrete, so even a trillion lines have only a few thousand combinations.
Regression tree splits depend only on counts and label sums, which aggregation preserves. Lines
are therefore pre-aggregated into weighted rows (cells) in one pass, and the trees train on those.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import from_cents, sum_cents
from ordertide.models.splits import SEED, repartition_deterministically, hash_bucket
from ordertide.sources import files
from ordertide.sources.scratch import checkpoint_frame

# Hash buckets per feature combination. Trees bootstrap cells, so bucketing gives each tree its own
# resample of a combination's lines, with only about a 1 in 3,000 chance of missing all of them.
BAGS = 8

# Enough bins to split between any two of the 53 weeks.
BINS = 64


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. ``feature_subset`` is MLlib's ``featureSubsetStrategy``."""

    trees: int = 100
    max_depth: int = 8
    feature_subset: str = "all"
    seed: int = SEED


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. ``model`` is ``None`` if the training set was empty."""

    model: RandomForestRegressionModel | None
    features: list[str]
    label_range: tuple[float | None, float | None]

    @classmethod
    def fit(
        cls,
        cells_df: DataFrame,
        features: Sequence[str],
        params: ForestParams = ForestParams(),
    ) -> "Forest":
        """Train a forest deterministically on the output of ``aggregate_to_cells``."""
        cell_count, *label_range = cells_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if not cell_count:
            return cls(None, list(features), (None, None))
        keys = [
            name
            for name in cells_df.columns
            if name not in ("split", "lines", "label", "scatter")
        ]
        regressor = RandomForestRegressor(
            weightCol="lines",
            numTrees=params.trees,
            maxDepth=params.max_depth,
            maxBins=BINS,
            featureSubsetStrategy=params.feature_subset,
            seed=params.seed,
        )
        model = regressor.fit(
            _assemble_features(
                repartition_deterministically(cells_df, keys, cell_count), features
            )
        )
        return cls(model, list(features), tuple(label_range))

    @classmethod
    def load(
        cls,
        path: str | None,
        features: Sequence[str],
        label_range: tuple = (None, None),
    ) -> "Forest":
        """Load a forest from a path returned by ``save``, given its training ``features``."""
        model = RandomForestRegressionModel.load(path) if path else None
        return cls(model, list(features), label_range)

    def save(self, base_dir: str) -> str | None:
        """Save the model under ``base_dir`` and return its unique path, or ``None`` if no model."""
        if self.model is None:
            return None
        path = files.join(base_dir, "models", uuid.uuid4().hex)
        self.model.save(path)
        return path

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the training label range; null if there is no model."""
        if self.model is None:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        min_label, max_label = map(F.lit, self.label_range)
        scored_df = self.model.transform(_assemble_features(df, self.features)).drop(
            "features"
        )
        return scored_df.withColumn(
            "prediction", F.least(F.greatest("prediction", min_label), max_label)
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances (shares of variance reduction), rounded to four decimals."""
        if self.model is None:
            return dict.fromkeys(self.features, 0.0)
        scores = self.model.featureImportances.toArray()
        return {
            name: round(float(score), 4) for name, score in zip(self.features, scores)
        }


def aggregate_to_cells(
    df: DataFrame, features: Sequence[str], bags: int = BAGS
) -> DataFrame:
    """Aggregate rows into one cell per feature combination, ``split`` and ``bag``.

    ``lines`` is the row count, ``label`` the mean label and ``scatter`` the within-cell sum of
    squares, which is irreducible error.
    """
    cells_df = df.groupBy(
        *features, "split", hash_bucket("bag", bags).alias("bag")
    ).agg(
        F.count("*").alias("lines"),
        (from_cents(sum_cents(df, "label")) / F.count("*")).alias("label"),
        F.expr("var_pop(double(label)) * count(*) AS scatter"),
    )
    return checkpoint_frame(cells_df)


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
