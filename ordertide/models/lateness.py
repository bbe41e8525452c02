"""Predict an order line's late delivery probability at order time."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.frames import null_safe_join
from ordertide.functions.numbers import zero_if_null
from ordertide.models.splits import in_latest_months, hash_bucket, with_sampling_hash
from ordertide.operators.skew import broadcast_if_small
from ordertide.operators.totals import filter_shipped
from ordertide.sources.scratch import checkpoint_frame

# All features are known when the order is placed.
FEATURES = [
    "market",
    "country",
    "ship_mode",
    "product_type",
    "order_month",
    "size_class",
]

# Prior weight, in order lines, for smoothing each level's late rate toward the overall rate.
PRIOR_LINES = 2

FOLDS = 4


def predict_lateness(lines_df: DataFrame, test_months: int = 6) -> DataFrame:
    """Train on earlier months and predict ``late_probability`` for lines in the latest months.

    All six features are target encoded, regardless of cardinality, as the difference between a
    level's log-odds of lateness and the overall log-odds. Unseen levels are encoded as 0. A
    logistic regression is then fitted on counts per feature combination, using out-of-fold
    encodings so that high-cardinality features gain no weight from target leakage.
    """
    shipped_df = with_size_class(filter_shipped(lines_df))
    is_test = in_latest_months(shipped_df, test_months)
    feature_cols = [F.col(name).cast("string") for name in FEATURES]
    train_df, test_df = (
        shipped_df.filter(condition).select(
            "line_id", "is_late_delivery", *feature_cols
        )
        for condition in (~is_test, is_test)
    )
    cells_df = checkpoint_frame(
        with_sampling_hash(train_df)
        .groupBy(*FEATURES, hash_bucket("fold", FOLDS).cast("int").alias("fold"))
        .agg(F.count("*").alias("lines"), F.sum("is_late_delivery").alias("late"))
    )
    fold_totals = cells_df.groupBy("fold").sum("lines", "late").collect()
    if not fold_totals:
        return test_df.selectExpr(
            "line_id", "is_late_delivery", "double(NULL) AS late_probability"
        )

    encodings_df = broadcast_if_small(
        checkpoint_frame(_fit_target_encodings(cells_df, fold_totals))
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="lines",
        predictionCol="late_probability",
        regParam=1 / sum(line_count for _, line_count, _ in fold_totals),
        tol=1e-2,
    ).fit(
        checkpoint_frame(
            _apply_target_encodings(cells_df, encodings_df).selectExpr(
                "features", "late / lines AS label", "lines"
            )
        )
    )
    predictions_df = model.transform(
        _apply_target_encodings(test_df.withColumn("fold", F.lit(FOLDS)), encodings_df)
    )
    return predictions_df.select("line_id", "is_late_delivery", "late_probability")


def with_size_class(lines_df: DataFrame) -> DataFrame:
    """Add ``size_class``, a base-4 log bucket of quantity that is 0 for up to three units."""
    return lines_df.withColumn(
        "size_class", F.expr("floor(log(4, greatest(quantity, 1) + 0.5D))")
    )


def _fit_target_encodings(
    cells_df: DataFrame, fold_totals: list[tuple[int, int, int]]
) -> DataFrame:
    """Compute ``codes`` per feature level: each out-of-fold encoding, then one over all folds."""

    def encode_out_of_fold(fold: int) -> Column:
        other_folds = [counts for fold_id, *counts in fold_totals if fold_id != fold]
        prior = (sum(late_count for _, late_count in other_folds) + 0.5) / (
            sum(line_count for line_count, _ in other_folds) + 1
        )
        late_count, line_count = (
            F.expr(f"sum(if(fold = {fold}, 0, {name}))") for name in ("late", "lines")
        )
        odds = (late_count + PRIOR_LINES * prior) / (
            line_count - late_count + PRIOR_LINES * (1 - prior)
        )
        return F.log(odds * (1 - prior) / prior)

    unpivoted_df = cells_df.unpivot(
        ["fold", "lines", "late"], FEATURES, "feature", "level"
    )
    encodings = F.array(*map(encode_out_of_fold, range(FOLDS + 1)))
    return unpivoted_df.groupBy("feature", "level").agg(encodings.alias("codes"))


def _apply_target_encodings(df: DataFrame, encodings_df: DataFrame) -> DataFrame:
    """Replace each feature with its encoding for the row's ``fold`` and add a feature vector."""
    for name in FEATURES:
        lookup_df = encodings_df.filter(F.col("feature") == name).select(
            F.col("level").alias(name), "codes"
        )
        joined_df = null_safe_join(df, lookup_df, [name], "left")
        df = joined_df.withColumn(name, zero_if_null(F.get("codes", "fold"))).drop(
            "codes"
        )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)
