"""Feature drift detection between recent orders and the models' training history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.models.lateness import with_size_class
from ordertide.models.splits import in_latest_months
from ordertide.operators.totals import filter_dated

INPUTS = (
    "market",
    "country",
    "ship_mode",
    "product_type",
    "size_class",
    "stockout_risk_tier",
)

# Conventional population stability index (PSI) thresholds: monitor above the first, retrain above
# the second.
SHIFTING_INDEX, SHIFTED_INDEX = 0.1, 0.25


def input_drift(
    lines_df: DataFrame, features: Sequence[str] = INPUTS, recent_months: int = 6
) -> DataFrame:
    """Compute each feature's PSI between the latest months and all earlier months.

    A pseudocount of 0.5 is added to every level in both periods, which keeps the PSI finite when
    a level occurs in only one. The PSI and verdict are null if there are no earlier months.
    """
    dated_df = with_size_class(filter_dated(lines_df))
    is_recent = in_latest_months(dated_df, recent_months)
    cells_df = dated_df.groupBy(*features).agg(
        F.count_if(is_recent).alias("recent"), F.count_if(~is_recent).alias("earlier")
    )
    level_counts_df = (
        cells_df.withColumns({name: F.col(name).cast("string") for name in features})
        .unpivot(["recent", "earlier"], list(features), "feature", "level")
        .groupBy("feature", "level")
        .agg(F.sum("recent").alias("recent"), F.sum("earlier").alias("earlier"))
    )
    # PSI is the difference between the two periods' weighted means of the log count ratio. The
    # period sizes cancel out, so the counts need not be normalized by per-feature totals.
    recent = F.col("recent") + 0.5
    earlier = F.col("earlier") + 0.5
    mean_log_ratios = [
        F.sum(weight * F.log(recent / earlier)) / F.sum(weight)
        for weight in (recent, earlier)
    ]
    psi_df = level_counts_df.groupBy("feature").agg(
        F.count("*").alias("level_count"),
        F.expr("count_if(earlier = 0) AS new_levels"),
        F.when(F.sum("earlier") > 0, mean_log_ratios[0] - mean_log_ratios[1]).alias(
            "stability_index"
        ),
    )
    psi = F.col("stability_index")
    verdict = (
        F.when(psi > SHIFTED_INDEX, "shifted")
        .when(psi > SHIFTING_INDEX, "shifting")
        .when(psi.isNotNull(), "stable")
    )
    return psi_df.withColumn("verdict", verdict)
