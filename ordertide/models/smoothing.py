"""Holt's exponential smoothing of monthly units per SKU, computed as a weighted sum.

The recurrence is linear, so a month's weight in the final level and trend depends only on its
age. Weights are computed once per month, and months without sales contribute nothing. This
avoids collecting, sorting or zero-filling each SKU's series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number
from ordertide.functions.numbers import as_double, zero_if_null
from ordertide.operators.totals import filter_dated, month_axis


def smoothed_demand(
    lines_df: DataFrame, alpha: float = 0.3, beta: float = 0.1
) -> DataFrame:
    """Return each SKU's smoothed units for the table's last month and its next-month forecast.

    The level is initialized to the units in the SKU's first month and the trend to zero.
    ``alpha`` and ``beta`` are the smoothing factors for level and trend, respectively.
    """

    def apply_zero_demand_step(state: Column, _: Column) -> Column:
        level = (1 - alpha) * (state["level"] + state["trend"])
        trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
        return _state_struct(level, trend)

    def decay_state(level: float, trend: float) -> Column:
        initial_state = _state_struct(F.lit(float(level)), F.lit(float(trend)))
        return F.aggregate(
            F.array_repeat(F.lit(0), "age"), initial_state, apply_zero_demand_step
        )

    ages_df = month_axis(lines_df).selectExpr(
        "posexplode(reverse(months)) AS (age, month)"
    )
    weights_df = ages_df.select(
        "*",
        decay_state(1, 0).alias("as_first"),
        decay_state(alpha, alpha * beta).alias("as_later"),
    )
    units = as_double(zero_if_null("quantity"))

    def aggregate_component(component: str) -> Column:
        initial_weight = F.col("as_first")[component]
        update_weight = F.col("as_later")[component]
        return F.sum(units * update_weight) + F.max_by(
            units * (initial_weight - update_weight), "age"
        )

    return (
        filter_dated(lines_df)
        .filter("sku_id IS NOT NULL")
        .groupBy("sku_id", month_number().alias("month"))
        .agg(F.sum("quantity").alias("quantity"))
        .join(F.broadcast(weights_df), "month", "left")
        .groupBy("sku_id")
        .agg(
            (F.max("age") + 1).cast("long").alias("month_count"),
            aggregate_component("level").alias("level_units"),
            (aggregate_component("level") + aggregate_component("trend")).alias(
                "forecast_units"
            ),
        )
    )


def _state_struct(level: Column, trend: Column) -> Column:
    return F.struct(level.alias("level"), trend.alias("trend"))
