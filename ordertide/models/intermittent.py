"""Intermittent demand forecasts for long-tail SKUs that have months with no sales.

A linear trend fits a mostly zero series poorly. The Teunter-Syntetos-Babai (TSB, 2011) method
smooths the monthly demand probability and the demand size separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.demand import monthly_demand


def intermittent_forecast(
    lines_df: DataFrame, chance_gain: float = 0.1, size_gain: float = 0.1
) -> DataFrame:
    """Forecast each SKU's demand probability, demand size and expected units for next month.

    Probability and size are initialized to the SKU's averages. Probability is updated every month
    since the first sale, so it decays when a SKU stops selling; size is updated only in months
    with demand. Smoothing is computed as a weighted sum, so the series needs no zero-filling.
    """
    recency_window = Window.partitionBy("sku_id").orderBy("age")
    later_demands = F.row_number().over(recency_window) - 1
    month_count = F.max("age") + 1
    demand_months = F.count("*")
    probability = _exponential_smoothing(
        F.lit(1), "age", demand_months / month_count, month_count, chance_gain
    )
    demand_size = _exponential_smoothing(
        F.col("units"), "later_demands", F.avg("units"), demand_months, size_gain
    )
    return (
        monthly_demand(lines_df)
        .withColumn("later_demands", later_demands)
        .groupBy("sku_id")
        .agg(
            month_count.alias("month_count"),
            demand_months.alias("demand_months"),
            probability.alias("demand_chance"),
            demand_size.alias("units_per_demand"),
            (probability * demand_size).alias("forecast_units"),
        )
    )


def _exponential_smoothing(
    value: Column, lag_col: str, initial: Column, num_steps: Column, alpha: float
) -> Column:
    """Build an aggregate for the smoothed value after ``num_steps`` updates from ``initial``."""
    return initial * F.pow(1 - alpha, num_steps) + F.sum(
        alpha * value * F.pow(1 - alpha, lag_col)
    )
