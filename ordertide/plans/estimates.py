"""Single-pass, sketch-based estimates of quantiles, distinct counts and frequent SKUs."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import sketches
from ordertide.plans.inputs import load_order_history, load_order_lines


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper margin quantiles per category and month."""
    return sketches.margin_quantiles(load_order_lines(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and SKU counts per month, per year and overall."""
    return sketches.distinct_counts(load_order_history(spark, data_dir))


def approx_frequent_late_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that account for at least 0.5% of all late lines."""
    return sketches.frequent_late_skus(load_order_lines(spark, data_dir))
