"""Logistics queries for shipping delays, order fulfilment and customer impact."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import delivery, fulfilment
from ordertide.plans.inputs import load_order_history, load_order_lines


def lane_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay percentiles per destination and shipping mode."""
    return delivery.lane_delay_percentiles(load_order_lines(spark, data_dir))


def time_to_ship_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative shipping probability by day per market and mode, including open lines."""
    return fulfilment.time_to_ship(load_order_history(spark, data_dir))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order-level on-time in-full (OTIF) rate per month and market."""
    return fulfilment.order_fulfilment(load_order_lines(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, value and age of unshipped lines per market at each month end."""
    return fulfilment.backlog_aging(load_order_history(spark, data_dir))


def customer_delivery_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's late-order frequency and streaks of consecutive late orders."""
    return delivery.customer_timeline(load_order_lines(spark, data_dir))


def repeat_orders_after_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 90-day repeat purchase rates after late and on-time orders."""
    return delivery.repeat_rates(load_order_lines(spark, data_dir))
