"""Streaming aggregations over order lines.

State holds one row per market and month, or market and day, regardless of input volume. That is
small enough to overwrite the output after every batch, which also removes stale rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number_of, period_label
from ordertide.functions.numbers import from_cents, zero_if_null, sum_cents
from ordertide.operators import delivery
from ordertide.operators.features import add_delivery
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.sources import feeds
from ordertide.sources.store import Table
from ordertide.streaming.runner import Pace, run_stream

MONTHLY_SALES = "monthly_sales"
LATE_RATE_ALERTS = "late_rate_alerts"


def track_monthly_sales(
    spark: SparkSession,
    history: str,
    output: str,
    pace: Pace = Pace(),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain and return a table of line, sales, unit and late totals per month and market."""
    lines_df = _read_order_lines_stream(spark, history, pace, policy)
    monthly_df = (
        lines_df.filter("order_date IS NOT NULL")
        .groupBy(month_number_of("order_date").alias("period"), "market")
        .agg(
            F.count("*").alias("line_count"),
            from_cents(sum_cents(lines_df, "sales")).alias("total_sales"),
            zero_if_null(F.sum("quantity")).alias("total_units"),
            F.sum("is_late_delivery").alias("late_count"),
        )
    )

    def format_period(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn("period", period_label(F.col("period")))

    return _publish_aggregates(monthly_df, format_period, output, MONTHLY_SALES, pace)


def watch_late_rates(
    spark: SparkSession,
    history: str,
    output: str,
    pace: Pace = Pace(),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain and return a table of weeks in which a market misses the late-delivery target.

    Weeks are seven-day windows that slide by one day. An alert is removed if later data brings
    the rate back within the target.
    """
    daily_df = delivery.daily_shipments(
        _read_order_lines_stream(spark, history, pace, policy)
    )
    build_alerts = partial(delivery.late_rate_alerts, target_pct=policy.late_target_pct)
    return _publish_aggregates(daily_df, build_alerts, output, LATE_RATE_ALERTS, pace)


def _read_order_lines_stream(
    spark: SparkSession, history: str, pace: Pace, policy: Policy
) -> DataFrame:
    lines_df = feeds.stream_feed(spark, history, "order_history", pace.batch_bytes)
    return add_delivery(lines_df, policy=policy)


def _publish_aggregates(
    totals_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    table_name: str,
    pace: Pace,
) -> DataFrame:
    table = Table(totals_df.sparkSession, output, table_name)

    def write_batch(running_totals_df: DataFrame, label: str) -> None:
        table.replace(transform(running_totals_df), label)
        table.discard_own_superseded()

    run_stream(totals_df, "complete", write_batch, output, table_name, pace)
    return table.read()
