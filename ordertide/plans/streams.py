"""Streaming queries that process all available feed data and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.numbers import decimals_as_doubles
from ordertide.sources.feeds import feed_path
from ordertide.sources.scratch import new_scratch_path
from ordertide.streaming import change_feed, ingest, monitors


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export's records into a typed, deduplicated table."""
    source_path = feed_path(data_dir, "order_csv")
    return ingest.ingest_csv_lines(
        spark, source_path, new_scratch_path(spark, "stream")
    )


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate monthly sales, units and late lines per market."""
    history_path = feed_path(data_dir, "order_history")
    return monitors.track_monthly_sales(
        spark, history_path, new_scratch_path(spark, "stream")
    )


def stream_late_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each seven-day window in which a market misses the late-delivery target."""
    history_path = feed_path(data_dir, "order_history")
    return monitors.watch_late_rates(
        spark, history_path, new_scratch_path(spark, "stream")
    )


def stream_latest_line_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of each changed line from an out-of-order change feed."""
    updates_path = feed_path(data_dir, "order_updates")
    latest_states = change_feed.track_line_states(
        spark, updates_path, new_scratch_path(spark, "stream")
    )
    return decimals_as_doubles(latest_states)


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming update's stock-out risk, using the order history as the baseline."""
    updates_path = feed_path(data_dir, "order_updates")
    history_path = feed_path(data_dir, "order_history")
    return change_feed.score_updates(
        spark, updates_path, history_path, new_scratch_path(spark, "stream")
    )
