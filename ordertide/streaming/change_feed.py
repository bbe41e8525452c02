"""Streaming jobs for the change feed, which may contain out-of-order and duplicate updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import changes, features
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.sources import feeds
from ordertide.sources.store import Table, Upsert
from ordertide.streaming.runner import Pace, make_append_writer, run_deduplicated_stream

LINE_STATES = "line_states"
SCORED_UPDATES = "scored_updates"
RISK_STATISTICS = "risk_statistics"

# Columns taken from each order line's latest update.
STATE_COLUMNS = (
    "update_id",
    "updated_at",
    "is_cancelled",
    "ship_date",
    "sales",
    "quantity",
    "delivery_delay_days",
)
_LATEST_STATE_UPSERT = Upsert(
    "line_id", newest_by=["updated_at", "update_id"], summed=["change_count"]
)


def track_line_states(
    spark: SparkSession, updates: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the latest state of each changed order line and return the resulting table.

    Rewriting the table on every batch would get more expensive as it grows. Instead, each batch
    writes only its changed lines, and parts are merged on read by ``line_id``. A completed run
    compacts the table into a single part that other tools can read directly.
    """
    updates_df = feeds.stream_feed(spark, updates, "order_updates", pace.batch_bytes)
    states_table = Table(spark, output, LINE_STATES, upsert=_LATEST_STATE_UPSERT)
    append_states = make_append_writer(states_table, pace)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        append_states(
            _LATEST_STATE_UPSERT.merged(batch_df.withColumn("change_count", F.lit(1))),
            label,
        )

    changes_df = features.add_delivery(updates_df).select("line_id", *STATE_COLUMNS)
    run_deduplicated_stream(
        changes_df, F.col("update_id"), upsert_batch, output, LINE_STATES, pace
    )
    if len(states_table.labels()) > 1:
        states_table.replace(states_table.read())
        states_table.discard_own_superseded()
    return states_table.read()


def score_updates(
    spark: SparkSession,
    updates: str,
    history: str,
    output: str,
    pace: Pace = Pace(),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append each update's stock-out risk, scored against order history, and return the table.

    Historical statistics are saved on the first run and reused on restart, so all scores share
    the same scale and the history is scanned only once.
    """
    updates_df = feeds.stream_feed(spark, updates, "order_updates", pace.batch_bytes)
    stats_table = Table(spark, output, RISK_STATISTICS)
    scores_table = Table(spark, output, SCORED_UPDATES)
    if not stats_table.exists():
        history_df = feeds.read_feed(spark, history, "order_history")
        stats_table.replace(features.risk_statistics(history_df))
    active_df = changes.filter_not_cancelled(updates_df).select(
        "update_id", "line_id", "sku_id", "sales", "quantity"
    )
    risk_stats = features.collect_risk_statistics(stats_table.read())
    scored_df = features.add_stockout_risk(
        active_df, policy=policy, scale=risk_stats
    ).drop("sales", "quantity")
    append_scores = make_append_writer(scores_table, pace)
    run_deduplicated_stream(
        scored_df, F.col("update_id"), append_scores, output, SCORED_UPDATES, pace
    )
    return scores_table.read()
