"""Apply the change data capture (CDC) feed of inserted, updated and cancelled order lines.

Each step is idempotent and independent of the order in which changes are delivered.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.frames import latest_per_key, union_by_name
from ordertide.functions.dates import month_number_of, period_label
from ordertide.functions.numbers import exact_sum, zero_if_null
from ordertide.operators.features import STANDARD_ROLES, add_delivery, add_late_flag
from ordertide.operators.ranking import with_lead
from ordertide.operators.star import SOURCE_COLUMNS, build_fact
from ordertide.policy import DEFAULT_POLICY, Policy

# All other fact columns are derived from these. The delay is used in place of the ship date.
_BASE_COLUMNS = (*SOURCE_COLUMNS, "delivery_delay_days")
_TOTAL = "decimal(32,2)"


def filter_not_cancelled(updates: DataFrame) -> DataFrame:
    """Drop cancellations, keeping the updates that contain a line's full new state."""
    return updates.filter(~F.col("is_cancelled"))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each line, breaking ties by highest ``update_id``."""
    return latest_per_key(updates, ["line_id"], "updated_at", "update_id")


def get_latest_upserts(updates: DataFrame) -> DataFrame:
    """Return the latest update for each line, unless that update is a cancellation."""
    return filter_not_cancelled(get_latest_updates(updates))


def merged_lines(fact: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_updates`` to the fact table's base columns.

    Derived columns are recomputed afterwards, which is cheaper than shuffling them.
    """
    unchanged = fact.select(*_BASE_COLUMNS).join(latest_updates, "line_id", "left_anti")
    return unchanged.unionByName(
        add_delivery(filter_not_cancelled(latest_updates)).select(*_BASE_COLUMNS)
    )


def recompute_features(merged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rebuild the fact table from the output of ``merged_lines``.

    Scores are relative to the whole table, so every line changes. Computing their statistics
    takes an extra scan of the amounts, so stage the input first.
    """
    roles = replace(STANDARD_ROLES, ship_date=None)
    return build_fact(add_late_flag(merged, policy), roles, policy)


def build_line_history(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each line, with versions valid in ``[valid_from, valid_to)``.

    The stored version has a null ``valid_from`` and ``update_id``, and the current version has a
    null ``valid_to``. A cancellation, or an update superseded at the same timestamp, closes the
    previous version without adding a new one.
    """
    deduped = updates.select(
        "update_id", "updated_at", "is_cancelled", *lines.columns
    ).distinct()
    updated = (
        filter_not_cancelled(with_lead(deduped, "line_id", ["updated_at", "update_id"]))
        .withColumns(
            {"valid_from": F.col("updated_at"), "valid_to": F.col("next.updated_at")}
        )
        .filter("valid_to IS NULL OR valid_to > valid_from")
    )
    first_updates = updates.groupBy("line_id").agg(
        F.min("updated_at").alias("valid_to")
    )
    stored = lines.join(first_updates, "line_id", "left")
    return union_by_name(stored, updated).select(
        *lines.columns, "update_id", "valid_from", "valid_to"
    )


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot from ``build_line_history``, for auditing past reports."""
    as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    return versions.filter(has_started & not_expired).drop(
        "update_id", "valid_from", "valid_to"
    )


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and sales by month and market, with equal before and after values."""
    return _with_restatement(
        _aggregate_monthly(lines.withColumn("lines", F.lit(1)), "before")
    )


def restate_totals(
    totals: DataFrame, lines: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply the change feed to the "after" columns in the ``monthly_totals`` of ``lines``.

    Only changed lines are aggregated: stored versions are subtracted and new versions are added.
    The delta is added to the "before" values, so replaying a feed is idempotent.
    """
    columns = ["order_date", "market"]
    retractions = lines.join(_changed_ids(updates), "line_id", "left_semi").select(
        *columns, (-F.col("sales")).alias("sales"), F.lit(-1).alias("lines")
    )
    upserts = get_latest_upserts(updates).select(
        *columns, "sales", F.lit(1).alias("lines")
    )
    baseline = totals.select("period", "market", "lines_before", "sales_before")
    unioned = union_by_name(
        baseline, _aggregate_monthly(retractions.unionByName(upserts), "change")
    )
    measures = ("lines_before", "sales_before", "lines_change", "sales_change")
    aggregated = unioned.groupBy("period", "market").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in measures]
    )
    return _with_restatement(aggregated).filter("lines_before > 0 OR lines_after > 0")


def _changed_ids(updates: DataFrame) -> DataFrame:
    return updates.select("line_id").distinct()


def _aggregate_monthly(lines: DataFrame, suffix: str) -> DataFrame:
    grouped = lines.filter(F.col("order_date").isNotNull()).groupBy(
        month_number_of("order_date").alias("period"), "market"
    )
    return grouped.agg(
        F.sum("lines").alias(f"lines_{suffix}"),
        zero_if_null(exact_sum(lines, "sales")).alias(f"sales_{suffix}"),
    ).withColumn("period", period_label(F.col("period")))


def _with_restatement(totals: DataFrame) -> DataFrame:
    has_deltas = "lines_change" in totals.columns
    lines_change = F.col("lines_change") if has_deltas else F.lit(0)
    sales_change = F.col("sales_change") if has_deltas else F.lit(0)
    return totals.select(
        "period",
        "market",
        "lines_before",
        (F.col("lines_before") + lines_change).alias("lines_after"),
        F.col("sales_before").cast(_TOTAL),
        (F.col("sales_before") + sales_change).cast(_TOTAL).alias("sales_after"),
        ((lines_change != 0) | (sales_change != 0)).alias("is_restated"),
    )
