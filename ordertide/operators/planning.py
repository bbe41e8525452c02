"""Compare demand with supply and with the sales plan, using feature-enriched order lines.

Window functions run over monthly totals, so partition size is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.frames import latest_per_key, union_by_name
from ordertide.functions.dates import month_number, month_number_of, period_label
from ordertide.functions.numbers import as_double, zero_if_null, percent, ratio
from ordertide.operators.ranking import with_lead
from ordertide.operators.reports import supply_status
from ordertide.operators.totals import (
    filter_dated,
    mean_delay,
    mean_score,
    aggregate_totals,
)
from ordertide.policy import DEFAULT_POLICY, Policy

PLAN_KEYS = ("year", "quarter", "category", "region")


def demand_vs_supply(lines: DataFrame) -> DataFrame:
    """Return units ordered, units shipped and cumulative backlog per category and month.

    Lines are aggregated by order month and ship month before unpivoting, so the table is scanned
    once and no order lines are duplicated.
    """
    order_ship_totals = (
        lines.filter("order_date IS NOT NULL AND quantity IS NOT NULL")
        .groupBy(
            F.col("product_type").alias("category"),
            month_number_of("order_date").alias("ordered_in"),
            month_number_of("ship_date").alias("shipped_in"),
        )
        .agg(F.sum("quantity").alias("units"))
    )
    unpivoted = order_ship_totals.unpivot(
        ["category", "units"], ["ordered_in", "shipped_in"], "side", "month"
    )

    def sum_units(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("units")).otherwise(0))

    monthly_totals = (
        unpivoted.filter(F.col("month").isNotNull())
        .groupBy("category", "month")
        .agg(
            sum_units("ordered_in").alias("units_ordered"),
            sum_units("shipped_in").alias("units_shipped"),
        )
        .withColumn("unit_gap", F.col("units_ordered") - F.col("units_shipped"))
    )
    backlog = F.sum("unit_gap").over(Window.partitionBy("category").orderBy("month"))
    return monthly_totals.select(
        "category",
        period_label(F.col("month")).alias("period"),
        "units_ordered",
        "units_shipped",
        "unit_gap",
        backlog.alias("backlog_units"),
    )


def actuals_vs_plan(lines: DataFrame, plan_entries: DataFrame) -> DataFrame:
    """Compare quarterly sales with the latest revision of each target, per category and market.

    Uses a union and aggregation instead of a join, which preserves quarters with only a plan or
    only orders and treats null keys as equal.
    """
    actual = zero_if_null(F.sum("actual"))
    planned = F.sum("planned")
    return (
        union_by_name(quarterly_actuals(lines), latest_targets(plan_entries))
        .groupBy(*PLAN_KEYS)
        .agg(
            as_double(actual).alias("actual_sales"),
            as_double(planned).alias("planned_sales"),
            as_double(actual - planned).alias("plan_variance"),
            percent(actual, planned).alias("attainment_pct"),
        )
    )


def plan_accuracy(
    lines: DataFrame, plan_entries: DataFrame, days_ahead: Sequence[int] = (60, 30, 0)
) -> DataFrame:
    """Measure the accuracy of each quarter's plan as of ``days_ahead`` days before it began.

    Later revisions are ignored because stock had already been ordered. ``bias_pct`` is the net
    excess of planned over actual sales. ``error_pct`` sums absolute errors across categories and
    markets so they cannot cancel out. Quarters without orders are excluded.
    """
    horizons = F.explode(F.lit(list(days_ahead)).cast("array<bigint>"))
    first_month = "try_cast(plan_year AS int), try_cast(plan_quarter * 3D - 2 AS int)"
    quarter_start = f"try_make_timestamp_ntz({first_month}, 1, 0, 0, 0)"
    effective_entries = (
        with_lead(plan_entries, "plan_line_id", ["issued_at", "entry_id"])
        .withColumn("days_ahead", horizons)
        .withColumn(
            "cutoff", F.expr(f"{quarter_start} - make_dt_interval(int(days_ahead))")
        )
        .filter("issued_at <= cutoff AND (next IS NULL OR next.issued_at > cutoff)")
    )
    actual = zero_if_null(F.sum("actual"))
    planned = zero_if_null(F.sum("planned"))
    plan_errors = (
        union_by_name(
            quarterly_actuals(lines).withColumn("days_ahead", horizons),
            _normalize_plan_entries(effective_entries),
        )
        .groupBy(*PLAN_KEYS, "days_ahead")
        .agg(
            F.sum("actual").alias("actual"),
            planned.alias("planned"),
            F.abs(planned - actual).alias("miss"),
        )
    )
    quarterly_accuracy = plan_errors.groupBy("year", "quarter", "days_ahead").agg(
        as_double(planned).alias("planned_sales"),
        as_double(F.sum("actual")).alias("actual_sales"),
        percent(planned - actual, actual).alias("bias_pct"),
        percent(F.sum("miss"), actual).alias("error_pct"),
    )
    return quarterly_accuracy.filter("actual_sales IS NOT NULL")


def price_volume_variance(lines: DataFrame) -> DataFrame:
    """Split each category's sales change since its previous month into volume and price effects.

    The volume effect is the change in units times the previous mean price; the price effect is
    the remainder. Only lines with both sales and quantity are included. Both effects are null if
    the previous month has zero net units, since its price is undefined.
    """
    priced_lines = filter_dated(lines).filter(
        "sales IS NOT NULL AND quantity IS NOT NULL"
    )
    category_window = Window.partitionBy("product_type").orderBy(
        "order_year", "order_month"
    )
    monthly_totals = aggregate_totals(
        priced_lines, "product_type", "order_year", "order_month"
    ).withColumns(
        {
            f"earlier_{name}": F.lag(name).over(category_window)
            for name in ("sales", "quantity")
        }
    )
    sales_change = F.expr("double(sales - earlier_sales)")
    volume_effect = F.expr("quantity - earlier_quantity") * ratio(
        "earlier_sales", "earlier_quantity"
    )
    return monthly_totals.filter("earlier_sales IS NOT NULL").select(
        F.col("product_type").alias("category"),
        period_label(month_number()).alias("period"),
        sales_change.alias("sales_change"),
        volume_effect.alias("volume_effect"),
        (sales_change - volume_effect).alias("price_effect"),
    )


def supply_status_streaks(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find streaks of consecutive months with the same supply status per category and market."""
    monthly_status = aggregate_totals(
        filter_dated(lines), "product_type", "market", "order_year", "order_month"
    ).select(
        F.col("product_type").alias("category"),
        F.col("market").alias("region"),
        month_number().alias("month"),
        supply_status(mean_delay(), mean_score(), policy).alias("supply_demand_status"),
        "sales",
    )
    keys = ["category", "region", "supply_demand_status"]
    # Gaps and islands: the month minus its row number per status is constant within a streak.
    streak_id = F.col("month") - F.row_number().over(
        Window.partitionBy(keys).orderBy("month")
    )
    streaks = (
        monthly_status.withColumn("spell", streak_id)
        .groupBy(*keys, "spell")
        .agg(
            period_label(F.min("month")).alias("first_period"),
            period_label(F.max("month")).alias("last_period"),
            F.count("*").alias("month_count"),
            as_double(zero_if_null(F.sum("sales"))).alias("total_revenue"),
        )
    )
    return streaks.select(
        "category",
        "region",
        "first_period",
        "last_period",
        "supply_demand_status",
        "month_count",
        "total_revenue",
    )


def quarterly_actuals(lines: DataFrame) -> DataFrame:
    """Return ``actual`` sales for each combination of ``PLAN_KEYS`` that has order lines."""
    keys = ["order_year", "order_quarter", "product_type", "market"]
    return (
        aggregate_totals(filter_dated(lines), *keys)
        .select(*keys, zero_if_null("sales"))
        .toDF(*PLAN_KEYS, "actual")
    )


def latest_targets(plan_entries: DataFrame) -> DataFrame:
    """Return each target's latest ``planned`` amount, breaking ties by highest ``entry_id``."""
    return _normalize_plan_entries(
        latest_per_key(plan_entries, ["plan_line_id"], "issued_at", "entry_id")
    )


def _normalize_plan_entries(entries: DataFrame) -> DataFrame:
    """Rename the key columns to match ``quarterly_actuals``, and the amount to ``planned``."""
    key_renames = dict(
        zip(["plan_year", "plan_quarter", "product_type", "market"], PLAN_KEYS)
    )
    return entries.withColumnsRenamed({**key_renames, "planned_sales": "planned"})
