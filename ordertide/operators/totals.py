"""Additive measures shared by all reports.

Report metrics are ratios of sums and counts, so the fact table and its pre-aggregated ``summary``
give the same results. Jobs that build many reports scan the facts once and roll up the summary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number
from ordertide.functions.numbers import exact_sum, percent, ratio
from ordertide.operators.features import HIGH, LOW, MEDIUM
from ordertide.sources.scratch import checkpoint_totals

CALENDAR_KEYS = ("order_year", "order_quarter", "order_month")

_AMOUNTS = ("sales", "quantity", "profit")

# Additional measures, as name -> (source fact column, SQL aggregate template).
# Scores have three decimal places, so they are summed as whole thousandths to keep the sum exact.
_MEASURES = {
    "sales_count": ("sales", "count({})"),
    "margin_sum": ("profit_margin_pct", "sum({})"),
    "margin_count": ("profit_margin_pct", "count({})"),
    "delay_sum": ("delivery_delay_days", "sum({})"),
    "delay_count": ("delivery_delay_days", "count({})"),
    "delay_max": ("delivery_delay_days", "max({})"),
    "late_count": ("is_late_delivery", "sum({})"),
    "score_thousandths": ("stockout_risk_score", "sum(rint({} * 1000))"),
    "score_count": ("stockout_risk_score", "count({})"),
    "low_count": ("stockout_risk_tier", f"count_if({{}} = '{LOW}')"),
    "medium_count": ("stockout_risk_tier", f"count_if({{}} = '{MEDIUM}')"),
    "high_count": ("stockout_risk_tier", f"count_if({{}} = '{HIGH}')"),
}


def aggregate_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a fact table or summary by ``keys`` into ``line_count`` and all available measures.

    Catalyst prunes any measures the caller does not select, along with the source columns they
    would read.
    """
    available_columns = set(fact.columns)
    if is_summary(fact):
        measures = [
            f"{'max' if name == 'delay_max' else 'sum'}({name}) AS {name}"
            for name in ("line_count", *_MEASURES)
            if name in available_columns
        ]
    else:
        measures = ["count(*) AS line_count"] + [
            f"{template.format(source_column)} AS {name}"
            for name, (source_column, template) in _MEASURES.items()
            if source_column in available_columns
        ]
    amount_sums = [
        exact_sum(fact, name).alias(name)
        for name in _AMOUNTS
        if name in available_columns
    ]
    return fact.groupBy(*keys).agg(*amount_sums, *map(F.expr, measures))


def summary(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by the ``keys`` and calendar columns present in ``fact``; checkpoint for reuse."""
    group_keys = [key for key in (*keys, *CALENDAR_KEYS) if key in fact.columns]
    return checkpoint_totals(aggregate_totals(fact, *group_keys))


def is_summary(fact: DataFrame) -> bool:
    """Return whether ``fact`` holds ``aggregate_totals`` output rather than order lines."""
    return "line_count" in fact.columns


def filter_dated(fact: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``order_date``, or ``order_year`` if there is no date column."""
    date_column = "order_date" if "order_date" in fact.columns else "order_year"
    return fact.filter(f"{date_column} IS NOT NULL")


def filter_shipped(lines: DataFrame) -> DataFrame:
    """Keep lines with both order and ship dates, using a filter that allows predicate pushdown."""
    return lines.filter("order_date IS NOT NULL AND ship_date IS NOT NULL")


def filter_sold(lines: DataFrame) -> DataFrame:
    """Keep lines with a SKU, an order date and a positive quantity, excluding fees and returns."""
    return lines.filter(
        "sku_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0"
    )


def month_axis(lines: DataFrame) -> DataFrame:
    """Return one row with a sorted array of distinct order ``months`` (at most twelve per year)."""
    months = filter_dated(lines).select(month_number().alias("month")).distinct()
    return months.selectExpr("sort_array(collect_list(month)) AS months")


def mean_margin() -> Column:
    """Compute the unweighted mean line margin from ``aggregate_totals`` output."""
    return ratio("margin_sum", "margin_count")


def mean_delay() -> Column:
    """Compute the mean of non-null delays from ``aggregate_totals`` output."""
    return ratio("delay_sum", "delay_count")


def mean_score() -> Column:
    """Compute the mean of non-null risk scores from ``aggregate_totals`` output."""
    return F.expr("try_divide(score_thousandths, score_count * 1000)")


def late_percent() -> Column:
    """Compute late lines as a percentage of all lines, including those with a null delay."""
    return percent("late_count", "line_count")
