"""Publish the eight standard planning reports from the fact table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.frames import union_by_name
from ordertide.functions.numbers import as_double, exact_sum
from ordertide.jobs.warehouse import read_fact
from ordertide.operators import reports
from ordertide.operators.totals import CALENDAR_KEYS, summary
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.session import run_concurrently
from ordertide.sources.scratch import checkpoint_totals
from ordertide.sources.store import Table

SEGMENT_KEYS = ("product_type", "market", "ship_mode")
AMOUNTS = ("sales", "quantity")
SUPPLY_FEATURES = (
    "delivery_delay_days",
    "is_late_delivery",
    "stockout_risk_score",
    "stockout_risk_tier",
)
REQUIRED_COLUMNS = (
    *CALENDAR_KEYS,
    *SEGMENT_KEYS,
    "product_name",
    *AMOUNTS,
    "profit_margin_pct",
    *SUPPLY_FEATURES,
)

# Every report has exactly one of these columns, and its sum is the report's control total.
CONTROL_COLUMNS = {
    "total_sales",
    "total_revenue",
    "revenue_at_risk",
    "actual_sales",
    "avg_monthly_sales",
}


def run_reports(
    spark: SparkSession, warehouse: str, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write the eight standard reports and return each one's row count and control total.

    Control totals are computed from the written reports; reports covering the same order lines
    must reconcile. Period, segment and product reports share one column-pruned scan per group.
    Grouping by all of those keys at once would have too high a cardinality for effective partial
    aggregation before the shuffle.
    """
    fact = read_fact(spark, warehouse, *REQUIRED_COLUMNS)
    monthly_input_df = fact.select(*CALENDAR_KEYS, *AMOUNTS, "profit_margin_pct")
    segment_input_df = fact.select(*SEGMENT_KEYS, *AMOUNTS, *SUPPLY_FEATURES)
    product_input_df = fact.select(
        "product_name", "product_type", *AMOUNTS, "profit_margin_pct"
    )
    aggregations = [
        lambda: summary(monthly_input_df),
        lambda: summary(segment_input_df, *SEGMENT_KEYS),
        lambda: checkpoint_totals(
            reports.best_products(product_input_df, policy.top_products)
        ),
    ]
    builders = _report_builders(*run_concurrently(spark, aggregations), policy)

    def write_report(name: str) -> DataFrame:
        table = Table(spark, output, name)
        table.replace(builders[name]())
        return _compute_control_totals(table)

    return union_by_name(
        *run_concurrently(spark, [partial(write_report, name) for name in builders])
    )


def _report_builders(
    monthly_df: DataFrame, segment_df: DataFrame, product_df: DataFrame, policy: Policy
) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to a function that builds it.

    Query planning dominates the cost of a report, so it is deferred to that report's thread.
    """
    return {
        "monthly_sales_variance": partial(reports.monthly_sales_variance, monthly_df),
        "quarterly_sales_variance": partial(
            reports.quarterly_sales_variance, monthly_df
        ),
        "seasonality_index": partial(reports.seasonality_index, monthly_df, policy),
        "stockout_risk_by_category": partial(
            reports.stockout_risk_by_category, segment_df
        ),
        "delivery_delay_by_region": partial(
            reports.delivery_delay_by_region, segment_df
        ),
        "supply_demand_gap": partial(reports.supply_demand_gap, segment_df, policy),
        "shipping_mode_performance": partial(
            reports.shipping_mode_performance, segment_df
        ),
        "top_products_by_revenue": partial(
            reports.top_products_by_revenue, product_df, policy.top_products, segment_df
        ),
    }


def _compute_control_totals(table: Table) -> DataFrame:
    report_df = table.read()
    (control_column,) = CONTROL_COLUMNS.intersection(report_df.columns)
    return report_df.agg(
        F.lit(table.name).alias("report"),
        F.count("*").alias("row_count"),
        as_double(exact_sum(report_df, control_column)).alias("control_total"),
    )
