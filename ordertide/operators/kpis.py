"""Top-level business KPIs. A KPI is omitted if its input column is missing."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import (
    exact_ratio,
    zero_if_null,
    percent,
    ratio,
    round_half_even,
)
from ordertide.operators.features import HIGH, LOW, MEDIUM
from ordertide.operators.medians import column_medians
from ordertide.operators.totals import (
    late_percent,
    mean_delay,
    summary,
    aggregate_totals,
)
from ordertide.policy import DEFAULT_POLICY
from ordertide.session import run_concurrently


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Return a single row of revenue, profit, volume, delivery and margin KPIs.

    ``avg_profit_margin_pct`` is the median margin, because a few tiny sales would skew the mean.
    """
    return summary_and_kpis(fact.drop("stockout_risk_score", "stockout_risk_tier"))[1]


def summary_and_kpis(fact: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Return a ``summary`` grouped by ``keys`` and the ``kpi_summary`` rolled up from it.

    Only the median margin needs row-level data. It is computed concurrently with the summary.
    """
    margin_columns = [name for name in ["profit_margin_pct"] if name in fact.columns]
    jobs = [
        partial(summary, fact, *keys),
        partial(column_medians, fact, margin_columns),
    ]
    totals, medians = run_concurrently(fact.sparkSession, jobs)
    return totals, _aggregate_kpis(
        totals, set(fact.columns), medians.get("profit_margin_pct")
    )


def _aggregate_kpis(
    totals: DataFrame, fact_columns: set[str], median_margin: float | None
) -> DataFrame:
    month_keys = [key for key in ("order_year", "order_month") if key in fact_columns]
    kpis = {}
    if "sales" in fact_columns:
        kpis["total_revenue"] = round_half_even(zero_if_null(F.sum("sales")), 2)
    if "sales" in fact_columns and month_keys:
        kpis["avg_monthly_revenue"] = round_half_even(_avg_monthly_sales(), 2)
    if "profit" in fact_columns:
        kpis["total_profit"] = round_half_even(zero_if_null(F.sum("profit")), 2)
    if "quantity" in fact_columns:
        kpis["total_units_sold"] = zero_if_null(F.sum("quantity")).cast("long")
    if "delivery_delay_days" in fact_columns:
        avg_delay = ratio(F.sum("delay_sum"), F.sum("delay_count"))
        kpis["avg_delivery_delay_days"] = round_half_even(avg_delay, 1)
    if "is_late_delivery" in fact_columns:
        late_pct = percent(F.sum("late_count"), F.sum("line_count"))
        kpis["late_delivery_rate_pct"] = round_half_even(late_pct, 1)
    if "profit_margin_pct" in fact_columns:
        kpis["avg_profit_margin_pct"] = round_half_even(
            F.lit(median_margin).cast("double"), 1
        )
    monthly_totals = aggregate_totals(totals, *month_keys)
    kpi_columns = [expr.alias(name) for name, expr in kpis.items()]
    return monthly_totals.agg(F.count("*"), *kpi_columns).select(*kpis)


def risk_tier_distribution(fact: DataFrame) -> DataFrame:
    """Count the order lines in each non-empty risk tier, sorted by descending count."""
    counts = aggregate_totals(fact).select(
        F.col("low_count").alias(LOW),
        F.col("medium_count").alias(MEDIUM),
        F.col("high_count").alias(HIGH),
    )
    tiers = counts.unpivot([], None, "tier", "row_count").filter(F.col("row_count") > 0)
    return tiers.sortWithinPartitions(F.desc("row_count"), "tier")


def regional_breakdown(
    fact: DataFrame, count: int = DEFAULT_POLICY.top_markets
) -> DataFrame:
    """Return the top markets by descending sales. ``order_count`` excludes null-sales lines."""
    columns = [
        F.col("market"),
        round_half_even(zero_if_null("sales"), 2).alias("total_sales"),
        F.col("sales_count").alias("order_count"),
    ]
    markets = aggregate_totals(fact.filter(F.col("market").isNotNull()), "market")
    if "delay_sum" in markets.columns:
        columns.append(round_half_even(mean_delay(), 1).alias("avg_delay"))
    if "late_count" in markets.columns:
        columns.append(ratio("late_count", "line_count").alias("late_rate"))
        columns.append(round_half_even(late_percent(), 1).alias("late_rate_pct"))
    return markets.select(columns).orderBy(F.desc("total_sales"), "market").limit(count)


def _avg_monthly_sales() -> Column:
    """Average the monthly sales totals, excluding the group with no order date."""
    month_sales = F.when(F.col("order_year").isNotNull(), zero_if_null("sales"))
    return exact_ratio(F.sum(month_sales), F.count(month_sales))
