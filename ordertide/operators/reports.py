"""The eight standard reports for demand planners.

Each takes the fact table, or a ``summary`` pre-aggregated by the required keys. "Orders" and
"shipments" count order lines. Differences, ratios and labels use unrounded totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.numbers import (
    exact_ratio,
    percent,
    ratio,
    round_half_up,
    round_float_noise,
)
from ordertide.operators.totals import (
    filter_dated,
    late_percent,
    mean_delay,
    mean_margin,
    mean_score,
    aggregate_totals,
)
from ordertide.policy import DEFAULT_POLICY, Policy

# Supply status labels, most urgent first, and monthly demand tier labels.
CRITICAL = "CRITICAL — Intervene Now"
WARNING = "WARNING — Monitor Closely"
STABLE = "STABLE"
PEAK_DEMAND = "Peak Demand"
LOW_DEMAND = "Low Demand"
NORMAL_DEMAND = "Normal"


def monthly_sales_variance(fact: DataFrame) -> DataFrame:
    """Return monthly sales, units and margin, with the change from the prior month with orders."""
    return _totals_with_period_change(fact, "order_month").select(
        "order_year",
        "order_month",
        _revenue().alias("total_sales"),
        _units().alias("total_units"),
        round_half_up(mean_margin(), 1).alias("avg_margin_pct"),
        F.col("change").alias("mom_sales_variance"),
        F.col("growth_pct").alias("mom_growth_pct"),
    )


def quarterly_sales_variance(fact: DataFrame) -> DataFrame:
    """Return the quarterly equivalent of ``monthly_sales_variance``."""
    return _totals_with_period_change(fact, "order_quarter").select(
        F.col("order_year").alias("year"),
        F.col("order_quarter").alias("quarter"),
        _revenue().alias("actual_sales"),
        _units().alias("units_sold"),
        round_half_up(mean_margin(), 1).alias("avg_margin_pct"),
        F.col("change").alias("qoq_variance"),
        F.col("growth_pct").alias("qoq_growth_pct"),
    )


def stockout_risk_by_category(fact: DataFrame, *further: Column) -> DataFrame:
    """Rank categories by mean risk score, highest first, with their share of high-risk lines.

    ``further`` selects additional columns from each category's ``aggregate_totals`` row.
    """
    report = aggregate_totals(fact, "product_type").select(
        F.col("product_type").alias("category"),
        F.col("line_count").alias("total_orders"),
        _revenue().alias("total_revenue"),
        round_half_up(mean_score(), 3).alias("avg_stockout_risk"),
        F.col("high_count").alias("high_risk_orders"),
        round_half_up(percent("high_count", "line_count"), 1).alias("high_risk_pct"),
        *further,
    )
    return report.orderBy(F.desc("avg_stockout_risk"), "category")


def delivery_delay_by_region(fact: DataFrame) -> DataFrame:
    """Rank markets by late rate, highest first. ``revenue_at_risk`` is all sales, late or not."""
    report = aggregate_totals(fact, "market").select(
        F.col("market").alias("region"),
        F.col("line_count").alias("total_shipments"),
        round_half_up(mean_delay(), 1).alias("avg_delay_days"),
        F.col("delay_max").alias("max_delay_days"),
        F.col("late_count").alias("late_deliveries"),
        round_half_up(late_percent(), 1).alias("late_delivery_rate_pct"),
        _revenue().alias("revenue_at_risk"),
    )
    return report.orderBy(F.desc("late_delivery_rate_pct"), "region")


def top_products_by_revenue(
    fact: DataFrame,
    count: int = DEFAULT_POLICY.top_products,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return the top products and their share of total revenue (from ``summary``, if given)."""
    total_sales = (
        aggregate_totals(fact if summary is None else summary).select("sales").scalar()
    )
    return best_products(fact, count).select(
        F.col("product_name").alias("product"),
        F.col("product_type").alias("category"),
        F.col("line_count").alias("order_count"),
        F.col("revenue").alias("total_revenue"),
        _units().alias("total_units"),
        round_half_up(mean_margin(), 1).alias("avg_margin_pct"),
        round_half_up(percent("sales", total_sales), 2).alias("revenue_share_pct"),
    )


def best_products(fact: DataFrame, count: int) -> DataFrame:
    """Return ``aggregate_totals`` for the top ``count`` products by ``revenue``, highest first."""
    products = aggregate_totals(fact, "product_name", "product_type").withColumn(
        "revenue", _revenue()
    )
    return products.orderBy(F.desc("revenue"), "product_name", "product_type").limit(
        count
    )


def supply_demand_gap(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return ``supply_status`` per category and market, sorted by descending risk and delay."""
    report = aggregate_totals(fact, "product_type", "market").select(
        F.col("product_type").alias("category"),
        F.col("market").alias("region"),
        _revenue().alias("total_revenue"),
        _units().alias("units_ordered"),
        round_half_up(mean_delay(), 1).alias("avg_delay_days"),
        round_half_up(late_percent(), 1).alias("late_rate_pct"),
        round_half_up(mean_score(), 3).alias("avg_stockout_risk"),
        supply_status(mean_delay(), mean_score(), policy).alias("supply_demand_status"),
    )
    return report.orderBy(
        F.desc("avg_stockout_risk"), F.desc("avg_delay_days"), "category", "region"
    )


def shipping_mode_performance(fact: DataFrame) -> DataFrame:
    """Rank shipping modes by late rate, highest first."""
    report = aggregate_totals(fact, "ship_mode").select(
        F.col("ship_mode").alias("shipping_mode"),
        F.col("line_count").alias("total_orders"),
        round_half_up(mean_delay(), 1).alias("avg_delay_days"),
        "late_count",
        round_half_up(late_percent(), 1).alias("on_time_failure_pct"),
        _revenue().alias("total_revenue"),
    )
    return report.orderBy(F.desc("on_time_failure_pct"), "shipping_mode")


def seasonality_index(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Index each calendar month's mean sales per line against the average month (100).

    Years are pooled. As the mean is per line, the number of orders in a month has no effect.
    """
    index = F.col("season_ratio") * 100
    mean_sales = exact_ratio(F.col("sales"), F.col("sales_count"))
    report = seasonality_ratios(fact).select(
        F.col("order_month").alias("month"),
        round_half_up(mean_sales, 2).alias("avg_monthly_sales"),
        round_half_up(index, 1).alias("seasonality_index"),
        demand_tier(round_float_noise(index), policy).alias("demand_tier"),
    )
    return report.orderBy("month")


def seasonality_ratios(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by group and calendar month, adding mean line sales relative to the group mean."""
    mean_sales = ratio("sales", "sales_count")
    group_mean = F.avg(mean_sales).over(Window.partitionBy(*keys))
    season_ratio = F.when(
        round_float_noise(group_mean) != 0, F.try_divide(mean_sales, group_mean)
    )
    return aggregate_totals(filter_dated(fact), *keys, "order_month").withColumn(
        "season_ratio", season_ratio
    )


def supply_status(
    delay: Column, risk_score: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Label severe delay with stockout risk as critical, and delay or risk alone as a warning."""
    is_risky = risk_score > policy.risky_score
    return (
        F.when((delay > policy.critical_delay_days) & is_risky, CRITICAL)
        .when((delay > policy.warning_delay_days) | is_risky, WARNING)
        .otherwise(STABLE)
    )


def demand_tier(index: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Classify a seasonality index as peak, low or normal demand."""
    peak, low = policy.peak_index, policy.low_index
    return (
        F.when(index > peak, PEAK_DEMAND)
        .when(index < low, LOW_DEMAND)
        .otherwise(NORMAL_DEMAND)
    )


def _totals_with_period_change(fact: DataFrame, period_col: str) -> DataFrame:
    """Return totals with period-over-period change. The window runs on one row per period."""
    period_keys = ["order_year", period_col]
    period_totals = aggregate_totals(filter_dated(fact), *period_keys).withColumn(
        "previous", F.lag("sales").over(Window.orderBy(*period_keys))
    )
    change = F.col("sales") - F.col("previous")
    return period_totals.withColumns(
        {
            "change": round_half_up(change, 2),
            "growth_pct": round_half_up(percent(change, "previous"), 1),
        }
    ).orderBy(*period_keys)


def _revenue() -> Column:
    return round_half_up(F.col("sales"), 2)


def _units() -> Column:
    return F.round("quantity").cast("long")
