"""Tables for the dashboard's cards and charts, labelled and sorted in display order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import as_double, round_half_up, round_float_noise
from ordertide.operators import reports
from ordertide.operators.features import risk_tier
from ordertide.operators.totals import (
    is_summary,
    mean_delay,
    mean_score,
    summary,
    aggregate_totals,
)
from ordertide.policy import DEFAULT_POLICY, Policy

# Maps each card title to its KPI column, in left-to-right display order.
KPI_CARDS = {
    "Total Revenue": "total_revenue",
    "Avg Monthly Revenue": "avg_monthly_revenue",
    "Units Sold": "total_units_sold",
    "Late Delivery Rate": "late_delivery_rate_pct",
    "Avg Profit Margin": "avg_profit_margin_pct",
}

_QUADRANT_INPUTS = (
    "product_type",
    "sales",
    "delivery_delay_days",
    "stockout_risk_score",
)


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Return a ``label, value`` row for each card whose KPI is present in the ``kpi_summary``."""
    card_columns = [
        as_double(kpi).alias(label)
        for label, kpi in KPI_CARDS.items()
        if kpi in kpis.columns
    ]
    return kpis.select(card_columns).unpivot([], None, "label", "value")


def forecast_chart(series: DataFrame) -> DataFrame:
    """Rename ``actual_forecast_series`` columns to the field names the line chart expects."""
    return series.withColumnsRenamed(
        {"actual_sales": "actual", "forecast_sales": "forecast"}
    )


def category_risk_ranking(
    fact: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank categories by descending mean risk score. Tiers are based on the unrounded mean."""
    return reports.stockout_risk_by_category(fact, mean_score().alias("score")).select(
        "category",
        F.col("avg_stockout_risk").alias("risk"),
        F.col("total_orders").alias("orders"),
        "high_risk_pct",
        risk_tier("score", policy).alias("tier"),
    )


def region_late_vs_target(
    fact: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank markets by descending late rate and flag those whose displayed rate is below target."""
    return reports.delivery_delay_by_region(fact).select(
        "region",
        F.col("late_delivery_rate_pct").alias("late_pct"),
        F.col("revenue_at_risk").alias("revenue"),
        (F.col("late_delivery_rate_pct") < policy.late_target_pct).alias(
            "meets_target"
        ),
    )


def seasonality_profile(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each month's name, seasonality index, demand tier and supply buffer percentage."""
    index = F.col("seasonality_index")
    buffer_pct = F.when(index > 100, index - 100).when(index <= 100, 0.0)
    return reports.seasonality_index(fact, policy).select(
        "month",
        index.alias("index"),
        F.monthname(F.make_date(F.lit(2000), "month", F.lit(1))).alias("month_name"),
        reports.demand_tier(index, policy).alias("tier"),
        round_half_up(buffer_pct, 1).alias("buffer_pct"),
    )


def revenue_delay_quadrant(
    fact: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign each category a quadrant relative to the mean revenue and delay across categories.

    Categories with high revenue and high delay benefit most from faster logistics.
    """
    # Category totals are read twice, so pre-aggregate to avoid a second fact table scan.
    totals = (
        fact
        if is_summary(fact)
        else summary(fact.select(*_QUADRANT_INPUTS), "product_type")
    )
    categories = aggregate_totals(totals, "product_type").select(
        F.col("product_type").alias("category"),
        F.col("sales").alias("revenue"),
        mean_delay().alias("delay"),
        mean_score().alias("score"),
    )
    overall = categories.select(
        F.struct(
            F.sum("revenue").alias("revenue"),
            F.count("revenue").alias("count"),
            F.avg("delay").alias("delay"),
        )
    ).scalar()
    is_high_revenue = F.col("revenue") * F.col("overall.count") > F.col(
        "overall.revenue"
    )
    is_high_delay = round_float_noise(F.col("delay") - F.col("overall.delay")) > 0
    quadrant = F.concat(
        _high_low_label(is_high_revenue),
        F.lit(" Revenue, "),
        _high_low_label(is_high_delay),
        F.lit(" Delay"),
    )
    return categories.withColumn("overall", overall).select(
        "category",
        as_double("revenue"),
        "delay",
        risk_tier("score", policy).alias("risk"),
        quadrant.alias("quadrant"),
    )


def _high_low_label(is_high: Column) -> Column:
    return F.when(is_high, "High").when(~is_high, "Low")
