"""Publish the six JSON datasets behind the dashboard's cards and charts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordertide.frames import unpivot_metrics, union_by_name
from ordertide.jobs.warehouse import read_fact
from ordertide.models import trend
from ordertide.operators import kpis, panels
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.session import run_concurrently
from ordertide.sources.store import JSON, Table

REQUIRED_COLUMNS = (
    "product_type",
    "market",
    "sales",
    "delivery_delay_days",
    "is_late_delivery",
    "stockout_risk_score",
    "stockout_risk_tier",
    "order_year",
    "order_month",
)

# Per dataset: the label column of each card, bar or point, and the plotted metric columns.
PLOTTED_FIELDS = {
    "kpi_cards": ("label", ["value"]),
    "monthly_demand": ("period", ["actual", "forecast"]),
    "stockout": ("category", ["risk", "orders", "high_risk_pct"]),
    "regional": ("region", ["late_pct", "revenue"]),
    "seasonality": ("month_name", ["index"]),
    "scatter": ("category", ["revenue", "delay"]),
}


def refresh_dashboard(
    spark: SparkSession, warehouse: str, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Publish the dashboard's datasets as JSON, and return all plotted metrics.

    All six are aggregated from one shared scan of the fact table; only the median margin needs
    extra scans.
    """
    fact_df = read_fact(spark, warehouse, *REQUIRED_COLUMNS)
    builders = _panel_builders(
        *kpis.summary_and_kpis(fact_df, "product_type", "market"), policy
    )

    def publish_panel(name: str) -> DataFrame:
        table = Table(spark, output, name, JSON)
        table.replace(builders[name]())
        return extract_panel_metrics(name, table.read())

    metric_dfs = run_concurrently(
        spark, [partial(publish_panel, name) for name in builders]
    )
    return union_by_name(*metric_dfs).withColumnRenamed("section", "panel")


def build_panel_datasets(
    summary_df: DataFrame, kpi_df: DataFrame, policy: Policy
) -> dict[str, DataFrame]:
    """Build each panel's dataset from the KPIs and a summary by category and market."""
    return {
        name: build()
        for name, build in _panel_builders(summary_df, kpi_df, policy).items()
    }


def extract_panel_metrics(panel: str, panel_df: DataFrame) -> DataFrame:
    """Unpivot a panel's plotted metrics into ``section, item, metric, value`` rows."""
    return unpivot_metrics(panel_df, panel, *PLOTTED_FIELDS[panel])


def _panel_builders(
    summary_df: DataFrame, kpi_df: DataFrame, policy: Policy
) -> dict[str, Callable[[], DataFrame]]:
    def build_monthly_demand() -> DataFrame:
        series = trend.actual_and_forecast(
            trend.monthly_series(summary_df), policy.horizon_months
        )
        return panels.forecast_chart(series)

    return {
        "kpi_cards": partial(panels.kpi_cards, kpi_df),
        "monthly_demand": build_monthly_demand,
        "stockout": partial(panels.category_risk_ranking, summary_df, policy),
        "regional": partial(panels.region_late_vs_target, summary_df, policy),
        "seasonality": partial(panels.seasonality_profile, summary_df, policy),
        "scatter": partial(panels.revenue_delay_quadrant, summary_df, policy),
    }
