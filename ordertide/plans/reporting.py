"""Standard planning reports, KPIs and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.dashboard import refresh_dashboard
from ordertide.jobs.maintenance import upsert_fact
from ordertide.jobs.publication import publish_edition
from ordertide.jobs.reporting import run_reports
from ordertide.operators import kpis, panels, reports
from ordertide.plans.inputs import fact_warehouse, load_order_lines
from ordertide.sources.feeds import feed_path
from ordertide.sources.scratch import new_scratch_path


def monthly_sales_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales, units and margin with the month-over-month change."""
    return reports.monthly_sales_variance(load_order_lines(spark, data_dir))


def stockout_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by stock-out risk."""
    return reports.stockout_risk_by_category(load_order_lines(spark, data_dir))


def delivery_delay_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by late rate and include their mean and maximum delay."""
    return reports.delivery_delay_by_region(load_order_lines(spark, data_dir))


def quarterly_sales_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly sales, units and margin with the quarter-over-quarter change."""
    return reports.quarterly_sales_variance(load_order_lines(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue with their share of total revenue."""
    return reports.top_products_by_revenue(load_order_lines(spark, data_dir))


def supply_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag category and market pairs based on stock-out risk and delivery delay."""
    return reports.supply_demand_gap(load_order_lines(spark, data_dir))


def shipping_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipping modes by delay, late rate and revenue."""
    return reports.shipping_mode_performance(load_order_lines(spark, data_dir))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each calendar month's demand against the monthly average and label peaks and lows."""
    return reports.seasonality_index(load_order_lines(spark, data_dir))


def analytics_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight reports and return the row count and control total of each."""
    return run_reports(
        spark, fact_warehouse(spark, data_dir), new_scratch_path(spark, "reports")
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue, profit, volume, delivery and margin KPIs."""
    return kpis.kpi_summary(load_order_lines(spark, data_dir))


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per stock-out risk tier."""
    return kpis.risk_tier_distribution(load_order_lines(spark, data_dir))


def regional_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen markets by sales with their delay and late rate."""
    return kpis.regional_breakdown(load_order_lines(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's five KPI cards."""
    return panels.kpi_cards(kpi_summary(spark, data_dir))


def category_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's bar chart data for stock-out risk per category."""
    return panels.category_risk_ranking(load_order_lines(spark, data_dir))


def region_late_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's late rate with the target of under 10%."""
    return panels.region_late_vs_target(load_order_lines(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's name and required supply buffer above the baseline."""
    return panels.seasonality_profile(load_order_lines(spark, data_dir))


def revenue_delay_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment categories by revenue and delay to identify high-revenue ones with slow delivery."""
    return panels.revenue_delay_quadrant(load_order_lines(spark, data_dir))


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard and return all metrics from its six published datasets."""
    return refresh_dashboard(
        spark, fact_warehouse(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


def report_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven JSON files before and after the change feed upsert; return all metrics."""
    warehouse_dir = fact_warehouse(spark, data_dir)
    site_dir = new_scratch_path(spark, "site")

    def publish(edition: int) -> DataFrame:
        return publish_edition(spark, warehouse_dir, site_dir).selectExpr(
            f"{edition}L AS edition", "*"
        )

    initial_metrics = publish(1)
    upsert_fact(spark, feed_path(data_dir, "order_updates"), warehouse_dir)
    return initial_metrics.union(publish(2))
