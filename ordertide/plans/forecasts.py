"""Sales and demand forecasts, overall and by SKU, category or market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.numbers import decimals_as_doubles
from ordertide.jobs import forecasting
from ordertide.models import (
    best_fit,
    group_trends,
    intermittent,
    robust_trend,
    smoothing,
    trend,
)
from ordertide.operators import panels
from ordertide.plans.inputs import (
    fact_warehouse,
    load_order_history,
    load_order_lines,
    load_scored_lines,
)
from ordertide.sources.scratch import new_scratch_path


def monthly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sales time series used as forecast input."""
    return decimals_as_doubles(_load_monthly_series(spark, data_dir))


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to monthly sales and return it with each month's fitted value."""
    return trend.fit_trend(_load_monthly_series(spark, data_dir))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total sales for the next six months using the linear trend."""
    return trend.forecast(_load_monthly_series(spark, data_dir))


def trend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-sample fit metrics for the linear trend."""
    return trend.fit_metrics(_load_monthly_series(spark, data_dir))


def actual_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly actuals followed by the six-month forecast."""
    return trend.actual_and_forecast(_load_monthly_series(spark, data_dir))


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actual and forecast series for the dashboard's line chart."""
    return panels.forecast_chart(actual_forecast_series(spark, data_dir))


def sku_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of sales using a separate linear trend for each SKU."""
    return group_trends.forecast_by(load_order_lines(spark, data_dir), ["sku_id"]).drop(
        "order_month"
    )


def seasonal_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months per category using its trend and multiplicative seasonality."""
    return group_trends.seasonal_forecast(load_order_lines(spark, data_dir))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend's out-of-sample error per category, market and horizon."""
    return group_trends.backtest(load_order_lines(spark, data_dir))


def robust_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust daily sales trend per category and market."""
    return robust_trend.robust_daily_trend(load_order_history(spark, data_dir))


def smoothed_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's units per SKU from a smoothed level and trend."""
    return smoothing.smoothed_demand(load_order_lines(spark, data_dir))


def category_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month trend forecast per category with 95% prediction intervals."""
    return group_trends.forecast_intervals(load_order_lines(spark, data_dir))


def intermittent_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's units per SKU as demand probability times expected demand size."""
    return intermittent.intermittent_forecast(load_order_lines(spark, data_dir))


def best_fit_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's units per SKU using the best of five methods by recent accuracy."""
    return best_fit.best_fit_forecast(load_order_history(spark, data_dir))


def write_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast report directly from order lines and return a JSON string per section."""
    report = forecasting.write_report(
        load_scored_lines(spark, data_dir), new_scratch_path(spark, "report")
    )
    json_columns = [
        F.to_json(name, {"ignoreNullFields": "false"}).alias(name)
        for name in report.columns
    ]
    return report.select(json_columns).unpivot([], None, "section", "json_text")


def forecast_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all JSON report metrics for the fact table, with a separate random forest column."""
    warehouse_dir = fact_warehouse(spark, data_dir)
    report = forecasting.run_forecast_report(
        spark, warehouse_dir, new_scratch_path(spark, "report")
    )
    return forecasting.extract_report_metrics(report)


def _load_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.monthly_series(load_order_lines(spark, data_dir))
