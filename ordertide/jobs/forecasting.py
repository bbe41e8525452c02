"""Build the JSON forecast report: KPIs, sales forecast, model metrics and regional breakdown."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.frames import unpivot_metrics, union_by_name
from ordertide.functions.notations import STRICT_FORMATS, FormatPatterns
from ordertide.jobs import etl
from ordertide.jobs.warehouse import read_fact
from ordertide.models import trend
from ordertide.models.sales_model import SalesModel, can_train
from ordertide.operators import kpis
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.session import run_concurrently
from ordertide.sources.scratch import checkpoint_frame
from ordertide.sources.store import JSON, Table

FORECAST_REPORT = "forecast_report"

log = logging.getLogger(__name__)


def run_forecast_report(
    spark: SparkSession, warehouse: str, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit the trend and random forest on the fact table, then write and return the JSON report."""
    return write_report(read_fact(spark, warehouse, "sales"), output, policy)


def run_csv_to_report(
    spark: SparkSession,
    source: str,
    warehouse: str,
    roles: Mapping[str, str] | None = None,
    multiline: bool = False,
    policy: Policy = DEFAULT_POLICY,
    notations: FormatPatterns = STRICT_FORMATS,
) -> DataFrame:
    """Load CSV files, then write the forecast report to the warehouse and return it.

    The load is skipped if it already completed for the same files, so rerunning an interrupted
    job resumes at the report step.
    """
    if etl.is_loaded(spark, source, warehouse, roles, multiline, policy, notations):
        log.info("%s is already loaded; going on with the report", source)
    else:
        etl.run_etl(spark, source, warehouse, roles, multiline, policy, notations)
    return run_forecast_report(spark, warehouse, warehouse, policy)


def write_report(
    fact: DataFrame, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Overwrite the JSON report with one built from ``fact``, and read it back."""
    report_table = Table(fact.sparkSession, output, FORECAST_REPORT, JSON)
    report_table.replace(build_report(fact, policy))
    return report_table.read()


def summarize_report(report_df: DataFrame) -> DataFrame:
    """Flatten a full report to one row of KPIs, trend metrics and next month's forecast."""
    next_point_expr = (
        "get(filter(forecast_series, point -> point.actual_sales IS NULL), 0)"
    )
    return report_df.selectExpr(
        "kpis.*",
        "model_metrics.linear_regression.mae AS trend_mae",
        "model_metrics.linear_regression.r2 AS trend_r2",
        f"{next_point_expr}.period AS next_period",
        f"{next_point_expr}.forecast_sales AS next_forecast_sales",
    ).drop("stockout_risk_distribution")


def extract_report_metrics(report_df: DataFrame) -> DataFrame:
    """Unpivot a full report to one row per section, item and metric.

    Random forest metrics go in ``forest_value`` instead of ``value``.
    """
    forest_field = "model_metrics.random_forest"
    # Each section selects its item column first, followed by its metric columns.
    section_exprs = {
        "kpis": ["'all' AS item", "kpis.*"],
        "stockout_risk_distribution": [
            "explode(kpis.stockout_risk_distribution) AS (tier, row_count)"
        ],
        "forecast_series": ["inline(forecast_series)"],
        "linear_regression": ["'all' AS item", "model_metrics.linear_regression.*"],
        "regional_breakdown": ["inline(regional_breakdown)"],
        "random_forest": [
            "'all' AS item",
            f"{forest_field}.mae",
            f"{forest_field}.rmse",
            f"{forest_field}.r2",
        ],
        "feature_importance": [
            f"explode({forest_field}.feature_importance) AS (feature, importance)"
        ],
    }

    def unpivot_section(section: str) -> DataFrame:
        section_df = report_df.selectExpr(*section_exprs[section]).drop(
            "stockout_risk_distribution"
        )
        return unpivot_metrics(
            section_df, section, section_df.columns[0], section_df.columns[1:]
        )

    is_forest_metric = F.col("section").isin("random_forest", "feature_importance")
    value = F.col("value")
    return union_by_name(*map(unpivot_section, section_exprs)).withColumns(
        {
            "value": F.when(~is_forest_metric, value),
            "forest_value": F.when(is_forest_metric, value),
        }
    )


def build_report(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the report as one nested row. Sections with missing input columns are null or empty.

    Training the random forest is the slowest step, so the rest is computed concurrently with it.
    """

    def build_base_report() -> DataFrame:
        summary_df, kpi_df = kpis.summary_and_kpis(fact, "market")
        return checkpoint_frame(
            assemble_report(fact, summary_df, kpi_df, F.lit(None), policy)
        )

    base_report_df, forest_metrics = run_concurrently(
        fact.sparkSession, [build_base_report, partial(_forest_metrics, fact)]
    )
    model_metrics = F.col("model_metrics").withField("random_forest", forest_metrics)
    return base_report_df.withColumn("model_metrics", model_metrics)


def compute_report_inputs(
    fact: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the summary by market and ``keys``, the KPIs and the random forest metrics.

    The random forest is trained concurrently with the aggregations.
    """
    tasks = [
        partial(kpis.summary_and_kpis, fact, "market", *keys),
        partial(_forest_metrics, fact),
    ]
    (summary_df, kpi_df), forest_metrics = run_concurrently(fact.sparkSession, tasks)
    return summary_df, kpi_df, forest_metrics


def assemble_report(
    fact: DataFrame,
    summary_df: DataFrame,
    kpi_df: DataFrame,
    forest_metrics: Column,
    policy: Policy,
) -> DataFrame:
    """Assemble the nested report row from the results of ``compute_report_inputs``."""
    forecast_series = F.array()
    trend_metrics = F.lit(None)
    if "order_month" in fact.columns:
        forecast_series, trend_metrics = _trend(summary_df, policy.horizon_months)
    regions = (
        _top_regions(summary_df, policy.top_markets)
        if "market" in fact.columns
        else F.array()
    )
    model_metrics = F.struct(
        trend_metrics.alias("linear_regression"), forest_metrics.alias("random_forest")
    )
    return fact.sparkSession.range(1, numPartitions=1).select(
        _kpis(fact, summary_df, kpi_df).alias("kpis"),
        forecast_series.alias("forecast_series"),
        model_metrics.alias("model_metrics"),
        regions.alias("regional_breakdown"),
    )


def _kpis(fact: DataFrame, summary_df: DataFrame, kpi_df: DataFrame) -> Column:
    if "stockout_risk_tier" in fact.columns:
        tier_counts_df = kpis.risk_tier_distribution(summary_df).select(
            F.map_from_entries(_collect_sorted_structs("*"))
        )
        kpi_df = kpi_df.withColumn(
            "stockout_risk_distribution", tier_counts_df.scalar()
        )
    return _as_scalar_struct(kpi_df)


def _trend(summary_df: DataFrame, horizon: int) -> tuple[Column, Column]:
    """Return monthly actual and forecast sales sorted by period, and the trend's fit metrics."""
    monthly_df = trend.monthly_series(summary_df)
    points = _collect_sorted_structs("period", "actual_sales", "forecast_sales")
    return (
        trend.actual_and_forecast(monthly_df, horizon).select(points).scalar(),
        _as_scalar_struct(trend.fit_metrics(monthly_df)),
    )


def _forest_metrics(fact: DataFrame) -> Column:
    if not can_train(fact):
        return F.lit(None)
    model = SalesModel.train(fact)
    importance = model.importances().alias("feature_importance")
    return _as_scalar_struct(model.metrics().select("mae", "rmse", "r2", importance))


def _top_regions(summary_df: DataFrame, top_n: int) -> Column:
    ranked = _collect_sorted_structs(
        -F.col("total_sales"), F.struct("*").alias("region")
    )
    return kpis.regional_breakdown(summary_df, top_n).select(ranked["region"]).scalar()


def _collect_sorted_structs(*fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _as_scalar_struct(single_row_df: DataFrame) -> Column:
    return single_row_df.select(F.struct("*")).scalar()
