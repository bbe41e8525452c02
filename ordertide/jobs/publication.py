"""Publish the forecast report and dashboard datasets as JSON files at fixed paths."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.frames import union_by_name
from ordertide.jobs import dashboard, forecasting
from ordertide.jobs.warehouse import read_fact
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.session import run_concurrently
from ordertide.sources import files
from ordertide.sources.scratch import checkpoint_frame

REPORT = "forecast_output"


def publish_edition(
    spark: SparkSession, warehouse: str, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Publish seven JSON files that a web page can fetch by name, and return their metrics.

    ``forecast_output.json`` contains the forecast report as an object; each panel file contains
    an array of rows. All are built from one snapshot of the fact table, and none is replaced until
    all are computed. Readers never see a partial file, and a rerun completes an interrupted
    publish.
    """
    fact = read_fact(spark, warehouse, *dashboard.REQUIRED_COLUMNS)
    summary_df, kpi_df, forest_metrics = forecasting.compute_report_inputs(
        fact, "product_type"
    )
    datasets = {
        REPORT: forecasting.assemble_report(
            fact, summary_df, kpi_df, forest_metrics, policy
        ),
        **dashboard.build_panel_datasets(summary_df, kpi_df, policy),
    }
    json_dfs = run_concurrently(
        spark, [partial(_to_json_rows, rows) for rows in datasets.values()]
    )
    documents = {
        f"{name}.json": (
            [rows.first().json, "\n"] if name == REPORT else _json_array(rows)
        )
        for name, rows in zip(datasets, json_dfs)
    }
    files.publish_texts(spark, output, documents)
    # Materialize the metrics now, because the next publish overwrites the same paths.
    return checkpoint_frame(
        union_by_name(
            *[
                _read_published_metrics(name, rows, output)
                for name, rows in datasets.items()
            ]
        )
    )


def _to_json_rows(rows: DataFrame) -> DataFrame:
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return checkpoint_frame(rows.select(json_col.alias("json")))


def _json_array(rows: DataFrame) -> Iterator[str]:
    """Stream a panel's rows (one per bar or point) as a JSON array, one partition at a time."""
    yield "["
    for index, row in enumerate(rows.toLocalIterator()):
        yield (",\n" if index else "\n") + row.json
    yield "\n]\n"


def _read_published_metrics(name: str, source_df: DataFrame, output: str) -> DataFrame:
    reader = source_df.sparkSession.read.schema(source_df.schema)
    rows = reader.json(
        files.join(output, f"{name}.json"), multiLine=True, mode="FAILFAST"
    )
    is_report = name == REPORT
    metrics_df = (
        forecasting.extract_report_metrics(rows)
        if is_report
        else dashboard.extract_panel_metrics(name, rows)
    )
    return metrics_df.select(F.lit(f"{name}.json").alias("file_name"), "*")
