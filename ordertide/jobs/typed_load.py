"""Load the order export as typed rows and check that they survive a CSV round trip."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.frames import union_by_name
from ordertide.functions.notations import (
    LENIENT_FORMATS,
    STRICT_FORMATS,
    FormatPatterns,
)
from ordertide.jobs.etl import REJECTED_LINES
from ordertide.operators import cleaning
from ordertide.operators.cleaning import UNPARSED
from ordertide.sources import feeds, order_export
from ordertide.sources.order_export import QUARANTINED, OrderExport
from ordertide.sources.scratch import Scratch, checkpoint_frame
from ordertide.sources.store import CSV, Table, replace_tables

TYPED_ORDERS = "typed_orders"
UNPARSED_DATES = "unparsed_dates"
TYPED_EXPORT = "typed_export"

# The export uses the encoding that the loaders expect. Its timestamps have fractional seconds.
_LATIN_1 = {"encoding": "ISO-8859-1"}
LATIN_1_CSV = replace(
    CSV,
    write_options=CSV.write_options | _LATIN_1,
    read_options=CSV.read_options | _LATIN_1,
)


def load_typed_orders(
    spark: SparkSession,
    source: str,
    output: str,
    notations: FormatPatterns = STRICT_FORMATS,
) -> DataFrame:
    """Write raw CSV lines as typed rows, export and reload them, and compare the two loads.

    Duplicates are kept. Rejected lines are quarantined intact, and every date that matches no
    format in ``notations`` is recorded with its line, column and raw text. The result has one row
    per load and date or decimal column, with parsed, missing and unparsed counts and the column's
    range or total.
    """
    source_export = OrderExport.from_landed_lines(
        feeds.read_feed(spark, source, "order_csv"), notations
    )
    export_table = Table(spark, output, TYPED_EXPORT, LATIN_1_CSV)
    with Scratch(spark) as scratch:
        parsed_df = scratch.stage(
            _parse_typed_rows(source_export, "record_no", "file_name")
        )
        orders_df = order_export.filter_accepted(parsed_df)
        outputs = {
            Table(spark, output, TYPED_ORDERS): cleaning.drop_tracking_columns(
                orders_df
            ),
            Table(spark, output, REJECTED_LINES): order_export.rejected(parsed_df),
            Table(spark, output, UNPARSED_DATES): _unparsed_dates(orders_df),
            export_table: orders_df.select(*source_export.columns),
        }
        replace_tables(outputs)
        reloaded_export = OrderExport.from_csv_files(
            spark, export_table.folders()[0], notations=LENIENT_FORMATS
        )
        return checkpoint_frame(
            union_by_name(
                _compute_load_metrics("source", parsed_df),
                _compute_load_metrics("export", _parse_typed_rows(reloaded_export)),
            )
        )


def _parse_typed_rows(export: OrderExport, *leading_columns: str) -> DataFrame:
    return cleaning.parse_dates_with_errors(
        export.parsed(*leading_columns), export.notations
    )


def _unparsed_dates(orders_df: DataFrame) -> DataFrame:
    id_columns = ["record_no", "file_name", "line_id"]
    unpivoted_df = orders_df.select(*id_columns, f"`{UNPARSED}`.*").unpivot(
        id_columns, None, "column_name", "text"
    )
    return unpivoted_df.dropna(subset="text")


def _compute_load_metrics(load_name: str, parsed_df: DataFrame) -> DataFrame:
    """Compute a load's metrics in a single pass over its valid and rejected lines."""
    is_valid = F.isnull(QUARANTINED)
    date_columns = parsed_df.schema[UNPARSED].dataType.names

    def build_column_metrics(name: str) -> Column:
        value = F.when(is_valid, F.col(name))
        null_col = F.lit(None)
        is_date = name in date_columns
        unparsed_count = F.count(
            F.when(is_valid, F.col(UNPARSED)[name]) if is_date else null_col
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("parsed_count"),
            (F.count_if(is_valid) - F.count(value) - unparsed_count).alias(
                "missing_count"
            ),
            unparsed_count.alias("unparsed_count"),
            (F.min(value) if is_date else null_col).alias("earliest"),
            (F.max(value) if is_date else null_col).alias("latest"),
            (null_col if is_date else F.sum(value)).alias("total"),
        )

    profiled_columns = [
        name
        for name, dtype in parsed_df.dtypes
        if name in date_columns or dtype == "double"
    ]
    rejected_count = F.count_if(F.col(QUARANTINED)["reason"] != "header").alias(
        "rejected_lines"
    )
    metrics_df = parsed_df.agg(
        F.array(*map(build_column_metrics, profiled_columns)).alias("columns"),
        rejected_count,
    )
    return metrics_df.select(
        F.lit(load_name).alias("load_name"), F.inline("columns"), "rejected_lines"
    )
