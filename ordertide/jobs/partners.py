"""Ingest partner uploads whose headers vary between files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.jobs.etl import CLEAN_ORDERS
from ordertide.jobs.warehouse import write_star_schema
from ordertide.operators import cleaning, headers, layouts
from ordertide.operators.cleaning import FIRST_SEEN
from ordertide.operators.features import add_features_with_eager_stats
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.session import run_concurrently
from ordertide.sources import feeds, uploads
from ordertide.sources.scratch import Scratch
from ordertide.sources.store import CSV, Table, replace_tables

PARTNER_ORDERS = "partner_orders"
REJECTED_RECORDS = "rejected_records"
RECEIVED_FILES = "received_files"
LAYOUT_COLUMNS = "layout_columns"
LAYOUT_REJECTS = "layout_rejects"
LAYOUT_FILES = "layout_files"


def load_partner_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Incrementally load new uploads into one table of the seven business columns and return it.

    Invalid records go to a separate rejects table. A manifest lists every file, with the
    rejection reason if its header was invalid. The manifest is written last and its batch count
    determines the load label, so a retry overwrites an interrupted load instead of duplicating
    its rows.
    """
    incoming_df = feeds.read_feed(spark, source, "partner_files")
    orders_table, rejects_table, manifest_table = (
        Table(spark, output, name)
        for name in (PARTNER_ORDERS, REJECTED_RECORDS, RECEIVED_FILES)
    )
    completed_load_count = len(manifest_table.labels())
    if completed_load_count:
        incoming_df = incoming_df.join(manifest_table.read(), "file_id", "left_anti")
    label = f"load-{completed_load_count + 1}"
    uploads_df = uploads.with_headers(incoming_df)
    with Scratch(spark) as scratch:
        parsed_df = scratch.stage(headers.extract_business_rows(uploads_df))
        valid_df = parsed_df.filter(F.col("reason").isNull()).drop(
            "reason", "line_text"
        )
        run_concurrently(
            spark,
            [
                lambda: orders_table.append(valid_df, label),
                lambda: rejects_table.append(
                    uploads.rejected_records(parsed_df), label
                ),
            ],
        )
    manifest_table.append(uploads.file_statuses(uploads_df), label)
    return orders_table.read()


def run_any_layout_etl(
    spark: SparkSession, source: str, warehouse: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Clean and load uploads of unknown layouts into one star schema; return the column catalogue.

    Columns without a business role are passed through as ``extras``. A feature is null for rows
    whose layout lacks its input columns, and omitted if no layout has them. The catalogue records
    how each column of each layout was interpreted.
    """
    uploads_df = uploads.with_headers(feeds.read_feed(spark, source, "partner_files"))
    catalogue_table = Table(spark, warehouse, LAYOUT_COLUMNS)
    with Scratch(spark) as scratch:
        harmonized = layouts.harmonize(uploads_df, scratch)
        enriched_df = layouts.null_undated_late_flags(
            add_features_with_eager_stats(harmonized.lines, harmonized.roles, policy)
        )
        outputs = {
            catalogue_table: harmonized.catalogue,
            Table(spark, warehouse, CLEAN_ORDERS, CSV): cleaning.drop_tracking_columns(
                enriched_df
            ),
            Table(spark, warehouse, LAYOUT_REJECTS): harmonized.rejected,
            Table(spark, warehouse, LAYOUT_FILES): uploads.file_statuses(uploads_df),
        }
        run_concurrently(
            spark,
            [
                lambda: write_star_schema(
                    enriched_df,
                    harmonized.roles,
                    warehouse,
                    FIRST_SEEN,
                    layouts.PASSTHROUGH_COLUMNS,
                ),
                lambda: replace_tables(outputs),
            ],
        )
    return catalogue_table.read()
