"""Apply the change feed of updated, new and cancelled order lines to stored tables.

A change always overrides the stored line, and changes arrive out of order. These jobs therefore
need the full feed since the history was loaded. Reapplying the feed is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.errors import MissingInputError
from ordertide.jobs.warehouse import read_fact, store_fact
from ordertide.operators import changes, star
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.sources import feeds, files
from ordertide.sources.scratch import Scratch
from ordertide.sources.store import Table

PRODUCT_NAMES = "dim_product_name"
MONTHLY_TOTALS = "monthly_totals"


def upsert_fact(
    spark: SparkSession, updates: str, warehouse: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Merge the change feed into the fact table, recompute its features and return it.

    New dimension rows are inserted first, so referential integrity holds even if the job is
    interrupted. The feed is ranked once and the fact table is shuffled once.
    """
    updates_df = feeds.read_feed(spark, updates, "order_updates")
    fact = read_fact(spark, warehouse, *star.FACT_COLUMNS)
    with Scratch(spark) as scratch:
        latest_updates_df = scratch.stage(changes.get_latest_updates(updates_df))
        _extend_dimensions(changes.filter_not_cancelled(latest_updates_df), warehouse)
        merged_df = scratch.stage(changes.merged_lines(fact, latest_updates_df))
        store_fact(changes.recompute_features(merged_df, policy), warehouse)
    return read_fact(spark, warehouse)


def clean_up_table(spark: SparkSession, table: str) -> DataFrame:
    """Delete a table's superseded versions and incomplete writes, and report file and byte counts.

    Only folders written by the current process are deleted, so a wrong path cannot cause data
    loss. Folders from earlier runs are reported with ``is_freed`` false, for their owner to
    delete. Once none remain, the table's folder can be read as plain Parquet. Current files are
    never modified, so an interrupted cleanup is safe to rerun. Must not run concurrently with a
    write to the table.
    """
    parent_dir, separator, name = table.rstrip("/").rpartition("/")
    target_table = Table(spark, parent_dir if separator else ".", name)
    if not target_table.exists():
        raise MissingInputError(f"no completely written table at {table}")
    report_rows = [
        (folder, *files.disk_usage(spark, folder), target_table.discard_if_own(folder))
        for folder in target_table.unused_folders()
    ]
    schema = "folder string, file_count bigint, byte_count bigint, is_freed boolean"
    return spark.createDataFrame(report_rows, schema)


def store_product_names(spark: SparkSession, history: str, warehouse: str) -> None:
    """Initialize the product name dimension from an order history."""
    named_lines_df = feeds.read_feed(spark, history, "order_history").dropna(
        subset="product_name"
    )
    dim_df = star.build_dimension(
        named_lines_df, "product_name", "product_id", "line_id"
    )
    Table(spark, warehouse, PRODUCT_NAMES).replace(
        dim_df.withColumn("is_new", F.lit(False))
    )


def append_product_names(
    spark: SparkSession, updates: str, warehouse: str
) -> DataFrame:
    """Append new product names from the change feed and return the full dimension.

    Only new rows are written, so existing surrogate keys cannot change.
    """
    table = Table(spark, warehouse, PRODUCT_NAMES)
    updates_df = feeds.read_feed(spark, updates, "order_updates")
    named_lines_df = changes.filter_not_cancelled(updates_df).dropna(
        subset="product_name"
    )
    new_rows_df = star.new_dimension_rows(
        table.read(), named_lines_df, "product_name", "product_id", "update_id"
    )
    _append_rows(table, new_rows_df.withColumn("is_new", F.lit(True)))
    return table.read()


def store_monthly_totals(spark: SparkSession, history: str, warehouse: str) -> None:
    """Write an order history's line counts and sales totals by month and market."""
    lines_df = feeds.read_feed(spark, history, "order_history")
    Table(spark, warehouse, MONTHLY_TOTALS).replace(changes.monthly_totals(lines_df))


def refresh_monthly_totals(
    spark: SparkSession, history: str, updates: str, warehouse: str
) -> DataFrame:
    """Restate the stored monthly totals from the change feed and return them."""
    table = Table(spark, warehouse, MONTHLY_TOTALS)
    lines_df = feeds.read_feed(spark, history, "order_history")
    updates_df = feeds.read_feed(spark, updates, "order_updates")
    table.replace(changes.restate_totals(table.read(), lines_df, updates_df))
    return table.read()


def _extend_dimensions(lines_df: DataFrame, warehouse: str) -> None:
    new_row_builders = {
        "dim_product": lambda dim_df: star.new_dimension_rows(
            dim_df, lines_df, "product_type", "product_id", "update_id"
        ),
        "dim_region": lambda dim_df: star.new_dimension_rows(
            dim_df, lines_df, "market", "region_id", "update_id"
        ),
        "dim_date": lambda dim_df: star.dim_date(lines_df).join(
            dim_df, "date", "left_anti"
        ),
    }
    for name, build_new_rows in new_row_builders.items():
        table = Table(lines_df.sparkSession, warehouse, name)
        if table.exists():
            _append_rows(table, build_new_rows(table.read()))


def _append_rows(table: Table, df: DataFrame) -> None:
    table.append(df, f"addition-{len(table.labels())}")
