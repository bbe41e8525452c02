"""Schemas and readers for the Parquet feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources import files

_ORDER_LINE_SCHEMA = (
    "line_id bigint, order_id bigint, customer_id bigint, sku_id bigint, "
    "order_date timestamp_ntz, ship_date timestamp_ntz, ship_mode string, product_type string, "
    "product_name string, market string, country string, sales decimal(12,2), quantity bigint, "
    "profit decimal(12,2), loaded_at timestamp_ntz"
)

SCHEMAS = {
    "order_history": _ORDER_LINE_SCHEMA,
    "order_updates": (
        f"update_id bigint, updated_at timestamp_ntz, is_cancelled boolean, {_ORDER_LINE_SCHEMA}"
    ),
    "order_csv": "record_no bigint, file_name string, content binary",
    "raw_orders": (
        "line_id bigint, order_id bigint, order_date string, ship_date string, ship_mode string, "
        "product_type string, product_name string, market string, country string, sales double, "
        "quantity bigint, profit double, discount_rate double, lead_time bigint, note string"
    ),
    "partner_files": "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "plan_entries": (
        "entry_id bigint, plan_line_id bigint, issued_at timestamp_ntz, plan_year bigint, "
        "plan_quarter bigint, product_type string, market string, planned_sales decimal(12,2)"
    ),
}


def feed_path(data_dir: str, feed: str) -> str:
    """Return the feed's path in ``data_dir``, which may be a Parquet file or a directory."""
    return files.join(data_dir, f"{feed}.parquet")


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the feed at ``path``. The explicit schema avoids a scan of the Parquet footers."""
    files.require_path(spark, path, feed)
    return spark.read.schema(SCHEMAS[feed]).parquet(path)


def stream_feed(
    spark: SparkSession, path: str, feed: str, batch_bytes: int
) -> DataFrame:
    """Read the feed at ``path`` as a file stream, with about ``batch_bytes`` per micro-batch."""
    files.require_path(spark, path, feed)
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[feed]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def load(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed from its default path in ``data_dir``."""
    return read_feed(spark, feed_path(data_dir, feed), feed)
