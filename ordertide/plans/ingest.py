"""CSV ingestion for order export records and whole-file partner uploads."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.notations import LENIENT_FORMATS
from ordertide.jobs import exports, partners, typed_load
from ordertide.jobs.warehouse import read_fact
from ordertide.operators import headers
from ordertide.sources import feeds, order_export, uploads
from ordertide.sources.order_export import OrderExport
from ordertide.sources.scratch import new_scratch_path


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's valid records into typed columns, handling quotes and null markers."""
    export = OrderExport.from_landed_lines(feeds.load(spark, data_dir, "order_csv"))
    return order_export.filter_accepted(export.parsed("record_no"))


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export's invalid records and return them with their rejection reasons."""
    source_path = feeds.feed_path(data_dir, "order_csv")
    return exports.quarantine_bad_lines(
        spark, source_path, new_scratch_path(spark, "quarantine")
    )


def notation_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with lenient date and number formats; return initial and round-trip results."""
    source_path = feeds.feed_path(data_dir, "order_csv")
    output_dir = new_scratch_path(spark, "typed")
    return typed_load.load_typed_orders(spark, source_path, output_dir, LENIENT_FORMATS)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each upload's column names and flag any that become empty or duplicated."""
    return headers.header_fields(_load_uploads(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded column's data type from all of its values."""
    return headers.column_types(_load_uploads(spark, data_dir))


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the seven business columns in each upload using only its header."""
    return headers.column_roles(_load_uploads(spark, data_dir))


def partner_files_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into a single table with the seven business columns."""
    source_path = feeds.feed_path(data_dir, "partner_files")
    return partners.load_partner_files(
        spark, source_path, new_scratch_path(spark, "partners")
    )


def any_layout_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich all uploads into a fact table, preserving extra columns."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    partners.run_any_layout_etl(
        spark, feeds.feed_path(data_dir, "partner_files"), warehouse_dir
    )
    return read_fact(spark, warehouse_dir)


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.with_headers(feeds.load(spark, data_dir, "partner_files"))
