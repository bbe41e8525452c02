"""Individual cleaning steps, the full cleaning pipeline and data quality checks for the export."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs import exports
from ordertide.operators import cleaning, quality, roles
from ordertide.sources import feeds
from ordertide.sources.scratch import Scratch, new_scratch_path, checkpoint_frame


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the export."""
    return cleaning.drop_duplicate_rows(_load_raw_orders(spark, data_dir))


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's date strings into timestamps. ``lead_time`` remains numeric."""
    parsed_df = cleaning.parse_dates(_load_raw_orders(spark, data_dir))
    return parsed_df.select("line_id", "order_date", "ship_date", "lead_time")


def impute_numeric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each of the export's measure columns with its exact median."""
    raw_df = _load_raw_orders(spark, data_dir)
    return cleaning.impute_medians(
        raw_df.select("line_id", *cleaning.measure_columns(raw_df))
    )


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a copy of the export with single-pass approximate medians and return the medians."""
    source_path = feeds.feed_path(data_dir, "raw_orders")
    return exports.fill_approximately(
        spark, source_path, new_scratch_path(spark, "filled")
    )


def fill_and_strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the export's descriptive string columns and fill missing values with ``Unknown``."""
    raw_df = _load_raw_orders(spark, data_dir).drop("order_date", "ship_date")
    return cleaning.clean_text_columns(
        raw_df.select("line_id", *cleaning.text_columns(raw_df))
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export, parse dates, impute numeric values and clean strings."""
    return cleaning.clean(_load_raw_orders(spark, data_dir)).rows


def select_role_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the export's seven business columns, detected by name and data type."""
    return roles.select_role_columns(
        cleaning.parse_dates(
            cleaning.null_non_finite(_load_raw_orders(spark, data_dir))
        )
    )


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned orders with all features to CSV and read them back."""
    source_path = feeds.feed_path(data_dir, "raw_orders")
    return exports.export_clean_csv(
        spark, source_path, new_scratch_path(spark, "export")
    )


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ETL audit metrics: input rows, duplicates, imputations, late rate and table sizes."""
    dimension_keys = {
        "dim_product": "product_type",
        "dim_region": "market",
        "dim_date": "order_date",
    }
    with Scratch(spark) as scratch:
        cleaned = cleaning.clean(_load_raw_orders(spark, data_dir), scratch)
        dimensions = {
            name: cleaned.rows.select(key).dropna().distinct()
            for name, key in dimension_keys.items()
        }
        return checkpoint_frame(
            quality.with_table_row_counts(quality.build_load_audit(cleaned), dimensions)
        )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export with null and distinct counts per column and statistics per measure."""
    return quality.profile_columns(_load_raw_orders(spark, data_dir))


def conflicting_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export lines with conflicting versions that would be double-counted."""
    return quality.find_conflicting_lines(_load_raw_orders(spark, data_dir))


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lines with a missing or misleading delay, margin, unit revenue or risk value."""
    history_path = feeds.feed_path(data_dir, "order_history")
    return exports.review_order_lines(
        spark, history_path, new_scratch_path(spark, "findings")
    )


def double_booked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lines duplicated under different IDs and compute the overstated sales."""
    return quality.find_duplicate_bookings(feeds.load(spark, data_dir, "order_history"))


def month_close_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's lines and sales received by 0 to 90 days past month end."""
    return quality.close_completeness(feeds.load(spark, data_dir, "order_history"))


def _load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.load(spark, data_dir, "raw_orders")
