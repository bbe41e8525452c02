"""Queries for deriving order line features and for building and maintaining the star schema."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.numbers import decimals_as_doubles
from ordertide.jobs import maintenance, warehouse
from ordertide.operators import changes, features, star
from ordertide.plans.inputs import fact_warehouse, load_order_history
from ordertide.sources import files
from ordertide.sources.feeds import feed_path, load
from ordertide.sources.scratch import new_scratch_path


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's order year, month, quarter, ISO week and day of week."""
    calendar_columns = [
        "order_year",
        "order_month",
        "order_quarter",
        "order_week",
        "order_dayofweek",
    ]
    return features.add_calendar(load_order_history(spark, data_dir)).select(
        "line_id", *calendar_columns
    )


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's order-to-shipment delay in whole days."""
    return features.add_delivery(load_order_history(spark, data_dir)).select(
        "line_id", "delivery_delay_days"
    )


def late_delivery_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each line with 1 if it shipped more than three whole days after the order, else 0."""
    return features.add_delivery(load_order_history(spark, data_dir)).select(
        "line_id", "is_late_delivery"
    )


def revenue_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's revenue per unit."""
    return features.add_unit_revenue(load_order_history(spark, data_dir)).select(
        "line_id", "revenue_per_unit"
    )


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's profit as a percentage of its sales."""
    return features.add_margin(load_order_history(spark, data_dir)).select(
        "line_id", "profit_margin_pct"
    )


def stockout_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each line's stock-out risk by how unusually high its quantity is relative to sales."""
    scored_df = features.add_stockout_risk(load_order_history(spark, data_dir))
    return scored_df.select("line_id", "stockout_risk_score")


def stockout_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line's stock-out risk as ``Low``, ``Medium`` or ``High``."""
    scored_df = features.add_stockout_risk(load_order_history(spark, data_dir))
    return scored_df.select("line_id", "stockout_risk_tier")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per order line with calendar, delay, margin and stock-out risk columns."""
    return decimals_as_doubles(
        star.build_fact(load_order_history(spark, data_dir), features.STANDARD_ROLES)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product category dimension with surrogate keys in order of first appearance."""
    return star.dim_product(load_order_history(spark, data_dir))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market dimension with surrogate keys in order of first appearance."""
    return star.dim_region(load_order_history(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from distinct order timestamps and their calendar attributes."""
    return star.dim_date(load_order_history(spark, data_dir))


def write_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and reload the star schema, then total lines and sales by product, region and year."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    warehouse.build_star(spark, feed_path(data_dir, "order_history"), warehouse_dir)
    return star.totals_by_dimension(
        *warehouse.read_star_schema(spark, warehouse_dir).values()
    )


def read_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table to a new warehouse and read it back."""
    return decimals_as_doubles(
        warehouse.read_fact(spark, fact_warehouse(spark, data_dir))
    )


def fact_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, updated and cancelled lines into the stored fact table and return it."""
    updates_path = feed_path(data_dir, "order_updates")
    warehouse_dir = fact_warehouse(spark, data_dir)
    return decimals_as_doubles(
        maintenance.upsert_fact(spark, updates_path, warehouse_dir)
    )


def fact_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two upserts and a cleanup, then compute control totals from the fact Parquet files."""
    updates_path = feed_path(data_dir, "order_updates")
    warehouse_dir = fact_warehouse(spark, data_dir)
    maintenance.upsert_fact(spark, updates_path, warehouse_dir)
    schema = maintenance.upsert_fact(spark, updates_path, warehouse_dir).schema
    fact_path = files.join(warehouse_dir, warehouse.FACT)
    maintenance.clean_up_table(spark, fact_path)
    return star.control_totals(spark.read.schema(schema).parquet(fact_path))


def product_dimension_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new product names from the change feed to the stored dimension and return it."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    maintenance.store_product_names(
        spark, feed_path(data_dir, "order_history"), warehouse_dir
    )
    return maintenance.append_product_names(
        spark, feed_path(data_dir, "order_updates"), warehouse_dir
    )


def monthly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly market totals before and after the change feed, flagging restated totals."""
    history_path = feed_path(data_dir, "order_history")
    updates_path = feed_path(data_dir, "order_updates")
    warehouse_dir = new_scratch_path(spark, "warehouse")
    maintenance.store_monthly_totals(spark, history_path, warehouse_dir)
    return decimals_as_doubles(
        maintenance.refresh_monthly_totals(
            spark, history_path, updates_path, warehouse_dir
        )
    )


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each line's dates, product, market and amounts."""
    tracked_columns = [
        "sku_id",
        "order_date",
        "ship_date",
        "product_type",
        "market",
        "sales",
        "quantity",
    ]
    lines = load_order_history(spark, data_dir).select("line_id", *tracked_columns)
    updates = load(spark, data_dir, "order_updates")
    return decimals_as_doubles(changes.build_line_history(lines, updates))
