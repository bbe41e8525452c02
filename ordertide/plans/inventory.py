"""Inventory queries for product rankings, demand patterns and stock-outs."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.planning import build_sku_master
from ordertide.operators import demand, products
from ordertide.plans.inputs import load_order_history, load_order_lines
from ordertide.sources import feeds
from ordertide.sources.scratch import new_scratch_path


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute cumulative revenue shares."""
    return products.product_pareto(load_order_history(spark, data_dir))


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per market and quarter."""
    return products.top_products_per_market(load_order_lines(spark, data_dir))


def sku_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's risk tier distribution and revenue from high-risk lines."""
    return products.sku_risk_distribution(load_order_lines(spark, data_dir))


def loss_making_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loss-making lines of normally profitable SKUs and compute the lost profit."""
    return products.loss_making_lines(load_order_lines(spark, data_dir))


def rolling_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day sales and units per SKU."""
    return products.rolling_demand(load_order_history(spark, data_dir))


def sku_demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each SKU an ABC class and a demand pattern: smooth, erratic, intermittent or lumpy."""
    return demand.demand_classes(load_order_lines(spark, data_dir))


def sku_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a SKU's unit sales far exceeded its recent baseline."""
    return demand.detect_demand_spikes(load_order_history(spark, data_dir))


def suspected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect improbably long gaps in each SKU's sales and estimate their cost."""
    return demand.detect_stockouts(load_order_history(spark, data_dir))


def product_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's safety stock and reorder point from its demand and lead time."""
    return products.reorder_points(feeds.load(spark, data_dir, "raw_orders"))


def sku_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each SKU's canonical name and category, and quantify the records that differ."""
    source_path = feeds.feed_path(data_dir, "order_history")
    return build_sku_master(spark, source_path, new_scratch_path(spark, "master"))
