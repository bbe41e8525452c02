"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.warehouse import store_fact
from ordertide.operators.features import (
    STANDARD_ROLES,
    add_features,
    add_features_with_eager_stats,
)
from ordertide.operators.star import build_fact
from ordertide.sources import feeds
from ordertide.sources.scratch import new_scratch_path


def load_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines from the ``order_history`` feed."""
    return feeds.load(spark, data_dir, "order_history")


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines with derived features. Only the features a query uses are computed."""
    return add_features(load_order_history(spark, data_dir), STANDARD_ROLES)


def load_scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``load_order_lines``, but precompute the risk statistics once for multi-pass queries."""
    return add_features_with_eager_stats(
        load_order_history(spark, data_dir), STANDARD_ROLES
    )


def fact_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Write the order history fact table to a new warehouse directory and return its path."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    store_fact(
        build_fact(load_order_history(spark, data_dir), STANDARD_ROLES), warehouse_dir
    )
    return warehouse_dir
