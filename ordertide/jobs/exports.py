"""Small jobs on a loaded export: clean CSV output, imputation, quarantine and quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.etl import CLEAN_ORDERS, REJECTED_LINES
from ordertide.operators import cleaning, quality, sketches
from ordertide.operators.features import add_features
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.sources import feeds, order_export
from ordertide.sources.order_export import OrderExport
from ordertide.sources.scratch import Scratch, checkpoint_frame
from ordertide.sources.store import CSV, Table

IMPUTED_ORDERS = "filled_orders"
LINE_FINDINGS = "line_findings"


def export_clean_csv(
    spark: SparkSession, source: str, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Clean loaded raw orders, add features, write them as UTF-8 CSV, and return the result."""
    clean_table = Table(spark, output, CLEAN_ORDERS, CSV)
    raw_df = feeds.read_feed(spark, source, "raw_orders")
    with Scratch(spark) as scratch:
        clean_table.replace(
            add_features(cleaning.clean(raw_df, scratch).rows, policy=policy)
        )
    return clean_table.read()


def fill_approximately(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write loaded raw orders imputed with approximate medians, and return the medians.

    A sketch's result depends on merge order, so the medians are computed only once.
    """
    raw_df = feeds.read_feed(spark, source, "raw_orders")
    medians_df = checkpoint_frame(sketches.approximate_medians(raw_df))
    Table(spark, output, IMPUTED_ORDERS).replace(
        cleaning.fill_missing_values(raw_df, sketches.to_imputation_stats(medians_df))
    )
    return medians_df


def quarantine_bad_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Quarantine malformed landed CSV lines with their rejection reasons, and return them."""
    export = OrderExport.from_landed_lines(feeds.read_feed(spark, source, "order_csv"))
    quarantine_table = Table(spark, output, REJECTED_LINES)
    quarantine_table.replace(order_export.rejected(export.parsed()))
    return quarantine_table.read()


def review_order_lines(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Run data quality checks on order history lines, then write and return the violations."""
    findings_table = Table(spark, output, LINE_FINDINGS)
    findings_table.replace(
        quality.validate_lines(feeds.read_feed(spark, history, "order_history"))
    )
    return findings_table.read()
