"""Build the planning tables: the SKU master and the forecast-versus-plan outlook."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.models import outlook
from ordertide.operators import sku_master
from ordertide.operators.features import add_calendar
from ordertide.sources import feeds
from ordertide.sources.scratch import Scratch
from ordertide.sources.store import Table

SKU_MASTER = "sku_master"
MISFILED_LINES = "misfiled_lines"
PLAN_OUTLOOK = "plan_outlook"


def build_sku_master(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write and return a table with the canonical name and category of each SKU.

    Order lines with a different name or category split a SKU's revenue in the product reports.
    They are written separately for review, with both their original and canonical values.
    """
    lines_df = feeds.read_feed(spark, history, "order_history")
    master_table = Table(spark, output, SKU_MASTER)
    mismatch_table = Table(spark, output, MISFILED_LINES)
    with Scratch(spark) as scratch:
        canonical_df = scratch.stage(sku_master.choices(sku_master.spellings(lines_df)))
        mismatch_table.replace(sku_master.find_mismatched_lines(lines_df, canonical_df))
        master_table.replace(
            sku_master.with_mismatch_totals(canonical_df, mismatch_table.read())
        )
    return master_table.read()


def refresh_plan_outlook(
    spark: SparkSession, history: str, plan: str, output: str
) -> DataFrame:
    """Write and return the forecast-versus-plan outlook for the next two quarters."""
    lines_df = add_calendar(feeds.read_feed(spark, history, "order_history"))
    plan_df = feeds.read_feed(spark, plan, "plan_entries")
    table = Table(spark, output, PLAN_OUTLOOK)
    table.replace(outlook.plan_outlook(lines_df, plan_df))
    return table.read()
