"""Queries comparing sales with supply, the sales plan and prior months."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.jobs.planning import refresh_plan_outlook
from ordertide.operators import planning
from ordertide.plans.inputs import load_order_history, load_order_lines
from ordertide.sources import feeds
from ordertide.sources.scratch import new_scratch_path


def sales_variance_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly sales variance into volume and price effects."""
    return planning.price_volume_variance(load_order_lines(spark, data_dir))


def monthly_demand_vs_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units ordered, units shipped and backlog per category and month."""
    return planning.demand_vs_supply(load_order_history(spark, data_dir))


def quarterly_actuals_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly sales with the latest plan revision per category and market."""
    plan_entries = feeds.load(spark, data_dir, "plan_entries")
    return planning.actuals_vs_plan(load_order_lines(spark, data_dir), plan_entries)


def plan_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and error of each quarter's plan at lead times of 60, 30 and 0 days."""
    plan_entries = feeds.load(spark, data_dir, "plan_entries")
    return planning.plan_accuracy(load_order_lines(spark, data_dir), plan_entries)


def plan_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast for the next two quarters with the plan per category and market."""
    history_path, plan_path = (
        feeds.feed_path(data_dir, feed) for feed in ("order_history", "plan_entries")
    )
    return refresh_plan_outlook(
        spark, history_path, plan_path, new_scratch_path(spark, "outlook")
    )


def gap_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure streaks of critical, warning or stable supply status per category and market."""
    return planning.supply_status_streaks(load_order_lines(spark, data_dir))
