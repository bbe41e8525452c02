"""ML queries on order lines: sales and lateness prediction, delay effects and seasonal clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.numbers import decimals_as_doubles
from ordertide.jobs import scoring
from ordertide.jobs.model_selection import tune_and_save
from ordertide.models import (
    clusters,
    delay_effects,
    drift,
    lateness,
    sales_model,
    splits,
)
from ordertide.models.sales_model import SalesModel
from ordertide.plans.inputs import (
    load_order_history,
    load_order_lines,
    load_scored_lines,
)
from ordertide.sources.feeds import feed_path
from ordertide.sources.scratch import new_scratch_path


def encode_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's risk tier and its numeric encoding for the sales model."""
    encoded_df = sales_model.encode_risk_tier(load_scored_lines(spark, data_dir))
    return encoded_df.select("line_id", "stockout_risk_tier", sales_model.TIER_CODE)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales model's input: calendar features, the encoded risk tier and the label."""
    return decimals_as_doubles(
        sales_model.model_rows(load_scored_lines(spark, data_dir))
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the model's rows into training and test sets, holding out about 20%."""
    line_ids = (
        load_order_history(spark, data_dir)
        .dropna(subset=["order_date", "sales"])
        .select("line_id")
    )
    return splits.split_at_random(line_ids).select("line_id", "split")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and predict sales for the holdout set."""
    return SalesModel.train(load_scored_lines(spark, data_dir)).predictions()


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's error metrics on the holdout set."""
    return SalesModel.train(load_scored_lines(spark, data_dir)).metrics()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    importances = SalesModel.train(load_scored_lines(spark, data_dir)).importances()
    return spark.range(1, numPartitions=1).select(
        F.explode(importances).alias("feature", "importance")
    )


def forest_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest six months with a random forest, using features free of target leakage."""
    return sales_model.predict_latest_months(load_order_lines(spark, data_dir))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate candidate random forests, save the best and return each candidate's error."""
    results = tune_and_save(
        load_scored_lines(spark, data_dir), new_scratch_path(spark, "tuning")
    )
    return results.drop("model_path")


def sales_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then predict sales for new and updated order lines."""
    model_path = new_scratch_path(spark, "model")
    updates_path = feed_path(data_dir, "order_updates")
    scoring.train_sales_model(spark, feed_path(data_dir, "order_history"), model_path)
    return scoring.score_changed_lines(
        spark, model_path, updates_path, new_scratch_path(spark, "scores")
    )


def late_delivery_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-delivery probability at order time for lines in the latest six months."""
    return lateness.predict_lateness(load_order_lines(spark, data_dir))


def delay_bottleneck_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market, shipping mode and category effects on delay, controlling for one another."""
    return delay_effects.estimate_delay_effects(load_order_lines(spark, data_dir))


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into four clusters by seasonal demand profile."""
    return clusters.seasonal_clusters(load_order_lines(spark, data_dir))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift for each model input over the latest six months."""
    return drift.input_drift(load_order_lines(spark, data_dir))
