"""Train and save the random forest sales model, and score changed order lines in later runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.numbers import as_double
from ordertide.models.forest import Forest
from ordertide.models.sales_model import TIER, TIER_CODE, SalesModel, encode_risk_tier
from ordertide.operators import changes, features
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.sources import feeds, files
from ordertide.sources.store import Table

SALES_MODEL = "sales_model"
SCORED_LINES = "scored_lines"


def train_sales_model(
    spark: SparkSession, history: str, model: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Train and save the sales model on an order history, and return its scoring metadata.

    The metadata includes the means and standard deviations for the risk score, the tier threshold
    and the tiers in encoding order. It is written after the forest, so it also marks the model as
    complete.
    """
    lines_df = feeds.read_feed(spark, history, "order_history")
    risk_stats = features.collect_risk_statistics(features.risk_statistics(lines_df))
    sales_model = SalesModel.train(
        features.add_features(lines_df, features.STANDARD_ROLES, policy, risk_stats)
    )
    forest_path = sales_model.forest.save(model)
    metadata_columns = {
        # Store a relative path so the model folder can be copied elsewhere.
        "trees": F.lit(
            forest_path and forest_path.removeprefix(files.join(model, ""))
        ).cast("string"),
        "features": F.lit(sales_model.forest.features),
        "label_range": F.lit(list(sales_model.forest.label_range)).cast(
            "array<double>"
        ),
        "risk_scale": risk_stats,
        "tier_edge": F.lit(float(policy.tier_edge)),
        "tiers": F.lit(sales_model.tiers),
    }
    metadata_table = Table(spark, model, SALES_MODEL)
    metadata_table.replace(
        spark.range(1, numPartitions=1).withColumns(metadata_columns).drop("id")
    )
    return metadata_table.read()


def score_changed_lines(
    spark: SparkSession, model: str, updates: str, output: str
) -> DataFrame:
    """Score new and updated lines with a saved model, then write and return the predictions.

    Only the latest update of each line is scored; lines whose latest update is a cancellation are
    skipped. The prediction is null if the line has no order date, its tier was not seen in
    training, or the training set was empty.
    """
    metadata_df = Table(spark, model, SALES_MODEL).read()
    metadata = metadata_df.first()
    forest_path = metadata.trees and files.join(model, metadata.trees)
    for subdir in ("metadata", "treesMetadata", "data") if forest_path else ():
        files.require_path(
            spark,
            files.join(forest_path, subdir, "part-*"),
            "a part of the sales model",
        )
    forest = Forest.load(forest_path, metadata.features, tuple(metadata.label_range))
    lines_df = features.add_features(
        changes.get_latest_upserts(feeds.read_feed(spark, updates, "order_updates")),
        features.STANDARD_ROLES,
        Policy(tier_edge=metadata.tier_edge),
        features.collect_risk_statistics(metadata_df.select("risk_scale.*")),
    )
    encoded_df = encode_risk_tier(lines_df, metadata.tiers).fillna(0, metadata.features)
    is_scorable = F.col("order_date").isNotNull() & (F.col(TIER_CODE) >= 0)
    scored_df = forest.predict(encoded_df).select(
        "line_id",
        "update_id",
        TIER,
        as_double("sales").alias("label"),
        F.when(is_scorable, F.col("prediction")).alias("prediction"),
    )
    predictions_table = Table(spark, output, SCORED_LINES)
    predictions_table.replace(scored_df)
    return predictions_table.read()
