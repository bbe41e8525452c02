"""Tune the random forest sales model, save the best model and use it for batch prediction."""

from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.errors import MissingInputError
from ordertide.functions.numbers import as_double
from ordertide.jobs.warehouse import read_fact
from ordertide.models import tuning
from ordertide.models.forest import Forest, ForestParams
from ordertide.models.sales_model import TIER_CODE, encode_risk_tier
from ordertide.sources.store import Table

TUNING_RESULTS = "tuning_results"
PREDICTED_SALES = "predicted_sales"


def tune_forest(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Cross-validate hyperparameters, save the best model and return each candidate's RMSE."""
    return tune_and_save(read_fact(spark, warehouse, "sales"), output)


def tune_and_save(
    fact: DataFrame, output: str, candidates: Sequence[ForestParams] = tuning.CANDIDATES
) -> DataFrame:
    """Like ``tune_forest``, but take a fact DataFrame instead of a warehouse path.

    The best candidate's row includes the ``model_path`` for ``RandomForestRegressionModel.load``,
    the ordered ``features``, the ``tiers`` in encoding order, and the RMSE on the held-out test
    set, which is not used for model selection.
    """
    spark = fact.sparkSession
    tuning_result = tuning.tune(fact, candidates)
    forest = tuning_result.model.forest
    trials = [
        {**asdict(params), "cv_rmse": rmse, "is_best": params == tuning_result.best}
        for params, rmse in tuning_result.errors.items()
    ]
    best_model_columns = {
        "test_rmse": tuning_result.model.metrics().select("rmse").scalar(),
        "features": F.lit(",".join(forest.features)),
        "tiers": F.lit(",".join(tuning_result.model.tiers)),
        "model_path": F.lit(forest.save(output)).cast("string"),
    }
    results_table = Table(spark, output, TUNING_RESULTS)
    results_table.replace(
        spark.createDataFrame(pa.Table.from_pylist(trials))
        .withColumn("cv_rmse", as_double("cv_rmse"))
        .withColumns(
            {
                name: F.when(F.col("is_best"), value)
                for name, value in best_model_columns.items()
            }
        )
    )
    return results_table.read()


def predict_sales(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Score the fact table with the tuned model, then write and return the sales predictions.

    Uses the model that ``tune_forest`` last saved in ``output``; the warehouse may have changed
    since, or differ from the one used for tuning. Rows with a missing feature are dropped.
    """
    best_trial = Table(spark, output, TUNING_RESULTS).read().filter("is_best").first()
    if not best_trial.model_path:
        raise MissingInputError(
            f"the last tuning in {output} had no rows, and saved no model"
        )
    features = best_trial.features.split(",")
    input_columns = [
        "stockout_risk_tier" if name == TIER_CODE else name for name in features
    ]
    fact = read_fact(spark, warehouse, *input_columns)
    if best_trial.tiers:
        fact = encode_risk_tier(fact, best_trial.tiers.split(","))
    passthrough_columns = [
        name for name in ("line_id", "sales") if name in fact.columns
    ]
    features_df = fact.select(*passthrough_columns, *features).dropna(subset=features)
    predictions_table = Table(spark, output, PREDICTED_SALES)
    predictions_table.replace(
        Forest.load(best_trial.model_path, features).predict(features_df)
    )
    return predictions_table.read()
