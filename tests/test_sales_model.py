"""Tests for the random forest sales models, evaluated on held-out data."""

import json
import math
import shutil

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from ordertide.errors import MissingInputError
from ordertide.frames import union_by_name
from ordertide.functions.numbers import as_double
from ordertide.jobs import scoring
from ordertide.jobs.model_selection import predict_sales, tune_and_save
from ordertide.jobs.warehouse import store_fact
from ordertide.models import sales_model, tuning
from ordertide.models.forest import BAGS, Forest, ForestParams
from ordertide.models.sales_model import SalesModel
from ordertide.models.splits import hash_bucket
from ordertide.operators import changes
from ordertide.operators.features import add_calendar
from ordertide.plans import forecasts, learning
from ordertide.plans.inputs import load_order_lines, load_scored_lines
from ordertide.plans.statements import load_statement
from ordertide.sources import feeds
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import create_enriched_lines_df, make_order_line, update, write_file

SMALL_FOREST = ForestParams(trees=30, max_depth=4)


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return SalesModel.train(load_scored_lines(spark, sample_dir))


@pytest.fixture(scope="module")
def rows(model):
    return (
        model.rows.drop("label", "split")
        .join(model.predictions(), "line_id")
        .toPandas()
    )


def test_split_holds_out_20_percent_of_each_year(spark, sample_dir, rows):
    for subset in [rows, *[year_rows for _, year_rows in rows.groupby("order_year")]]:
        assert (
            abs((subset.split == "test").sum() - len(subset) / 5)
            <= 2 * math.sqrt(len(subset)) + 1
        )
    split_df = learning.train_test_split(spark, sample_dir)
    assert dict(collect_rows(split_df)) == dict(zip(rows.line_id, rows.split))


def test_forest_is_no_worse_than_tier_mean_baseline(model, rows):
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert model.forest.model.getNumTrees == 100
    assert train.prediction.isna().all()
    assert test.prediction.between(train.label.min(), train.label.max()).all()
    baseline = test.stockout_risk_tier_enc.map(
        train.groupby("stockout_risk_tier_enc").label.mean()
    )
    assert rmse(test.label - test.prediction) <= 1.02 * rmse(test.label - baseline)


def test_metrics_match_values_recomputed_from_predictions(model, rows):
    test = rows[rows.split == "test"]
    errors = test.label - test.prediction
    r2 = 1 - rmse(errors) ** 2 / test.label.var(ddof=0)
    mae = round(errors.abs().mean(), 2)
    expected = (len(rows), len(test), mae, round(rmse(errors), 2), round(r2, 3))
    assert collect_rows(model.metrics()) == [expected]


def test_lookup_predictions_match_direct_predictions(model):
    test_df = model.rows.where("split = 'test'")
    lookup_df, direct_df = (model.scored(test_df, limit) for limit in (10**6, 0))
    assert sorted(collect_rows(lookup_df.select("line_id", "prediction"))) == sorted(
        collect_rows(direct_df.select("line_id", "prediction"))
    )


def test_model_is_independent_of_partitioning(spark, awkward_dir):
    lines_df = load_scored_lines(spark, awkward_dir)
    original_df, repartitioned_df = (
        SalesModel.train(df).predictions() for df in (lines_df, lines_df.repartition(7))
    )
    assert_same_rows(collect_rows(original_df), collect_rows(repartitioned_df))


def test_feature_importance_identifies_predictive_feature(spark):
    lines = [
        make_order_line(f"{year}-03-09", sales=year % 10)
        for year in (2021, 2022)
        for _ in range(100)
    ]
    importances = SalesModel.train(
        create_enriched_lines_df(spark, lines)
    ).forest.importances()
    assert importances == {
        name: float(name == "order_year") for name in sales_model.FEATURES
    }


def test_model_learns_seasonality_despite_null_values(spark):
    months = [month for month in range(1, 13) for _ in range(60)]
    seasonal_lines = [
        make_order_line(f"2022-{month:02}-15", sales=300 if month > 9 else 100)
        for month in months
    ]
    incomplete_lines = [
        make_order_line(None),
        make_order_line(sales=None),
        make_order_line(quantity=None),
        make_order_line(delay=None, market=None),
    ]
    metrics = (
        SalesModel.train(
            create_enriched_lines_df(spark, seasonal_lines + incomplete_lines)
        )
        .metrics()
        .first()
    )
    assert metrics.model_rows == len(seasonal_lines) + 2
    assert metrics.r2 > 0.99


def test_empty_input_returns_empty_results(spark, empty_dir):
    assert learning.forest_predict(spark, empty_dir).isEmpty()
    assert learning.forest_time_holdout(spark, empty_dir).isEmpty()
    assert learning.sales_scoring_job(spark, empty_dir).isEmpty()
    assert collect_rows(learning.holdout_metrics(spark, empty_dir)) == [
        (0, 0, None, None, None)
    ]
    importances = dict(collect_rows(learning.feature_importance(spark, empty_dir)))
    assert importances == dict.fromkeys(sales_model.FEATURES, 0)
    assert (
        learning.forest_tuning(spark, empty_dir).where("cv_rmse IS NOT NULL").isEmpty()
    )
    sections = dict(collect_rows(forecasts.write_report_json(spark, empty_dir)))
    assert json.loads(sections["model_metrics"])["random_forest"]["rmse"] is None


def test_forest_beats_category_mean_baseline_on_time_holdout(spark, sample_dir):
    lines_df = load_order_lines(spark, sample_dir).dropna(
        subset=["order_date", "sales"]
    )
    actuals_df = lines_df.selectExpr(
        "line_id", "nvl(product_type, '') AS kind", "double(sales) AS sales"
    )
    joined = actuals_df.join(
        learning.forest_time_holdout(spark, sample_dir), "line_id", "left"
    ).toPandas()
    train = joined[joined.period.isna()]
    test = joined[joined.period.notna()]
    assert test.period.nunique() == 6
    baseline = test.kind.map(train.groupby("kind").sales.mean())
    assert rmse(test.label - test.prediction) < rmse(test.label - baseline)


def test_forest_matches_category_mean_baseline_at_high_cardinality(spark):
    rng = np.random.default_rng(0)
    categories = np.arange(24_000) % 2000
    sales = (
        rng.uniform(50, 5000, 2000)[categories] + rng.normal(0, 5, len(categories))
    ).round(2)
    order_dates = ["2021-03-05"] * 20_000 + ["2022-03-05"] * 4000
    lines = [
        make_order_line(date, product_type=str(category), sales=amount)
        for date, category, amount in zip(order_dates, categories, sales)
    ]
    predictions = sales_model.predict_latest_months(
        create_enriched_lines_df(spark, lines), test_months=1
    ).toPandas()
    baseline = sales[:20_000].reshape(-1, 2000).mean(axis=0)[predictions.line_id % 2000]
    assert rmse(predictions.label - predictions.prediction) <= 1.05 * rmse(
        predictions.label - baseline
    )


def test_holdout_sales_do_not_leak_into_training(spark, awkward_dir):
    lines_df = load_order_lines(spark, awkward_dir)
    perturbed_df = lines_df.withColumn(
        "sales", F.expr("if(order_year = 2022, -sales, sales)")
    )
    predictions_df = sales_model.predict_latest_months(lines_df).drop("label")
    perturbed_predictions_df = sales_model.predict_latest_months(perturbed_df).drop(
        "label"
    )
    assert predictions_df.where("prediction IS NULL").isEmpty()
    assert_same_rows(
        collect_rows(predictions_df), collect_rows(perturbed_predictions_df)
    )


@pytest.mark.parametrize("earlier", [0, 1, 3])
def test_handles_unseen_and_null_features_with_few_training_rows(spark, earlier):
    train_lines = [
        make_order_line("2021-01-05", product_type=category, sales=8)
        for category in "ABC"[:earlier]
    ]
    test_lines = [
        make_order_line(product_type="Unseen", quantity=None),
        make_order_line(product_type=None),
    ]
    predictions_df = sales_model.predict_latest_months(
        create_enriched_lines_df(spark, train_lines + test_lines), test_months=1
    )
    assert [row.prediction for row in predictions_df.collect()] == [
        8 if earlier else None
    ] * 2


def test_tuning_saves_model_with_lowest_cv_rmse(spark, awkward_dir, tmp_path):
    results = tune_and_save(
        load_scored_lines(spark, awkward_dir), str(tmp_path)
    ).collect()
    (best,) = [row for row in results if row.is_best]
    assert best.cv_rmse == min(row.cv_rmse for row in results) and best.test_rmse > 0
    saved_model = RandomForestRegressionModel.load(best.model_path)
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == (
        best.trees,
        best.max_depth,
    )


def test_cv_rmse_matches_manual_line_level_cross_validation(spark, awkward_dir):
    result = tuning.tune(load_scored_lines(spark, awkward_dir), [SMALL_FOREST], folds=2)
    model, errors = result.model, []
    cells_df, lines_df = (
        df.where("split = 'train'") for df in (model.cells, model.rows)
    )
    for fold in range(2):
        train_df = cells_df.where(F.col("bag") % 2 != fold)
        forest = Forest.fit(train_df, model.forest.features, SMALL_FOREST)
        validation_df = forest.predict(
            lines_df.where(hash_bucket("bag", 2 * BAGS) % 2 == fold)
        )
        errors += [float(row.label) - row.prediction for row in validation_df.collect()]
    assert len(errors) == lines_df.count()
    assert result.errors[SMALL_FOREST] == pytest.approx(rmse(errors))


def test_saved_and_in_memory_models_score_updates_identically(spark, sample_dir, model):
    scored_df = learning.sales_scoring_job(spark, sample_dir)
    latest_upserts_df = changes.get_latest_upserts(
        feeds.load(spark, sample_dir, "order_updates")
    )
    risk_scores = run_sql(load_statement("stream_risk_scoring"), sample_dir)
    tiers_df = spark.createDataFrame(
        risk_scores.select(["update_id", sales_model.TIER])
    )
    lines_df = add_calendar(latest_upserts_df).join(tiers_df, "update_id")
    encoded_df = sales_model.encode_risk_tier(lines_df, model.tiers)
    dated_df = model.forest.predict(encoded_df.where("order_date IS NOT NULL"))
    undated_df = encoded_df.where("order_date IS NULL")
    expected_df = union_by_name(dated_df, undated_df).withColumn(
        "label", as_double("sales")
    )
    assert_same_rows(
        collect_rows(scored_df), collect_rows(expected_df.select(scored_df.columns))
    )


def test_scoring_requires_complete_model_and_predicts_null_for_incomplete_lines(
    spark, tmp_path
):
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "out"
    lines = [
        make_order_line(sales=10, quantity=9),
        make_order_line(sales=90, quantity=1),
    ] * 100
    overrides = [
        {"sales": 90},
        {"sales": None},
        {"sales": 90, "ordered": None},
        {"cancels": True},
    ]
    updates = [
        update(i, i, "2024-01-01", **fields) for i, fields in enumerate(overrides)
    ]
    history_path = write_file(tmp_path / "history.parquet", "order_history", lines)
    updates_path = write_file(tmp_path / "feed.parquet", "order_updates", updates)
    scoring.train_sales_model(spark, history_path, str(model_dir))
    shutil.copytree(model_dir, tmp_path / "torn", ignore=shutil.ignore_patterns("data"))
    for invalid_dir in ("absent", "torn"):
        with pytest.raises(MissingInputError):
            scoring.score_changed_lines(
                spark, str(tmp_path / invalid_dir), updates_path, str(output_dir)
            )
    assert not output_dir.exists()
    scored_df = scoring.score_changed_lines(
        spark, str(model_dir), updates_path, str(output_dir)
    )
    assert dict(collect_rows(scored_df.select("line_id", "prediction"))) == {
        0: 90,
        1: None,
        2: None,
    }


def test_saved_model_reuses_training_tier_encoding_on_new_data(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    with pytest.raises(MissingInputError, match="tuning_results"):
        predict_sales(spark, warehouse_dir, warehouse_dir)
    lines_df = create_enriched_lines_df(
        spark,
        [make_order_line(sales=10, quantity=9), make_order_line(sales=90, quantity=1)]
        * 200,
    )
    tune_and_save(lines_df, warehouse_dir, [SMALL_FOREST])
    store_fact(lines_df.where("stockout_risk_tier = 'Low'"), warehouse_dir)
    prediction_counts_df = (
        predict_sales(spark, warehouse_dir, warehouse_dir).groupBy("prediction").count()
    )
    assert collect_rows(prediction_counts_df) == [(pytest.approx(90, abs=10), 200)]
