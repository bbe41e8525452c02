"""Validate the remaining fitted models against brute-force solutions or held-out data."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from ordertide.models import clusters, delay_effects, lateness
from ordertide.models.robust_trend import fit_lad_regression
from ordertide.plans import forecasts, learning
from ordertide.plans.inputs import load_order_lines
from ordertide.plans.statements import load_statement
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import create_enriched_lines_df, make_order_line

NULL = "<null>"


def load_history_df(data_dir):
    lines = run_sql(load_statement("history_features"), data_dir).to_pandas()
    return lines.fillna(dict.fromkeys(delay_effects.FACTORS, NULL))


def brute_force_min_absolute_error(x, y):
    """Return the minimum MAE over all point pairs, as an optimal LAD line passes through two points."""
    pairs = combinations(range(len(x)), 2)
    candidate_fits = [
        y[a] + (y[b] - y[a]) / (x[b] - x[a]) * (x - x[a]) for a, b in pairs
    ]
    return min((np.abs(y - fitted).mean() for fitted in candidate_fits), default=0)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 30])
def test_lad_regression_minimizes_absolute_error(size):
    rng = np.random.default_rng(size)
    for _ in range(30):
        x = np.sort(rng.choice(60, size, replace=False)).astype(float)
        heavy_tailed = rng.standard_cauchy(size)
        tied = rng.integers(0, 3, size) * 1.0
        for y in (heavy_tailed, tied, 1e9 + 0.1 * x, 0 * x):
            intercept, slope = fit_lad_regression(x, y)
            mae = np.abs(y - intercept - slope * x).mean()
            assert mae == pytest.approx(
                brute_force_min_absolute_error(x, y), rel=1e-6, abs=1e-6
            )


def test_lad_regression_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr("ordertide.models.robust_trend.MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_lad_regression(np.arange(30.0), np.random.default_rng(0).normal(size=30))


def test_robust_trend_fits_every_category_region_pair(spark, awkward_dir, empty_dir):
    lines = load_history_df(awkward_dir).dropna(subset=["order_date", "sales"])
    fits = forecasts.robust_daily_trend(spark, awkward_dir).fillna(NULL).collect()
    groups = lines.groupby(["product_type", "market"])
    assert len(fits) == len(groups)
    for fit in fits:
        group = groups.get_group((fit.category, fit.region))
        daily_sales = (
            group.groupby(group.order_date.dt.floor("D")).sales.sum().astype(float)
        )
        x = (daily_sales.index - daily_sales.index[0]).days.to_numpy()
        y = daily_sales.to_numpy()
        assert fit.day_count == len(daily_sales)
        assert fit.mae == pytest.approx(
            np.abs(y - fit.intercept - fit.slope * x).mean()
        )
        assert fit.mae == pytest.approx(brute_force_min_absolute_error(x, y))
    assert forecasts.robust_daily_trend(spark, empty_dir).isEmpty()


def test_delay_effects_match_row_level_least_squares(spark, data_dir):
    lines = load_history_df(data_dir).dropna(subset="delivery_delay_days")
    design = pd.get_dummies(
        lines[list(delay_effects.FACTORS)], prefix_sep="=", dtype=float
    )
    actual = learning.delay_bottleneck_effects(spark, data_dir).fillna(NULL).collect()
    assert len(actual) == len(design.columns)
    effects = np.linalg.lstsq(
        design.to_numpy(float), lines.delivery_delay_days.to_numpy(float)
    )[0]
    for factor, level, line_count, mean_delay, adjusted_delay in actual:
        level_delays = lines.delivery_delay_days[lines[factor] == level]
        weights = design.mean().mask(design.columns.str.startswith(f"{factor}="), 0)
        weights[f"{factor}={level}"] = 1
        assert line_count == len(level_delays)
        assert (mean_delay, adjusted_delay) == pytest.approx(
            (level_delays.mean(), weights @ effects)
        )


def test_market_delay_effect_controls_for_ship_mode(spark):
    line_counts = {
        ("East", "Air"): 3,
        ("East", None): 2,
        ("West", "Air"): 2,
        ("West", None): 3,
    }
    rows = [
        make_order_line(delay=1 if mode else 6, market=market, ship_mode=mode)
        for (market, mode), count in line_counts.items()
        for _ in range(count)
    ]
    effects_df = delay_effects.estimate_delay_effects(
        create_enriched_lines_df(spark, rows), ["market", "ship_mode"]
    )
    adjusted = dict(collect_rows(effects_df.select("level", "adjusted_delay")))
    assert adjusted == pytest.approx({"East": 3.5, "West": 3.5, "Air": 1, None: 6})


def test_delay_effects_separate_nearly_collinear_levels(spark):
    rows = [
        *[make_order_line(delay=1, market="East", ship_mode="Air")] * 2000,
        *[make_order_line(delay=6, market="West", ship_mode="Sea")] * 2000,
        make_order_line(delay=6, market="East", ship_mode="Sea"),
        make_order_line(delay=None, market=None),
    ]
    effects_df = delay_effects.estimate_delay_effects(
        create_enriched_lines_df(spark, rows)
    )
    adjusted = dict(
        collect_rows(
            effects_df.where("factor = 'ship_mode'").select("level", "adjusted_delay")
        )
    )
    assert adjusted == pytest.approx({"Air": 1, "Sea": 6})


def test_high_cardinality_delay_effects_match_least_squares(spark):
    rng = np.random.default_rng(0)
    cardinalities = {"market": 3000, "ship_mode": 5, "product_type": 200}
    samples = {
        name: rng.integers(count, size=20_000) for name, count in cardinalities.items()
    }
    lines = pd.DataFrame(samples).map(str)
    delays = pd.Series(rng.integers(0, 9, len(lines)) + lines.market.astype(int) % 7)
    rows = [
        make_order_line(**record)
        for record in lines.assign(delay=delays).to_dict("records")
    ]
    effects_pdf = delay_effects.estimate_delay_effects(
        create_enriched_lines_df(spark, rows)
    ).toPandas()
    adjusted = effects_pdf.set_index(["factor", "level"]).adjusted_delay
    # The least-squares solution has a mean residual of zero at every factor level.
    residuals = (
        delays
        + 2 * delays.mean()
        - sum(lines[name].map(adjusted[name]) for name in cardinalities)
    )
    assert len(effects_pdf) == lines.nunique().sum()
    assert all(
        residuals.groupby(lines[name]).mean().abs().max() < 1e-7
        for name in cardinalities
    )


def test_lateness_model_learns_rates_for_high_cardinality_markets(spark):
    rng = np.random.default_rng(0)
    markets = np.arange(60_000) % 2000
    is_late = rng.random(len(markets)) < rng.uniform(0.02, 0.98, 2000)[markets]
    days = ["2021-03-05"] * 50_000 + ["2022-03-05"] * 10_000
    # Country is a noise feature with the same cardinality as market.
    rows = [
        make_order_line(day, 9 if late else 1, market=str(market), country=str(country))
        for day, late, market, country in zip(
            days, is_late, markets, rng.permutation(markets)
        )
    ]
    predictions = lateness.predict_lateness(
        create_enriched_lines_df(spark, rows), test_months=1
    ).toPandas()
    baseline = (
        is_late[:50_000].reshape(-1, 2000).mean(axis=0)[predictions.line_id % 2000]
    )
    probabilities = (predictions.late_probability, baseline)
    brier_scores = [
        ((predictions.is_late_delivery - prob) ** 2).mean() for prob in probabilities
    ]
    assert brier_scores[0] <= 1.02 * brier_scores[1]


def test_lateness_model_beats_market_rate_baseline(spark, sample_dir):
    lines = load_history_df(sample_dir).dropna(subset="delivery_delay_days")
    is_holdout = lines.period.isin(sorted(lines.period.unique())[-6:])
    predictions = learning.late_delivery_classifier(spark, sample_dir).toPandas()
    holdout = lines[is_holdout].merge(predictions, on=["line_id", "is_late_delivery"])
    assert len(holdout) == len(predictions) == is_holdout.sum()
    baseline = holdout.market.map(
        lines[~is_holdout].groupby("market").is_late_delivery.mean()
    )
    probabilities = (holdout.late_probability, baseline)
    brier_scores = [
        ((holdout.is_late_delivery - prob) ** 2).mean() for prob in probabilities
    ]
    assert brier_scores[0] < brier_scores[1]


def test_lateness_model_recovers_known_late_rates(spark):
    rates = {"Sea": 0.8, None: 0.5, "": 0.1}
    train_rows = [
        make_order_line("2021-03-05", 9 if i < 500 * rate else -1, ship_mode=mode)
        for mode, rate in rates.items()
        for i in range(500)
    ]
    test_rows = [make_order_line(ship_mode=mode) for mode in rates] + [
        make_order_line(delay=None),
        make_order_line(None),
    ]
    predictions = lateness.predict_lateness(
        create_enriched_lines_df(spark, train_rows + test_rows), test_months=1
    )
    probabilities = [row.late_probability for row in sorted(predictions.collect())]
    assert probabilities == pytest.approx(list(rates.values()), abs=0.02)


@pytest.mark.parametrize(
    ("delays", "chance"), [([], None), ([1], 0), ([9, 9], 1), ([1, 9], 0.5)]
)
def test_lateness_model_handles_tiny_training_sets(spark, delays, chance):
    rows = [make_order_line("2021-01-05", delay) for delay in delays] + [
        make_order_line(market=None, quantity=None)
    ]
    (prediction,) = lateness.predict_lateness(
        create_enriched_lines_df(spark, rows), test_months=1
    ).collect()
    assert prediction.late_probability == pytest.approx(chance, abs=0.01)


def test_every_sku_is_assigned_to_nearest_centroid(spark, data_dir):
    lines = (
        load_history_df(data_dir)
        .dropna(subset=["sku_id", "order_date"])
        .query("quantity > 0")
    )
    assignments = (
        learning.seasonal_profile_clusters(spark, data_dir)
        .toPandas()
        .sort_values("sku_id")
    )
    if lines.empty:
        assert assignments.empty
        return
    units = lines.pivot_table("quantity", "sku_id", "order_month", "sum", fill_value=0)
    assert list(assignments.total_units) == list(units.sum(axis=1))
    assert list(assignments.peak_month) == list(units.idxmax(axis=1))
    profiles = units.div(units.sum(axis=1), axis=0)
    centroids = profiles.groupby(assignments.cluster_id.to_numpy()).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[range(len(assignments)), assignments.cluster_id]
    assert list(assignments.distance) == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()


def test_clusters_are_independent_of_partitioning(spark, awkward_dir):
    lines = load_order_lines(spark, awkward_dir)
    first, second = (
        clusters.seasonal_clusters(df) for df in (lines, lines.repartition(7))
    )
    assert_same_rows(collect_rows(first), collect_rows(second))


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    rows = [
        make_order_line(f"2022-0{1 + sku % 2}-01", sku_id=sku, quantity=sku)
        for sku in range(1, 9)
    ]
    assignments = clusters.seasonal_clusters(create_enriched_lines_df(spark, rows))
    assert set(collect_rows(assignments.select("cluster_id", "distance"))) == {
        (0, 0),
        (1, 0),
    }


def test_kmeans_reinitializes_empty_clusters(spark):
    rows = [make_order_line(f"2022-0{month}-01", sku_id=month) for month in range(1, 6)]
    profiles = clusters.seasonal_profiles(create_enriched_lines_df(spark, rows))
    _, centroids = clusters.run_kmeans(profiles, [(0.0,) * 12, (9.0,) * 12], clusters=4)
    assert len(set(centroids)) == 4
