"""Tests for stockout detection and SKU forecasts, using synthetic sales with known patterns."""

from datetime import date, timedelta

import numpy as np
import pytest

from ordertide.models import best_fit, drift, group_trends, intermittent
from ordertide.models.student import t_critical_value
from ordertide.operators import demand
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import create_enriched_lines_df, make_order_line

EDGE_CASE_LINES = [
    make_order_line(None),
    make_order_line("2020-01-01", sku_id=None),
    make_order_line("2020-01-01", quantity=-5),
]


def date_from_offset(offset):
    return date(2020, 1, 1) + timedelta(offset)


def make_daily_lines(sku_id, day_offsets, **overrides):
    return [
        make_order_line(str(date_from_offset(offset)), sku_id=sku_id, **overrides)
        for offset in day_offsets
    ]


def month(offset):
    return f"{2020 + offset // 12}-{offset % 12 + 1:02}-01"


def make_monthly_lines(sku_id, units, **overrides):
    return [
        make_order_line(month(t), sku_id=sku_id, quantity=n, **overrides)
        for t, n in enumerate(units)
    ]


def test_sales_gap_is_stockout_only_while_other_skus_sell(spark):
    trading_days = [*range(100), *range(200, 250)]
    rows = [
        *make_daily_lines(1, trading_days),
        *make_daily_lines(2, trading_days[:40] + trading_days[70:], sales=20),
        *make_daily_lines(3, trading_days[:120], sales=None),
        *make_daily_lines(4, [0, 90, 240]),
    ]
    stockouts_df = demand.detect_stockouts(
        create_enriched_lines_df(spark, rows + EDGE_CASE_LINES)
    )
    past_lost_demand = 120 * 60 / len(rows)
    ongoing_lost_demand = 120 * 61 / len(rows)
    assert_same_rows(
        collect_rows(stockouts_df),
        [
            (
                2,
                date_from_offset(40),
                date_from_offset(69),
                False,
                past_lost_demand,
                past_lost_demand * 20,
            ),
            (
                3,
                date_from_offset(220),
                date_from_offset(249),
                True,
                ongoing_lost_demand,
                None,
            ),
        ],
    )


def test_spike_requires_full_baseline_and_minimum_units(spark):
    units = [2, 90, 2, 2, 2, 6, 2, 2, 2, 7, 2]
    rows = [
        make_order_line(str(date_from_offset(3 * n)), quantity=quantity)
        for n, quantity in enumerate(units)
    ]
    spikes_df = demand.detect_demand_spikes(
        create_enriched_lines_df(spark, rows + EDGE_CASE_LINES), baseline_days=3
    )
    assert collect_rows(spikes_df) == [(1, date_from_offset(27), 7, 2, 5)]


def test_assigns_abc_classes_and_demand_patterns(spark):
    rows = [
        *make_monthly_lines(1, [5, 5, 6, 5], sales=200),
        *make_monthly_lines(2, [1, 40, 1, 2], sales=37.5),
        *make_monthly_lines(3, [3, 0, 0, 3], sales=15),
        *make_monthly_lines(4, [1, 0, 30, 0], sales=10),
        *make_monthly_lines(5, [0, 0, 0, 1], sales=None),
    ]
    classes_df = demand.demand_classes(
        create_enriched_lines_df(spark, rows + EDGE_CASE_LINES)
    )
    assert sorted(
        collect_rows(classes_df.select("sku_id", "abc_class", "pattern"))
    ) == [
        (1, "A", "smooth"),
        (2, "B", "erratic"),
        (3, "C", "intermittent"),
        (4, "C", "lumpy"),
        (5, "C", "smooth"),
    ]


def test_zero_demand_decays_probability_but_not_demand_size(spark):
    rows = [
        *make_monthly_lines(1, [8, 8, 8, 8]),
        *make_monthly_lines(2, [8, 8, 0, 0]),
        *EDGE_CASE_LINES,
    ]
    forecast_df = intermittent.intermittent_forecast(
        create_enriched_lines_df(spark, rows), chance_gain=0.5
    )
    expected = [(1, 4, 4, 1.0, 8.0, 8.0), (2, 4, 2, 0.21875, 8.0, 1.75)]
    assert_same_rows(collect_rows(forecast_df), expected)


def test_selects_best_fit_method_per_series(spark):
    series = {
        "overall_mean": ([7] * 24, 7),
        "recent_mean": ([50] * 12 + [9] * 12, 9),
        "last_month": ([50] * 17 + [9] * 7, 9),
        "year_ago": ([30, 1, 1, 9, 1, 1, 20, 1, 1, 1, 40, 80] * 2, 30),
        "trend": (range(2, 50, 2), 50),
    }
    rows = [
        row
        for sku, (units, _) in enumerate(series.values())
        for row in make_monthly_lines(sku, units)
    ]
    new_sku_line = make_order_line(month(23), sku_id=9, quantity=4)
    forecast_df = best_fit.best_fit_forecast(
        create_enriched_lines_df(spark, [*rows, new_sku_line, *EDGE_CASE_LINES])
    )
    expected = [
        (sku, method, 0, units)
        for sku, (method, (_, units)) in enumerate(series.items())
    ]
    assert sorted(collect_rows(forecast_df)) == [
        *expected,
        (9, "overall_mean", None, 4),
    ]


@pytest.mark.parametrize("history", [3, 6, 12])
def test_prediction_intervals_achieve_nominal_coverage_on_holdout(spark, history):
    trend = 500 + 4 * np.arange(history + 6)
    sales = np.random.default_rng(5).normal(trend, 30, (3000, len(trend))).round(2)
    rows = [
        make_order_line(
            month(12 - history + t), product_type=str(category), sales=amount
        )
        for (category, t), amount in np.ndenumerate(sales[:, :history])
    ]
    intervals_pdf = group_trends.forecast_intervals(
        create_enriched_lines_df(spark, rows)
    ).toPandas()
    actuals = sales[
        intervals_pdf.category.astype(int),
        history - 1 + intervals_pdf.period.str[5:].astype(int),
    ]
    is_covered = (intervals_pdf.low_sales <= actuals) & (
        actuals <= intervals_pdf.high_sales
    )
    assert len(is_covered) == 18_000 and is_covered.mean() == pytest.approx(
        0.95, abs=0.015
    )


@pytest.mark.parametrize(
    "degrees, reach", [(1, 12.7062), (2, 4.3027), (5, 2.5706), (60, 2.0003)]
)
def test_t_critical_value_matches_reference_tables(degrees, reach):
    assert t_critical_value(0.95, degrees) == pytest.approx(reach, abs=1e-4)


def test_two_month_history_returns_forecast_without_interval(spark):
    lines_df = create_enriched_lines_df(
        spark,
        [make_order_line(month(0), sales=10), make_order_line(month(1), sales=30)],
    )
    forecast_df = group_trends.forecast_intervals(lines_df, horizon=1)
    assert collect_rows(forecast_df) == [("Toys", "2020-03", 50, None, None, None)]


def test_drift_is_flagged_only_for_shifted_feature(spark):
    rows = (
        [make_order_line(month(0))] * 50
        + [make_order_line(month(1))] * 25
        + [make_order_line(month(1), market=None)] * 25
    )
    lines_df = create_enriched_lines_df(spark, rows + [make_order_line(None)])
    feature_columns = ["market", "ship_mode"]
    drift_df = drift.input_drift(lines_df, feature_columns, recent_months=1).drop(
        "stability_index"
    )
    assert sorted(collect_rows(drift_df)) == [
        ("market", 2, 1, "shifted"),
        ("ship_mode", 1, 0, "stable"),
    ]
    assert collect_rows(
        drift.input_drift(lines_df, feature_columns).select("verdict")
    ) == [(None,), (None,)]
