"""Query tests with hand-calculated expected results. All rows and uploads are synthetic."""

from datetime import date
from math import sqrt

import pytest

from ordertide.plans import (
    forecasts,
    ingest,
    inventory,
    logistics,
    preparation,
    reporting,
    sales_planning,
)
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at, make_order_line, make_upload, write_feeds


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a query on order lines or other named feeds and collects rows."""

    def run_query(query, order_history=(), **feeds):
        feed_dir = write_feeds(
            tmp_path_factory.mktemp("feeds"), order_history=order_history, **feeds
        )
        return collect_rows(query(spark, feed_dir))

    return run_query


def make_raw_order(line_id, **overrides):
    defaults = {
        "order_date": "3/1/2022",
        "product_name": "Kite",
        "sales": 9.5,
        "lead_time": 4,
    }
    return {"line_id": line_id, "order_id": 1, **defaults, **overrides}


def target(entry_id, plan_line_id, issued_at, quarter, planned_sales, market="East"):
    keys = {
        "entry_id": entry_id,
        "plan_line_id": plan_line_id,
        "issued_at": at(issued_at),
    }
    dimensions = {
        "plan_year": 2022,
        "plan_quarter": quarter,
        "product_type": "Toys",
        "market": market,
    }
    return {**keys, **dimensions, "planned_sales": planned_sales}


def test_reorder_point_deduplicates_order_lines(run):
    # Daily demand for Kite is 2, 0, 0 and 6 units, giving a mean of 2 and a variance of 6.
    lines = [
        make_raw_order(1, quantity=2),
        make_raw_order(2, quantity=6, order_date="3/4/2022"),
        make_raw_order(3, quantity=-1),
    ]
    duplicates = [
        lines[0],
        lines[0] | {"sales": 11.0},
        lines[1] | {"product_name": "\tKite "},
    ]
    unnamed_lines = [
        make_raw_order(4, quantity=5, product_name=None),
        make_raw_order(5, quantity=5, product_name=" "),
    ]
    safety_stock = 1.6448536269514722 * sqrt(6 * 4)
    actual = run(
        inventory.product_reorder_points, raw_orders=lines + duplicates + unnamed_lines
    )
    assert_same_rows(actual, [("Kite", 2.0, 4.0, safety_stock, 8 + safety_stock)])


def test_variance_is_split_into_volume_and_price_across_a_missing_month(run):
    toy_lines = [
        make_order_line("2022-01-05", sales=100, quantity=10),
        make_order_line("2022-03-05", sales=180, quantity=15),
    ]
    fee_lines = [
        make_order_line(f"2022-0{month}-05", product_type=None, sales=5, quantity=0)
        for month in (1, 2)
    ]
    null_sales_line = make_order_line("2022-02-05", sales=None)
    assert_same_rows(
        run(
            sales_planning.sales_variance_causes,
            [*toy_lines, *fee_lines, null_sales_line],
        ),
        [("Toys", "2022-03", 80.0, 50.0, 30.0), (None, "2022-02", 0.0, None, None)],
    )


def test_double_booking_detection_is_null_safe_and_ignores_load_time(run):
    line = make_order_line(order_id=7, market=None, sales=12.5)
    rows = [line, line | {"market": ""}, line | {"loaded_at": at("2025-02-02")}, line]
    assert run(preparation.double_booked_lines, rows) == [(7, 0, 3, 3, 25.0)]


def test_rolling_demand_covers_exactly_thirty_days(run):
    sales_by_day = {"2022-01-01": 10, "2022-01-30": None, "2022-01-31": -4}
    rows = [
        make_order_line(day, sales=sales, quantity=3)
        for day, sales in sales_by_day.items()
    ] + [make_order_line(sku_id=None)]
    assert sorted(run(inventory.rolling_sku_demand, rows)) == [
        (1, date(2022, 1, 1), 10, 10, 3, 0.1),
        (1, date(2022, 1, 30), 0, 10, 6, 0.2),
        (1, date(2022, 1, 31), -4, -4, 6, 0.2),
    ]


def test_top_products_break_ties_by_name_and_report_share_of_total_sales(run):
    tied_lines = [
        make_order_line(product_name=name, sales=10) for name in [*"JIHGFEDCBA", None]
    ]
    rows = [
        *tied_lines,
        make_order_line(product_name="Z", sales=90),
        make_order_line("2022-04-01", market=None, sales=0),
    ]
    ranked_products = [
        ("Z", 90.0, 45.0),
        *[(name, 10.0, 5.0) for name in [None, *"ABCDEFGH"]],
    ]
    expected_east = [
        ("East", 2022, 1, rank, name, "Toys", *metrics)
        for rank, (name, *metrics) in enumerate(ranked_products, 1)
    ]
    actual = run(inventory.top_products_per_market, rows)
    assert_same_rows(
        actual, [*expected_east, (None, 2022, 2, 1, "Kite", "Toys", 0.0, None)]
    )


def test_risk_distribution_per_sku(run):
    # Both measures have z-scores of -1, 0 and 1, so the risk scores are 2, 0 and -2.
    scored_lines = [
        make_order_line(sales=sales, quantity=4 - sales // 10) for sales in (10, 20, 30)
    ]
    rows = [
        *scored_lines,
        *[make_order_line(sku_id=sku, sales=None, quantity=None) for sku in (1, None)],
    ]
    actual = run(inventory.sku_risk_distribution, rows)
    assert_same_rows(
        actual, [(1, 4, 1, 1, 1, 25.0, 2.0, 10.0), (None, 1, 0, 0, 0, 0.0, None, 0.0)]
    )


def test_delay_percentiles_at_exact_rank_boundaries(run):
    rows = [
        make_order_line(delay=delay, country=None)
        for delay in (-1, 1, 1, 1, 1, 2, 3, 3.9, 4, 30, None)
    ]
    assert run(logistics.lane_delay_percentiles, rows) == [
        ("East", None, "Ground", 10, 1, 4, 30, 2, 200)
    ]


def test_backlog_carries_over_a_missing_month(run):
    orders = [("2022-01-31", 30, 5), ("2022-01-10", None, 2), ("2022-04-01", -1, -1)]
    rows = [
        make_order_line(day, delay, quantity=units, product_type=None)
        for day, delay, units in orders
    ]
    assert sorted(run(sales_planning.monthly_demand_vs_supply, rows)) == [
        (None, "2022-01", 7, 0, 7, 7),
        (None, "2022-03", 0, 4, -4, 3),
        (None, "2022-04", -1, 0, -1, 2),
    ]


def test_actuals_vs_plan_uses_latest_plan_revision(run):
    revisions = [target(1, 1, "2021-12-01", 2, 999), target(2, 1, "2021-12-01", 1, 400)]
    other_entries = [
        target(3, 2, "2021-12-01", 1, 0, None),
        target(4, 3, "2021-12-01", 3, 50),
    ]
    rows = [
        make_order_line(),
        make_order_line(market=None),
        make_order_line("2022-12-31"),
    ]
    assert_same_rows(
        run(
            sales_planning.quarterly_actuals_vs_plan,
            rows,
            plan_entries=revisions + other_entries,
        ),
        [
            (2022, 1, "Toys", "East", 100.0, 400.0, -300.0, 25.0),
            (2022, 1, "Toys", None, 100.0, 0.0, 100.0, None),
            (2022, 3, "Toys", "East", 0.0, 50.0, -50.0, 0.0),
            (2022, 4, "Toys", "East", 100.0, None, None, None),
        ],
    )


def test_outlook_forecasts_current_and_next_quarter(run):
    # The trend forecasts 30 for March and 40, 50 and 60 for the second quarter.
    rows = [
        make_order_line("2022-01-05", sales=10),
        make_order_line("2022-02-05", sales=20),
    ]
    quarterly_targets = [(1, 70), (2, 5, None), (3, 9)]
    plan = [
        target(i, i, "2021-12-01", *target_args)
        for i, target_args in enumerate(quarterly_targets)
    ]
    assert_same_rows(
        run(sales_planning.plan_outlook_job, rows, plan_entries=plan),
        [
            (2022, 1, "Toys", "East", 30.0, 30.0, 60.0, 70.0, -10.0),
            (2022, 2, "Toys", "East", 0.0, 150.0, 150.0, None, None),
            (2022, 2, "Toys", None, 0.0, 0.0, 0.0, 5.0, -5.0),
        ],
    )


def test_missing_month_ends_status_interval(run):
    delay_by_month = {"2021-12": 3, "2022-01": 1, "2022-03": 1, "2022-04": 4}
    rows = [
        make_order_line(f"{month}-05", delay, market=None)
        for month, delay in delay_by_month.items()
    ]
    assert sorted(run(sales_planning.gap_status_history, rows)) == [
        ("Toys", None, "2021-12", "2022-01", "STABLE", 2, 200),
        ("Toys", None, "2022-03", "2022-03", "STABLE", 1, 100),
        ("Toys", None, "2022-04", "2022-04", "WARNING — Monitor Closely", 1, 100),
    ]


def test_every_sku_is_forecast_on_the_shared_time_index(run):
    # SKU 1 has sales of 10 and 30, and the null SKU has 8 and 0. October has no orders for any SKU.
    rows = [
        make_order_line("2021-09-30", sales=10),
        make_order_line("2021-11-01", sales=30),
        make_order_line(None, sales=999),
    ]
    rows.append(make_order_line("2021-09-01", sku_id=None, sales=8))
    periods = ["2021-12", *[f"2022-0{month}" for month in range(1, 6)]]
    rising_forecast = [
        (1, period, 50.0 + 20 * step) for step, period in enumerate(periods)
    ]
    falling_forecast = [
        (None, period, -8.0 - 8 * step) for step, period in enumerate(periods)
    ]
    assert_same_rows(
        run(forecasts.sku_trend_forecast, rows), rising_forecast + falling_forecast
    )


def test_seasonal_forecast_adjusts_only_observed_calendar_months(run):
    # February and December are consecutive in the time index, so the trend slope is 20 per step.
    rows = [
        make_order_line(f"2021-{month}-05", sales=sales)
        for month, sales in (("02", 10), ("12", 30))
    ]
    actual = sorted(
        run(forecasts.seasonal_category_forecast, [*rows, make_order_line(None)])
    )
    assert len(actual) == 6
    expected = [
        ("2022-01", 50, 1, 50),
        ("2022-02", 70, 0.5, 35),
        ("2022-03", 90, 1, 90),
    ]
    assert_same_rows([row[1:] for row in actual[:3]], expected, ordered=True)


def test_smoothing_zero_fills_sku_gaps_but_skips_months_without_any_orders(run):
    # SKU 1 has demand of 10, 0, 20, giving levels of 10, 7, 10.69 and trends of 0, -0.3, 0.099.
    rows = [
        make_order_line("2022-01-05", quantity=10),
        make_order_line("2022-02-05", sku_id=None),
    ]
    rows += [
        make_order_line("2022-06-05", quantity=20),
        make_order_line("2022-06-05", sku_id=2, quantity=4),
    ]
    actual = run(forecasts.smoothed_sku_demand, rows)
    assert_same_rows(actual, [(1, 3, 10.69, 10.789), (2, 1, 4.0, 4.0)])


def test_backtest_starts_after_twelve_training_months(run):
    # Twelve months of zero sales forecast 0 against actuals of 91 and 0.
    # Refitting with the 91 gives the trend line 3t - 11, which forecasts 28.
    months = [*range(6), *range(7, 15)]
    rows = [
        make_order_line(
            f"{2020 + month // 12}-{month % 12 + 1:02}-05", market=None, sales=sales
        )
        for month, sales in zip(months, [0] * 12 + [91, 0], strict=True)
    ]
    expected = [(1, 2, 59.5, sqrt((91**2 + 28**2) / 2)), (2, 1, 0.0, 0.0)]
    actual = run(forecasts.trend_backtest, rows)
    assert_same_rows(actual, [("Toys", None, *row) for row in expected])


def test_conflicts_are_classified_as_padding_or_content(run):
    padding_conflicts = [
        make_raw_order(1),
        make_raw_order(1),
        make_raw_order(1, product_name="Kite\xa0"),
    ]
    content_conflicts = [
        make_raw_order(2, note=None),
        make_raw_order(2, note=" "),
        make_raw_order(3),
        make_raw_order(3, sales=-1.0),
    ]
    equivalent_lines = [
        make_raw_order(4, sales=None),
        make_raw_order(4, sales=float("nan")),
    ]
    actual = run(
        preparation.conflicting_order_lines,
        raw_orders=padding_conflicts + content_conflicts + equivalent_lines,
    )
    assert sorted(actual) == [
        (1, 3, 2, "padding", 9.5, 9.5),
        (2, 2, 2, "content", 9.5, 9.5),
        (3, 2, 2, "content", -1, 9.5),
    ]


def test_profile_counts_blank_text_but_not_infinite_numbers(run):
    amounts = [1.0, 3.0, 5.0, float("inf")]
    rows = [
        make_raw_order(1, sales=sales, note=note)
        for sales, note in zip(amounts, ["", " ", "", None])
    ]
    rows[0]["quantity"] = 7
    stats_by_column = {
        name: stats for name, *stats in run(preparation.column_profile, raw_orders=rows)
    }
    assert stats_by_column["sales"] == [1, 3, 1, 5, 3, 2]
    assert stats_by_column["quantity"] == [3, 1, 7, 7, 7, None]
    assert [stats_by_column[name] for name in ("note", "line_id", "profit")] == [
        [*counts, None, None, None, None] for counts in ((1, 2), (0, 1), (4, 0))
    ]


def test_returns_and_zero_delay_shipments_pass_validation(run):
    valid_lines = [make_order_line(delay=0, sales=-5, quantity=-1)]
    rows = [
        *valid_lines,
        make_order_line(delay=-1e-6, sales=0),
        make_order_line(None, quantity=0, profit=None),
    ]
    assert [row[:2] for row in sorted(run(preparation.validate_order_lines, rows))] == [
        (1, "ships_before_order"),
        (1, "zero_sales"),
        (2, "missing_measure"),
        (2, "no_order_date"),
        (2, "no_ship_date"),
        (2, "zero_quantity"),
    ]


def test_role_detection_picks_leftmost_match_even_if_false_positive(run):
    header = "Ship Mode,Depot CAPACITY,Product Sales,Date of Order,Ship Date,Market\n"
    assert_same_rows(
        [
            row[1:]
            for row in run(
                ingest.detect_column_roles, partner_files=[make_upload(1, header)]
            )
        ],
        [
            ("ship_date", 0, "ship_mode"),
            ("region", 1, "depot_capacity"),
            ("product", 2, "product_sales"),
            ("sales", 2, "product_sales"),
            ("order_date", 3, "date_of_order"),
            ("quantity", None, None),
            ("profit", None, None),
        ],
    )


def test_column_types_are_inferred_from_accepted_records_only(run):
    files = [
        make_upload(1, 'a,b,c,d\n1,2.0,x,4\n-1,3,5\nx,x,x,x,x\n"x,x\n'),
        make_upload(2, "e"),
    ]
    assert sorted(run(ingest.infer_column_types, partner_files=files)) == [
        (1, 0, "a", "bigint", 2, 0),
        (1, 1, "b", "double", 2, 0),
        (1, 2, "c", "string", 2, 0),
        (1, 3, "d", "double", 1, 1),
        (2, 0, "e", "string", 0, 0),
    ]


def test_category_equal_to_the_mean_is_classified_as_low(run):
    category_metrics = [
        ("Toys", 10, 3),
        (None, 20, 2),
        ("Tools", 30, 1),
        ("Gifts", None, None),
    ]
    rows = [
        make_order_line(delay=delay, product_type=category, sales=sales)
        for category, sales, delay in category_metrics
    ]
    assert_same_rows(
        run(reporting.revenue_delay_quadrant, rows),
        [
            ("Toys", 10.0, 3.0, None, "Low Revenue, High Delay"),
            (None, 20.0, 2.0, None, "Low Revenue, Low Delay"),
            ("Tools", 30.0, 1.0, None, "High Revenue, Low Delay"),
            ("Gifts", None, None, None, None),
        ],
    )


def test_sku_master_breaks_ties_by_first_appearance(run):
    sku_attributes = [
        ("kite", "Toys"),
        ("Kite", ""),
        (None, ""),
        (None, None),
        (None, None),
    ]
    rows = [
        make_order_line(product_name=name, product_type=category, sales=10)
        for name, category in sku_attributes
    ]
    rows += [
        make_order_line(sku_id=2, product_name=None, sales=None),
        make_order_line(sku_id=None),
    ]
    assert sorted(run(inventory.sku_master_job, rows)) == [
        (1, "kite", "", 2, 2, 5, 50, 2, 20),
        (2, None, "Toys", 0, 1, 1, 0, 0, 0),
    ]
