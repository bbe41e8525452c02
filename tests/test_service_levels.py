"""Tests for fulfilment, plan accuracy and line history, using synthetic rows and hand-computed results."""

from ordertide.operators import changes, delivery, fulfilment, planning, quality
from ordertide.plans.inputs import load_order_history
from ordertide.plans.statements import load_statement
from ordertide.sources import feeds
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import (
    at,
    create_enriched_lines_df,
    create_feed_df,
    make_order_line,
    update,
)


def test_order_is_not_on_time_if_any_line_is_open_or_late(spark):
    delays_by_order = {1: [1, 1], 2: [1, 2], 3: [1, None], 4: [9]}
    rows = [
        make_order_line(delay=delay, order_id=order_id)
        for order_id in delays_by_order
        for delay in delays_by_order[order_id]
    ]
    result_df = fulfilment.order_fulfilment(
        create_enriched_lines_df(spark, rows + [make_order_line(None, order_id=1)])
    )
    assert collect_rows(result_df) == [("2022-03", "East", 4, 3, 1, 2, 50)]


def test_time_to_ship_right_censors_open_lines(spark):
    shipped_lines = [make_order_line("2022-03-01", delay) for delay in (1, 4, 10, -1)]
    open_lines = [
        make_order_line("2022-03-09", None),
        make_order_line("2022-02-01", None),
    ]
    curve_df = fulfilment.time_to_ship(
        create_enriched_lines_df(spark, shipped_lines + open_lines), keys=[]
    )
    expected = [(1, 5, 1, 20.0), (4, 3, 1, 100 - 160 / 3), (10, 2, 1, 100 - 80 / 3)]
    assert_same_rows(collect_rows(curve_df), expected)


def test_backlog_includes_line_at_each_month_end_until_shipped(spark):
    rows = [
        make_order_line("2022-01-31 23:00", 30, sales=5),
        make_order_line("2022-01-10", None, sales=None),
        make_order_line("2022-03-02", 3),
        make_order_line("2022-03-02", -40),
    ]
    result_df = fulfilment.backlog_aging(
        create_enriched_lines_df(spark, rows), ages=[28]
    ).drop("market")
    assert sorted(collect_rows(result_df)) == [
        ("2022-01", 2, 5, 0, 21),
        ("2022-02", 2, 5, 1, 49),
        ("2022-03", 1, 0, 1, 80),
    ]


def test_repeat_rates_exclude_recent_orders(spark):
    rows = [
        make_order_line("2022-01-01"),
        make_order_line("2022-04-01", 9),
        make_order_line("2022-12-01"),
        make_order_line(customer_id=None),
    ]
    rates_df = delivery.repeat_rates(create_enriched_lines_df(spark, rows))
    assert sorted(collect_rows(rates_df)) == [
        (2022, False, 1, 1, 100),
        (2022, True, 1, 0, 0),
    ]


def test_plan_accuracy_uses_point_in_time_revisions(spark):
    columns = ("plan_line_id", "issued_at", "plan_quarter", "market", "planned_sales")
    revisions = [
        (1, at("2021-10-01"), 1, "East", 150),
        (1, at("2022-01-01"), 1, "East", 90),
        (1, at("2022-03-31"), 1, "East", 100),
        (2, at("2021-10-01"), 1, "West", 30),
        (2, at("2021-11-15"), 2, "West", 30),
        (3, at("2021-12-20"), 1, None, 10),
        (4, at("2021-01-01"), 99, "East", 10),
    ]
    entries = [
        {
            "entry_id": entry_id,
            "plan_year": 2022,
            "product_type": "Toys",
            **dict(zip(columns, values)),
        }
        for entry_id, values in enumerate(revisions)
    ]
    result_df = planning.plan_accuracy(
        create_enriched_lines_df(spark, [make_order_line()]),
        create_feed_df(spark, "plan_entries", entries),
    )
    assert sorted(collect_rows(result_df)) == [
        (2022, 1, 0, 100, 100, 0, 20),
        (2022, 1, 30, 150, 100, 50, 50),
        (2022, 1, 60, 180, 100, 80, 80),
    ]


def test_as_of_returns_line_version_valid_at_timestamp(spark):
    updates = [
        update(4, 0, "2024-01-01", quantity=2),
        update(2, 0, "2024-02-01", quantity=9),
        update(3, 0, "2024-02-01", cancels=True),
        update(1, 0, "2024-03-01", quantity=3),
    ]
    history_df = create_feed_df(spark, "order_history", [make_order_line()])
    versions_df = changes.build_line_history(
        history_df, create_feed_df(spark, "order_updates", updates * 2)
    )
    expected_by_date = {
        "2023-12-31": [(1,)],
        "2024-01-01": [(2,)],
        "2024-02-01": [],
        "2030-01-01": [(3,)],
    }
    for as_of_date, quantities in expected_by_date.items():
        assert (
            collect_rows(changes.as_of(versions_df, at(as_of_date)).select("quantity"))
            == quantities
        )


def test_current_versions_match_merged_lines(spark, awkward_dir):
    lines_df = load_order_history(spark, awkward_dir)
    updates_df = feeds.load(spark, awkward_dir, "order_updates")
    current_df = changes.as_of(
        changes.build_line_history(lines_df, updates_df), at("2999-01-01")
    )
    expected = run_sql(load_statement("merged_lines"), awkward_dir).select(
        lines_df.columns
    )
    assert_same_rows(collect_rows(current_df), collect_rows(expected))


def test_close_completeness_increases_with_late_arriving_lines(spark):
    sales_by_load_time = {
        "2022-03-31 23:00": 10,
        "2022-04-03 12:00": None,
        "2022-06-01": 30,
        "2030-01-01": 0,
    }
    rows = [
        make_order_line(loaded_at=at(load_time), sales=sales)
        for load_time, sales in sales_by_load_time.items()
    ]
    result_df = quality.close_completeness(
        create_enriched_lines_df(spark, rows), [0, 3, 90]
    ).drop("period")
    assert sorted(collect_rows(result_df)) == [(0, 25, 25), (3, 50, 25), (90, 75, 100)]
