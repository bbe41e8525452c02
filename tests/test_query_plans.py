"""The physical plans have the shape that large inputs need."""

import re

import pytest

from ordertide.jobs.maintenance import upsert_fact
from ordertide.operators import reports
from ordertide.operators.totals import summary
from ordertide.plans import (
    estimates,
    forecasts,
    ingest,
    inventory,
    logistics,
    preparation,
    reporting,
    sales_planning,
    star_schema,
)
from ordertide.plans.inputs import fact_warehouse, load_order_lines
from ordertide.session import unless_configured
from ordertide.sources.feeds import feed_path
from ordertide.sources.scratch import Scratch
from ordertide.sources.store import Table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explained(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explained


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            reporting.monthly_sales_variance,
            {"order_date", "sales", "quantity", "profit"},
        ),
        (
            reporting.delivery_delay_by_region,
            {"order_date", "ship_date", "market", "sales"},
        ),
        (forecasts.trend_forecast, {"order_date", "sales"}),
        (
            sales_planning.monthly_demand_vs_supply,
            {"order_date", "ship_date", "product_type", "quantity"},
        ),
        (estimates.approx_frequent_late_skus, {"order_date", "ship_date", "sku_id"}),
    ],
)
def test_one_scan_reads_only_the_needed_columns(plan_of, query, columns):
    assert scanned_columns(plan_of(query)) == [columns]


@pytest.mark.parametrize(
    "query",
    [ingest.read_raw_csv, ingest.detect_column_roles, preparation.parse_date_columns],
)
def test_row_by_row_work_needs_no_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        star_schema.fact_orders,
        reporting.supply_demand_gap,
        reporting.top_products_by_revenue,
        inventory.product_pareto,
        inventory.suspected_stockouts,
        logistics.backlog_aging,
        logistics.time_to_ship_curves,
        sales_planning.plan_accuracy_by_lead,
        forecasts.best_fit_sku_demand,
        forecasts.sku_trend_forecast,
        forecasts.trend_backtest,
        ingest.infer_column_types,
    ],
)
def test_no_cross_join_and_no_python(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan_of(query))


def test_filters_reach_the_scan(plan_of):
    plan = plan_of(inventory.loss_making_lines)
    assert re.search(r"PushedFilters:.*LessThan\(profit,0.00\)", plan)


@pytest.mark.parametrize(
    "query",
    [inventory.top_products_per_market, sales_planning.quarterly_actuals_vs_plan],
)
def test_rank_limits_apply_before_the_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_a_summary_is_shuffled_again_only_if_it_has_several_partitions(
    spark, awkward_dir, capsys
):
    lines = load_order_lines(spark, awkward_dir)
    with unless_configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        spread = reports.monthly_sales_variance(summary(lines, "market"))
    compact = reports.monthly_sales_variance(summary(lines, "market"))
    for report in (spread, compact):
        report.explain("formatted")
        assert ("Exchange" in capsys.readouterr().out) == (report is spread)
    assert (
        spread.select("total_sales").collect()
        == compact.select("total_sales").collect()
    )


def test_an_upsert_scans_and_shuffles_the_facts_once(
    spark, sample_dir, monkeypatch, capsys
):
    warehouse = fact_warehouse(spark, sample_dir)
    stage = Scratch.stage
    replace = Table.replace
    for owner, write in ((Scratch, stage), (Table, replace)):

        def explained(target, frame, *rest, write=write):
            frame.explain("formatted")
            return write(target, frame, *rest)

        monkeypatch.setattr(owner, write.__name__, explained)
    with unless_configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        upsert_fact(spark, feed_path(sample_dir, "order_updates"), warehouse)
    plans = capsys.readouterr().out
    scanned = re.findall(r"Location: .*(fact_orders|order_updates)", plans)
    assert sorted(scanned) == ["fact_orders", "order_updates"]
    assert len(re.findall(r"\) Exchange\nInput .*delivery_delay_days", plans)) == 1
