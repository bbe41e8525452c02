"""Test that business rule overrides propagate to persisted tables, using synthetic order lines."""

import pytest

from ordertide import cli
from ordertide.jobs import dashboard, forecasting, maintenance, reporting, warehouse
from ordertide.models import trend
from ordertide.operators.reports import CRITICAL, NORMAL_DEMAND, STABLE
from ordertide.policy import Policy
from ordertide.sources.store import JSON, Table
from ordertide.streaming import monitors
from tests.compare import collect_rows
from tests.made_up import create_enriched_lines_df, make_order_line, update, write_file

LINES = [
    make_order_line(
        "2021-12-01", 4, product_type="Toys", product_name="Kite", sales=10, quantity=3
    ),
    make_order_line(
        "2022-01-01", 7, product_type="Tools", product_name="Saw", sales=20, quantity=2
    ),
    make_order_line(
        "2022-02-01", 1, product_type="Audio", market="West", sales=30, quantity=1
    ),
]
LENIENT_POLICY = Policy(
    late_after_days=5, tier_edge=3, late_target_pct=60, peak_index=200, low_index=10
)


@pytest.fixture
def history(tmp_path):
    return write_file(tmp_path / "history.parquet", "order_history", LINES)


@pytest.fixture
def stored(spark, history, tmp_path):
    warehouse.build_star(spark, history, str(tmp_path), LENIENT_POLICY)
    return str(tmp_path)


def collect_flags_and_tiers(fact_df):
    return collect_rows(
        fact_df.orderBy("line_id").select("is_late_delivery", "stockout_risk_tier")
    )


def test_upsert_applies_same_policy_to_existing_and_updated_lines(
    spark, stored, tmp_path
):
    before_df = warehouse.read_fact(spark, stored)
    assert collect_flags_and_tiers(before_df) == [
        (0, "Medium"),
        (1, "Medium"),
        (0, "Medium"),
    ]
    delay_update = update(1, 2, "2024-01-01", delay=4, sales=30, quantity=1)
    feed = write_file(tmp_path / "feed.parquet", "order_updates", [delay_update])
    after_df = maintenance.upsert_fact(spark, feed, stored)
    assert collect_flags_and_tiers(after_df) == [(1, "High"), (1, "Medium"), (1, "Low")]


def test_reports_follow_the_policy(spark, stored):
    policy = Policy(top_products=1, warning_delay_days=8, critical_delay_days=3.5)
    reporting.run_reports(spark, stored, stored, policy)
    assert Table(spark, stored, "top_products_by_revenue").read().count() == 1
    gaps_df = Table(spark, stored, "supply_demand_gap").read()
    statuses = dict(collect_rows(gaps_df.select("category", "supply_demand_status")))
    assert statuses == {"Toys": CRITICAL, "Tools": STABLE, "Audio": STABLE}


def test_dashboard_follows_the_policy(spark, stored):
    dashboard.refresh_dashboard(spark, stored, stored, LENIENT_POLICY)
    expected_labels = {
        ("regional", "meets_target"): True,
        ("seasonality", "tier"): NORMAL_DEMAND,
        ("stockout", "tier"): "Medium",
        ("scatter", "risk"): "Medium",
    }
    for (name, field), label in expected_labels.items():
        assert set(
            collect_rows(Table(spark, stored, name, JSON).read().select(field))
        ) == {(label,)}


def test_forecast_report_follows_the_policy(spark, stored):
    policy = Policy(horizon_months=2, top_markets=1)
    report = forecasting.run_forecast_report(spark, stored, stored, policy).first()
    assert [point.forecast_sales for point in report.forecast_series] == [None] * 3 + [
        40,
        50,
    ]
    assert len(report.regional_breakdown) == 1


def test_alerts_follow_the_policy(spark, history, tmp_path):
    alerts = monitors.watch_late_rates(
        spark, history, str(tmp_path / "out"), policy=LENIENT_POLICY
    )
    assert alerts.count() == 7


def test_forecast_anchor_shifts_period_labels_but_not_values(spark):
    series = trend.monthly_series(create_enriched_lines_df(spark, LINES))
    assert collect_rows(trend.forecast(series, 2)) == [
        ("2022-03", 40, "forecast"),
        ("2022-04", 50, "forecast"),
    ]
    assert collect_rows(trend.forecast(series, 2, "max_month")) == [
        ("2023-01", 40, "forecast"),
        ("2023-02", 50, "forecast"),
    ]


def test_cli_reads_policy_overrides_from_file(spark, history, tmp_path):
    rules_file = tmp_path / "rules.txt"
    rules_file.write_text("--set=late_after_days=0\n--set=tier_edge=2.5\n")
    assert cli.main(["build-star", history, str(tmp_path), f"@{rules_file}"]) == 0
    assert (
        collect_flags_and_tiers(warehouse.read_fact(spark, str(tmp_path)))
        == [(1, "Medium")] * 3
    )


@pytest.mark.parametrize(
    "setting",
    [
        "colour=red",
        "top_products=2.5",
        "tier_edge=nan",
        "top_markets=-1",
        "low_index=200",
    ],
)
def test_cli_rejects_invalid_policy_override(setting, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["reports", "warehouse", "out", "--set", setting])
    assert setting.partition("=")[0] in capsys.readouterr().err
