"""Tests for the jobs that read or maintain the warehouse star schema."""

import json
from pathlib import Path

import pytest

from ordertide import cli
from ordertide.errors import SchemaError, MissingInputError
from ordertide.functions.numbers import decimals_as_doubles
from ordertide.jobs import dashboard, forecasting, maintenance, reporting, warehouse
from ordertide.operators import star
from ordertide.plans import forecasts
from ordertide.plans.inputs import fact_warehouse
from ordertide.plans.statements import load_statement
from ordertide.sources.feeds import feed_path
from ordertide.sources.store import Table
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.made_up import create_enriched_lines_df, make_order_line, update, write_file


@pytest.fixture(scope="module")
def stored(spark, sample_dir):
    return fact_warehouse(spark, sample_dir)


def read_json_lines(spark, base_dir, table_name):
    """Read a table's JSON Lines records directly from its part files, bypassing the Spark reader."""
    (current_dir,) = Table(spark, base_dir, table_name).folders()
    file_contents = [
        path.read_text(encoding="utf-8")
        for path in sorted(Path(current_dir).glob("part-*"))
    ]
    return [
        json.loads(line) for content in file_contents for line in content.splitlines()
    ]


def test_report_is_single_ordered_document_and_preserves_nulls(spark, stored, tmp_path):
    forecasting.run_forecast_report(spark, stored, str(tmp_path))
    (report,) = read_json_lines(spark, tmp_path, forecasting.FORECAST_REPORT)

    assert list(report) == [
        "kpis",
        "forecast_series",
        "model_metrics",
        "regional_breakdown",
    ]
    periods = [point["period"] for point in report["forecast_series"]]
    assert periods == sorted(periods)
    assert [point["actual_sales"] for point in report["forecast_series"][-6:]] == [
        None
    ] * 6
    sales = [region["total_sales"] for region in report["regional_breakdown"]]
    assert len(sales) == 15 and sales == sorted(sales, reverse=True)
    forest_metrics = report["model_metrics"]["random_forest"]
    assert 0 < forest_metrics["mae"] <= forest_metrics["rmse"]
    assert sum(forest_metrics["feature_importance"].values()) == pytest.approx(
        1, abs=0.001
    )


def test_report_metrics_match_reference_sql(spark, data_dir):
    def get_expected_metrics(section, statement_name, item_column=None, metrics=None):
        return [
            (
                section,
                row.get(item_column, "all"),
                metric,
                None if value is None else float(value),
            )
            for row in run_sql(load_statement(statement_name), data_dir).to_pylist()
            for metric, value in row.items()
            if metric != item_column and metric in (metrics or row)
        ]

    expected = [
        *get_expected_metrics("kpis", "kpi_summary"),
        *get_expected_metrics(
            "stockout_risk_distribution", "risk_tier_distribution", "tier"
        ),
        *get_expected_metrics(
            "forecast_series",
            "actual_forecast_series",
            "period",
            ["actual_sales", "forecast_sales"],
        ),
        *get_expected_metrics("linear_regression", "trend_metrics"),
        *get_expected_metrics("regional_breakdown", "regional_breakdown", "market"),
    ]
    rows = collect_rows(forecasts.forecast_report_job(spark, data_dir))
    forest_rows = [
        row for row in rows if row[0] in ("random_forest", "feature_importance")
    ]
    assert [row[3] for row in forest_rows] == [None] * 8
    other_rows = [row for row in rows if row not in forest_rows]
    assert_same_rows(other_rows, [(*row, None) for row in expected])


def test_report_sections_round_trip_through_json(spark, awkward_dir):
    json_by_section = dict(
        collect_rows(forecasts.write_report_json(spark, awkward_dir))
    )
    regions = run_sql(load_statement("regional_breakdown"), awkward_dir).to_pylist()
    assert json.loads(json_by_section["regional_breakdown"]) == regions
    tiers = collect_rows(run_sql(load_statement("risk_tier_distribution"), awkward_dir))
    assert json.loads(json_by_section["kpis"])["stockout_risk_distribution"] == dict(
        tiers
    )


def test_report_omits_metrics_with_missing_columns_and_overwrites_previous_report(
    spark, tmp_path
):
    for sales in (5, 7):
        warehouse.store_fact(
            create_enriched_lines_df(spark, [make_order_line(sales=sales)]).select(
                "sales"
            ),
            str(tmp_path),
        )
        forecasting.run_forecast_report(spark, str(tmp_path), str(tmp_path)).collect()
    assert read_json_lines(spark, tmp_path, forecasting.FORECAST_REPORT) == [
        {
            "kpis": {"total_revenue": 7},
            "forecast_series": [],
            "model_metrics": {"linear_regression": None, "random_forest": None},
            "regional_breakdown": [],
        }
    ]


@pytest.mark.parametrize(
    "job",
    [
        forecasting.run_forecast_report,
        reporting.run_reports,
        dashboard.refresh_dashboard,
    ],
)
def test_job_errors_identify_missing_table_or_column(spark, tmp_path, job):
    output_dir = tmp_path / "out"
    with pytest.raises(MissingInputError, match="fact_orders"):
        job(spark, str(tmp_path), str(output_dir))
    warehouse.store_fact(
        create_enriched_lines_df(spark, [make_order_line()]).drop("sales"),
        str(tmp_path),
    )
    with pytest.raises(SchemaError, match="sales"):
        job(spark, str(tmp_path), str(output_dir))
    assert not output_dir.exists()


def test_dashboard_datasets_are_sorted_and_labelled(spark, stored, tmp_path):
    dashboard.refresh_dashboard(spark, stored, str(tmp_path))
    datasets = {
        name: read_json_lines(spark, tmp_path, name)
        for name in dashboard.PLOTTED_FIELDS
    }
    for name, field in [("stockout", "risk"), ("regional", "late_pct")]:
        values = [row[field] for row in datasets[name]]
        assert values == sorted(values, reverse=True)
    label_fields = {
        "stockout": "tier",
        "regional": "meets_target",
        "seasonality": "tier",
        "scatter": "quadrant",
    }
    assert all(label in datasets[name][0] for name, label in label_fields.items())


def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, stop_at):
    warehouse_dir = fact_warehouse(spark, awkward_dir)
    updates_path = feed_path(awkward_dir, "order_updates")
    stop_at(warehouse.FACT)
    with pytest.raises(RuntimeError, match="simulated stop"):
        maintenance.upsert_fact(spark, updates_path, warehouse_dir)
    before_df = decimals_as_doubles(warehouse.read_fact(spark, warehouse_dir))
    assert_matches_sql(before_df, load_statement("fact_orders"), awkward_dir)
    for _ in range(2):
        after_df = decimals_as_doubles(
            maintenance.upsert_fact(spark, updates_path, warehouse_dir)
        )
        assert_matches_sql(after_df, load_statement("fact_upsert_job"), awkward_dir)


def test_upsert_adds_new_dimension_members(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    history_path = write_file(
        tmp_path / "history.parquet",
        "order_history",
        [make_order_line(), make_order_line()],
    )
    line_update = update(
        1, 1, "2024-01-01", ordered="2023-05-05", product_type="Audio", market=None
    )
    warehouse.build_star(spark, history_path, warehouse_dir)
    updates_path = write_file(tmp_path / "feed.parquet", "order_updates", [line_update])
    maintenance.upsert_fact(spark, updates_path, warehouse_dir)
    totals_df = star.totals_by_dimension(
        *warehouse.read_star_schema(spark, warehouse_dir).values()
    )
    assert sorted(collect_rows(totals_df)) == [
        (0, 0, 2022, 1, 100),
        (1, 1, 2023, 1, 100),
    ]


def test_replaying_feed_preserves_ids_and_totals(spark, awkward_dir, tmp_path):
    history_path, updates_path = (
        feed_path(awkward_dir, feed) for feed in ("order_history", "order_updates")
    )
    maintenance.store_product_names(spark, history_path, str(tmp_path))
    maintenance.store_monthly_totals(spark, history_path, str(tmp_path))
    for _ in range(2):
        product_names_df = maintenance.append_product_names(
            spark, updates_path, str(tmp_path)
        )
        totals_df = maintenance.refresh_monthly_totals(
            spark, history_path, updates_path, str(tmp_path)
        )
    assert_matches_sql(
        product_names_df, load_statement("product_dimension_append"), awkward_dir
    )
    assert_matches_sql(
        decimals_as_doubles(totals_df),
        load_statement("monthly_totals_refresh"),
        awkward_dir,
    )


def test_cli_runs_sql_against_star_schema(spark, stored, capsys):
    expected_count = (
        warehouse.read_fact(spark, stored).filter("order_year = 2022").count()
    )
    query = "SELECT count(*) FROM fact_orders WHERE order_year = 2022"
    assert cli.main(["sql", stored, query]) == 0
    assert f"|{expected_count}" in capsys.readouterr().out
    assert cli.main(["folders", stored]) == 0
    assert "fact_orders/v000001" in capsys.readouterr().out


def test_cli_writes_named_query_result(spark, sample_dir, tmp_path):
    assert cli.main(["query", "dim_region", sample_dir, str(tmp_path)]) == 0
    result_df = Table(spark, tmp_path, "dim_region").read()
    assert_matches_sql(result_df, load_statement("dim_region"), sample_dir)
    assert cli.main(["query", "dim_planet", sample_dir, str(tmp_path)]) == 1


def test_cli_reports_invalid_input_without_traceback(stored, tmp_path, capsys):
    assert cli.main(["sql", stored, "SELECT turnover FROM fact_orders"]) == 1
    assert "turnover" in capsys.readouterr().err
    assert (
        cli.main(["etl", f"{tmp_path}/absent", str(tmp_path), "--role", "sales=total"])
        == 1
    )
    assert "absent" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_cli_prints_help_for_each_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "positional arguments" in capsys.readouterr().out


def test_cli_query_help_lists_available_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["query", "--help"])
    assert forecasts.trend_backtest.__doc__ in capsys.readouterr().out
