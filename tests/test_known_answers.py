"""Check features, reports and forecasts against hand-calculated results for six order lines."""

import pytest
from pyspark.sql import functions as F

from ordertide.models import trend
from ordertide.operators import kpis, panels, reports
from ordertide.operators.reports import CRITICAL, STABLE
from ordertide.operators.totals import summary
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at, create_enriched_lines_df, make_order_line

COLUMNS = (
    "ship_mode",
    "product_type",
    "product_name",
    "market",
    "sales",
    "quantity",
    "profit",
)
ORDERS = [
    (
        "2020-11-02 10:00",
        "2020-11-05 10:00",
        "Ground",
        "Toys",
        "Kite",
        "East",
        100,
        1,
        20,
    ),
    (
        "2020-11-15 23:00",
        "2020-11-19 01:00",
        "Ground",
        "Toys",
        "Kite",
        "West",
        200,
        2,
        50,
    ),
    ("2020-12-31 08:00", "2021-01-04 08:00", "Air", "Tools", "Saw", "East", 0, 5, -10),
    (
        "2021-01-03 12:00",
        "2021-01-03 11:00",
        "Air",
        "Toys",
        "Ball",
        "East",
        400,
        0,
        100,
    ),
    ("2021-01-20 00:00", None, "Ground", "Tools", "Saw", "West", 200, 4, 20),
    (
        "2021-03-01 00:00",
        "2021-03-09 00:00",
        "Air",
        "Tools",
        "Drill",
        "East",
        300,
        6,
        90,
    ),
]

EXPECTED_REPORTS = {
    reports.monthly_sales_variance: [
        (2020, 11, 300, 3, 22.5, None, None),
        (2020, 12, 0, 5, None, -300, -100),
        (2021, 1, 600, 4, 17.5, 600, None),
        (2021, 3, 300, 6, 30, -300, -50),
    ],
    reports.quarterly_sales_variance: [
        (2020, 4, 300, 8, 22.5, None, None),
        (2021, 1, 900, 10, 21.7, 600, 200),
    ],
    reports.stockout_risk_by_category: [
        ("Tools", 3, 500, 1.081, 2, 66.7),
        ("Toys", 3, 700, -1.081, 0, 0),
    ],
    reports.delivery_delay_by_region: [
        ("East", 4, 3.5, 8, 2, 50, 800),
        ("West", 2, 3, 3, 0, 0, 400),
    ],
    reports.supply_demand_gap: [
        ("Tools", "East", 300, 11, 6, 100, 1.41, CRITICAL),
        ("Tools", "West", 200, 4, None, 0, 0.423, STABLE),
        ("Toys", "West", 200, 2, 3, 0, -0.423, STABLE),
        ("Toys", "East", 500, 1, 1, 0, -1.41, STABLE),
    ],
    reports.shipping_mode_performance: [
        ("Air", 3, 3.7, 2, 66.7, 700),
        ("Ground", 3, 3, 0, 0, 500),
    ],
    reports.seasonality_index: [
        (1, 300, 160, "Peak Demand"),
        (3, 300, 160, "Peak Demand"),
        (11, 150, 80, "Low Demand"),
        (12, 0, 0, "Low Demand"),
    ],
    kpis.risk_tier_distribution: [("Medium", 3), ("High", 2), ("Low", 1)],
    kpis.regional_breakdown: [
        ("East", 800, 4, 3.5, 0.5, 50),
        ("West", 400, 2, 3, 0, 0),
    ],
    panels.region_late_vs_target: [("East", 50, 800, False), ("West", 0, 400, True)],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        make_order_line(
            order_date,
            ship_date=ship_date and at(ship_date),
            **dict(zip(COLUMNS, values)),
        )
        for order_date, ship_date, *values in ORDERS
    ]
    return create_enriched_lines_df(spark, rows)


def test_features(lines):
    features_df = lines.orderBy("line_id").select(
        "order_week",
        "order_dayofweek",
        "delivery_delay_days",
        "is_late_delivery",
        "revenue_per_unit",
        "profit_margin_pct",
        "stockout_risk_score",
        "stockout_risk_tier",
    )
    assert collect_rows(features_df) == [
        (45, 0, 3, 0, 100, 20, -0.138, "Medium"),
        (46, 6, 3, 0, 100, 25, -0.423, "Medium"),
        (53, 3, 4, 1, 0, None, 2.259, "High"),
        (53, 6, -1, 0, None, 25, -2.682, "Low"),
        (3, 2, None, 0, 50, 10, 0.423, "Medium"),
        (9, 0, 8, 1, 50, 30, 0.561, "High"),
    ]


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_matches_expected_from_lines_and_summary(lines, report):
    assert collect_rows(report(lines)) == EXPECTED_REPORTS[report]
    assert (
        collect_rows(report(summary(lines, "product_type", "market", "ship_mode")))
        == EXPECTED_REPORTS[report]
    )


def test_top_products_break_ties_by_name_and_report_share_of_total_revenue(lines):
    assert collect_rows(reports.top_products_by_revenue(lines, count=2)) == [
        ("Ball", "Toys", 1, 400, 0, 25, 33.33),
        ("Drill", "Tools", 1, 300, 6, 30, 25),
    ]


def test_kpis(lines):
    assert collect_rows(kpis.kpi_summary(lines)) == [
        (1200, 300, 270, 18, 3.4, 33.3, 25)
    ]


def test_kpis_with_missing_input_columns_are_omitted(lines):
    kpi_df = kpis.kpi_summary(lines.select("sales", "quantity"))
    assert kpi_df.first().asDict() == {"total_revenue": 1200, "total_units_sold": 18}


def test_trend(lines):
    series = trend.monthly_series(lines)
    assert_same_rows(
        collect_rows(trend.fit_trend(series).select("slope", "intercept")),
        [(60, 210)] * 4,
    )
    assert collect_rows(trend.fit_metrics(series)) == [(180, 0.1)]
    assert collect_rows(trend.forecast(series)) == [
        (f"2021-0{4 + step}", 450 + 60 * step, "forecast") for step in range(6)
    ]


def test_single_month_gives_flat_forecast_across_year_boundary(spark):
    series = trend.monthly_series(
        create_enriched_lines_df(spark, [make_order_line("2022-11-30", sales=7.5)])
    )
    forecast = trend.forecast(series, horizon=2).drop("type")
    assert collect_rows(forecast) == [("2022-12", 7.5), ("2023-01", 7.5)]
    assert collect_rows(trend.fit_metrics(series)) == [(0, None)]


def test_constant_series_is_fitted_perfectly(spark):
    rows = [make_order_line(f"2022-0{month}-01", sales=0.1) for month in (1, 2, 5)]
    assert collect_rows(
        trend.fit_metrics(trend.monthly_series(create_enriched_lines_df(spark, rows)))
    ) == [(0, 1)]


def test_reports_round_half_up_and_kpis_round_half_even(spark):
    quarter_day_delay_df = create_enriched_lines_df(
        spark, [make_order_line(delay=delay) for delay in (0, 0, 0, 1)]
    )
    assert (
        reports.delivery_delay_by_region(quarter_day_delay_df).first().avg_delay_days
        == 0.3
    )
    assert kpis.regional_breakdown(quarter_day_delay_df).first().avg_delay == 0.2


def test_exactly_ten_percent_late_misses_the_target(spark):
    ten_pct_late_df = create_enriched_lines_df(
        spark, [make_order_line(delay=4)] + [make_order_line(delay=3.99)] * 9
    )
    assert collect_rows(panels.region_late_vs_target(ten_pct_late_df)) == [
        ("East", 10, 1000, False)
    ]


def test_zero_variance_column_gives_null_risk_tiers(spark):
    constant_sales_df = create_enriched_lines_df(
        spark, [make_order_line(sales=0.1, quantity=units) for units in range(50)]
    )
    assert constant_sales_df.filter("stockout_risk_tier IS NOT NULL").isEmpty()


def test_bar_and_scatter_panels_assign_same_category_tier(spark):
    # The mean score is 0.5004, which is rounded to 0.5 for display.
    score = F.expr("if(line_id < 2, 0.501D, 0.5D)")
    lines = create_enriched_lines_df(spark, [make_order_line()] * 5).withColumn(
        "stockout_risk_score", score
    )
    assert collect_rows(panels.category_risk_ranking(lines).select("risk", "tier")) == [
        (0.5, "High")
    ]
    assert panels.revenue_delay_quadrant(lines).first().risk == "High"
