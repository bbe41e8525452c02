"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from ordertide.jobs import exports
from ordertide.operators import sketches
from ordertide.plans import estimates
from ordertide.plans.statements import load_statement
from ordertide.sources.feeds import feed_path
from ordertide.sources.store import Table
from tests.compare import collect_rows, run_sql


@pytest.fixture
def lines(data_dir):
    return run_sql(load_statement("history_features"), data_dir).to_pylist()


def test_distinct_counts(spark, data_dir, lines):
    rows_by_period = defaultdict(list)
    for row in lines:
        for period in (
            [row["period"], row["period"][:4], "all"] if row["period"] else []
        ):
            rows_by_period[period].append(row)
    actual = {
        row.period: row
        for row in estimates.approx_distinct_orders(spark, data_dir).collect()
    }
    assert actual.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        assert actual[period].line_count == len(rows)
        for entity in ("order", "customer", "sku"):
            exact_count = len({row[f"{entity}_id"] for row in rows} - {None})
            assert actual[period][f"{entity}_count"] == pytest.approx(
                exact_count, rel=0.03
            )


def test_margin_quantiles(spark, data_dir, lines):
    margins_by_group = defaultdict(list)
    for row in lines:
        if row["period"] and row["profit_margin_pct"] is not None:
            margins_by_group[row["product_type"], row["period"]].append(
                row["profit_margin_pct"]
            )
    actual = {
        row[:2]: row
        for row in estimates.approx_margin_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == margins_by_group.keys()
    for key, margins in margins_by_group.items():
        assert actual[key].line_count == len(margins)
        for probability, estimate in zip((0.1, 0.5, 0.9), actual[key][3:]):
            low, high = np.quantile(
                margins, [probability - 0.01, probability + 0.01], method="inverted_cdf"
            )
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_frequent_late_skus(spark, data_dir, lines):
    late_counts = Counter(
        r["sku_id"] for r in lines if r["is_late_delivery"] and r["sku_id"] is not None
    )
    expected = {
        (sku, n, late_counts.total())
        for sku, n in late_counts.items()
        if n * 200 >= late_counts.total()
    }
    assert (
        set(collect_rows(estimates.approx_frequent_late_skus(spark, data_dir)))
        == expected
    )


def test_finds_frequent_skus_when_cardinality_exceeds_sketch_capacity(spark):
    sku_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 ELSE id END AS sku_id"
    )
    late_df = spark.range(600_000).selectExpr(sku_expr, "1 AS is_late_delivery")
    (frequent_sku,) = sketches.frequent_late_skus(late_df).collect()
    assert frequent_sku.sku_id == -1 and 3000 <= frequent_sku.late_lines <= 3300


def test_approximate_medians_are_within_rank_error_and_impute_nulls(
    spark, data_dir, tmp_path
):
    raw_orders = run_sql(load_statement("finite_orders"), data_dir)
    medians_df = exports.fill_approximately(
        spark, feed_path(data_dir, "raw_orders"), str(tmp_path)
    )
    imputed_orders = Table(spark, tmp_path, exports.IMPUTED_ORDERS).read().toArrow()
    assert medians_df.count() == 5
    for column, value_count, missing_count, median in medians_df.collect():
        values = raw_orders[column].drop_null().to_pylist()
        assert (value_count, missing_count) == (
            len(values),
            raw_orders[column].null_count,
        )
        assert sum(value < median for value in values) <= 0.501 * len(values)
        assert sum(value > median for value in values) <= 0.501 * len(values)
        assert Counter(imputed_orders[column].to_pylist()) == Counter(
            values + [median] * missing_count
        )


def test_error_bounds_hold_after_two_stage_merge_of_full_sketches(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    num_rows = 600_000
    lines_df = spark.range(num_rows, numPartitions=20).selectExpr(
        "id AS order_id",
        "id div 100 AS customer_id",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 ELSE id END AS sku_id",
        "timestamp_ntz'2022-03-01' AS order_date",
        "'Toys' AS product_type",
        "id + 1D AS sales",
        "double('nan') AS profit",
        "double(id) AS profit_margin_pct",
        "1 AS is_late_delivery",
    )
    medians_df = sketches.approximate_medians(lines_df.select("sales", "profit"))
    expected_median = pytest.approx(num_rows / 2, abs=num_rows / 1000)
    assert collect_rows(medians_df) == [
        ("sales", num_rows, 0, expected_median),
        ("profit", 0, num_rows, None),
    ]
    quantiles = sketches.margin_quantiles(lines_df).first()[3:]
    assert quantiles == pytest.approx(
        (0.1 * num_rows, 0.5 * num_rows, 0.9 * num_rows), abs=num_rows / 100
    )
    counts = sketches.distinct_counts(lines_df).first()
    assert counts[1:4] == pytest.approx((num_rows, num_rows, num_rows / 100), rel=0.03)
    (frequent_sku,) = sketches.frequent_late_skus(lines_df).collect()
    assert frequent_sku.sku_id == -1 and 3000 <= frequent_sku.late_lines <= 3300
