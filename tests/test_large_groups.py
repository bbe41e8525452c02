"""Check that skew-handling operators, which split large groups, match the naive computation."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ordertide.operators import delivery, demand, products
from ordertide.operators.medians import column_medians, group_medians
from ordertide.operators.ranking import with_row_number, running_totals, with_lead
from ordertide.operators.skew import HotKeys
from ordertide.plans import ingest
from ordertide.plans.inputs import load_order_lines
from ordertide.plans.statements import load_statement
from ordertide.session import unless_configured
from ordertide.sources import uploads
from tests.compare import assert_matches_sql, collect_rows
from tests.made_up import create_enriched_lines_df, make_order_line

RNG = random.Random(3)
SAMPLES = {
    "even count": [1, 2, 3, 10],
    "one value": [-7],
    "either side of zero": [-5, 0.0, -0.0, 9],
    "mostly one value": [2.5] * 300 + [RNG.random() * 5 for _ in range(200)],
    "cents": [RNG.randrange(100_000) / 100 for _ in range(5001)],
    "neighbouring doubles": [1 + RNG.randrange(999) * 2**-52 for _ in range(800)]
    + [1.001, 1.005],
    "extremes": [1.7e308, 1.6e308, 1.65e308, 5e-324, -1.7e308],
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with unless_configured(spark, settings):
        yield


@pytest.mark.parametrize("name", SAMPLES)
def test_column_median_is_exact(spark, name):
    values = [*map(float, SAMPLES[name]), None, float("nan"), float("-inf")]
    df = spark.createDataFrame(
        [(value, None) for value in values], "a double, b double"
    )
    assert column_medians(df, ["a", "b"]) == {
        "a": statistics.median(SAMPLES[name]),
        "b": None,
    }


def test_group_medians_are_exact_for_hot_and_small_groups(spark):
    rows = [
        (name, float(value)) for name, values in SAMPLES.items() for value in values
    ]
    df = spark.createDataFrame(rows, "name string, amount double")
    hot_keys = HotKeys.find(df, ["name"], above=100)
    assert hot_keys.table.count() == 3
    actual = {
        row.name: row.median for row in group_medians(df, "amount", hot_keys).collect()
    }
    assert actual == {
        name: statistics.median(values) for name, values in SAMPLES.items()
    }


def test_skew_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS key")
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = HotKeys.find(skewed_df, ["key"], above=50).join(
        skewed_df, lookup_df, spread_by=["id"]
    )
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )
    with_partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
    partition_ids = collect_rows(with_partition_id_df.filter("key = 0").select("task"))
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 2


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(1000).repartition(5)
    assert dict(collect_rows(with_row_number(df, [F.desc("id")], "n", start=10))) == {
        value: 1009 - value for value in range(1000)
    }
    totals = sorted(collect_rows(running_totals(df, ["id"], {"so_far": F.col("id")})))
    assert totals == [(*pair, 499_500) for pair in enumerate(accumulate(range(1000)))]


def test_lead_crosses_partitions_but_not_keys(spark):
    df = (
        spark.range(1000)
        .selectExpr("id", "if(id < 700, 0, id div 10) AS key")
        .repartition(5)
    )
    next_ids = dict(collect_rows(with_lead(df, "key", ["id"]).select("id", "next.id")))
    assert next_ids == {
        n: None if n >= 699 and n % 10 == 9 else n + 1 for n in range(1000)
    }


def test_late_streak_can_span_multiple_partitions(spark):
    delays = [9] * 30 + [1] + [9] * 320 + [1] * 2 + [9] * 147
    lines = create_enriched_lines_df(
        spark,
        [make_order_line(delay=delay) for delay in delays]
        + [make_order_line(customer_id=2)],
    )
    customers = sorted(collect_rows(delivery.customer_timeline(lines)))
    assert customers == [(1, 500, 497, 320, 147), (2, 1, 0, 0, 0)]


@pytest.mark.parametrize(
    ("name", "analysis"),
    [
        ("customer_delivery_timeline", delivery.customer_timeline),
        ("repeat_orders_after_delay", delivery.repeat_rates),
        ("sku_demand_classes", demand.demand_classes),
        ("product_pareto", products.product_pareto),
        (
            "loss_making_lines",
            lambda lines: products.loss_making_lines(lines, hot_above=20),
        ),
    ],
)
def test_split_groups_match_reference_sql(spark, awkward_dir, name, analysis):
    result = analysis(load_order_lines(spark, awkward_dir))
    assert_matches_sql(result, load_statement(name), awkward_dir)


@pytest.mark.parametrize(
    "query", [ingest.infer_column_types, ingest.partner_files_load_job]
)
def test_large_uploads_are_parsed_in_chunks(spark, awkward_dir, monkeypatch, query):
    monkeypatch.setattr(uploads, "LARGE_UPLOAD_BYTES", 150)
    monkeypatch.setattr(uploads, "RECORDS_PER_CHUNK", 3)
    assert_matches_sql(
        query(spark, awkward_dir), load_statement(query.__name__), awkward_dir
    )
