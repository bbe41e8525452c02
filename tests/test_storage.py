"""Tests for table storage and scratch space. Round-trip tests use synthetic edge-case strings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ordertide.errors import MissingInputError
from ordertide.plans import preparation
from ordertide.plans.inventory import product_reorder_points as reorder_points
from ordertide.sources.scratch import Scratch, get_checkpoint_dir
from ordertide.sources.store import CSV, JSON, PARQUET, Table
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, tmp_path, "numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="simulated stop"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('simulated stop')) id"
            )
        )
    assert ids(table) == [0, 1]
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert ids(table) == [5, 6]


def test_append_with_existing_label_replaces_that_part(spark, tmp_path):
    table = Table(spark, tmp_path, "numbers")
    table.append(spark.range(2), "first")
    table.append(spark.range(2, 4), "second")
    table.append(spark.range(2, 5), "second")
    assert (table.labels(), ids(table)) == (["first", "second"], [0, 1, 2, 3, 4])
    assert [Path(version_dir).name for version_dir in table.superseded_folders()] == [
        "v000002"
    ]


def test_read_after_withdraw_raises_missing_input_error(spark, tmp_path):
    table = Table(spark, tmp_path, "numbers")
    table.replace(spark.range(2))
    table.withdraw()
    with pytest.raises(MissingInputError, match="numbers"):
        table.read()


def test_cleanup_deletes_only_superseded_versions_from_same_writer(spark, tmp_path):
    Table(spark, tmp_path, "numbers").replace(spark.range(1))
    table = Table(spark, tmp_path, "numbers")
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
        table.discard_own_superseded(keep=1)
    retained_versions = sorted(path.name for path in Path(table.path).iterdir())
    assert retained_versions == ["v000001", "v000004", "v000005"]


@pytest.mark.parametrize("file_format", [CSV, JSON, PARQUET], ids=lambda fmt: fmt.name)
def test_round_trip_is_lossless(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        "NA",
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "a\r\nb\rc\n",
        "#",
        "\ufeff",
        "東京😀",
    ]
    rows = [(text, 0.1 + 0.2, at("1678-01-01 00:00:01")) for text in texts] + [
        (None, None, None)
    ]
    table = Table(spark, tmp_path, "rows", file_format)
    table.replace(
        spark.createDataFrame(rows, "text string, amount double, moment timestamp_ntz")
    )
    assert_same_rows(collect_rows(table.read()), rows)


def test_scratch_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with Scratch(spark) as scratch:
        staged_path = (
            scratch.stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_path.startswith(get_checkpoint_dir(spark).removeprefix("file:"))
    assert not Path(staged_path).exists()


@pytest.mark.parametrize(
    "query", [preparation.etl_audit, preparation.clean_orders, reorder_points]
)
def test_cleaning_queries_remove_scratch_dirs(spark, awkward_dir, query):
    assert query(spark, awkward_dir).count()
    assert not list(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("scratch-*")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_a_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
