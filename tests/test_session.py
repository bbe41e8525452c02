"""Tests for temporary session configuration and concurrent Spark actions."""

from contextlib import ExitStack
from functools import partial

import pytest

from ordertide.jobs.warehouse import read_fact
from ordertide.plans.inputs import fact_warehouse, load_order_history
from ordertide.session import run_concurrently, unless_configured

KEY = "spark.sql.files.maxRecordsPerFile"


def test_temporary_config_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(unless_configured(spark, {KEY: "5"}))
        first_stack.close()
        assert spark.conf.get(KEY) == "5"
    assert spark.conf.get(KEY, None) is None


def test_existing_session_config_is_preserved(spark):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    with unless_configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert spark.conf.get("spark.sql.session.timeZone") == original_timezone
    assert spark.conf.get("spark.sql.session.timeZone") == original_timezone


def test_warehouses_can_be_written_concurrently(spark, awkward_dir):
    warehouse_dirs = run_concurrently(
        spark, [partial(fact_warehouse, spark, awkward_dir)] * 12
    )
    counts = {
        read_fact(spark, warehouse_dir).count() for warehouse_dir in warehouse_dirs
    }
    assert counts == {load_order_history(spark, awkward_dir).count()}


def test_run_concurrently_raises_after_remaining_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
