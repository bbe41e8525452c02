"""Tests that streaming output matches batch output across micro-batches and restarts."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ordertide.functions.numbers import decimals_as_doubles
from ordertide.plans.statements import load_statement
from ordertide.sources.feeds import feed_path
from ordertide.sources.store import Table
from ordertide.streaming import change_feed, ingest, monitors
from ordertide.streaming.runner import Pace, make_append_writer
from tests.compare import assert_matches_sql, collect_rows
from tests.made_up import make_landing_records, make_order_line, update, write_file

ONE_FILE_PER_BATCH = Pace(batch_bytes=1, parts_per_fold=2)

# SQL statement name -> (streaming job, output table, input feeds).
STREAMS = {
    "stream_csv_ingest": (
        ingest.ingest_csv_lines,
        ingest.INGESTED_ORDERS,
        ["order_csv"],
    ),
    "stream_monthly_sales": (
        monitors.track_monthly_sales,
        monitors.MONTHLY_SALES,
        ["order_history"],
    ),
    "stream_late_rate_alerts": (
        monitors.watch_late_rates,
        monitors.LATE_RATE_ALERTS,
        ["order_history"],
    ),
    "stream_latest_line_state": (
        change_feed.track_line_states,
        change_feed.LINE_STATES,
        ["order_updates"],
    ),
    "stream_risk_scoring": (
        change_feed.score_updates,
        change_feed.SCORED_UPDATES,
        ["order_updates", "order_history"],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_writes_exactly_once(
    spark, awkward_dir, tmp_path, stop_at, name
):
    stream_job, table_name, feed_names = STREAMS[name]
    input_paths = [feed_path(awkward_dir, feed) for feed in feed_names]
    run_stream = partial(
        stream_job, spark, *input_paths, str(tmp_path), ONE_FILE_PER_BATCH
    )

    # The second batch is committed to the table but not the checkpoint; then the third fails to commit.
    for after_commit in (True, False):
        stop_at(table_name, after_commit, skip=1)
        with pytest.raises(StreamingQueryException, match="simulated stop"):
            run_stream()
    assert_matches_sql(
        decimals_as_doubles(run_stream()), load_statement(name), awkward_dir
    )

    if name == "stream_csv_ingest":
        rejected_df = Table(spark, tmp_path, ingest.INGEST_REJECTS).read()
        assert_matches_sql(
            rejected_df, load_statement("csv_rejected_records"), awkward_dir
        )


def test_append_writer_compacts_parts_without_losing_or_duplicating_rows(
    spark, tmp_path
):
    table = Table(spark, tmp_path, "numbers")
    write_batch = make_append_writer(table, Pace(parts_per_fold=3))
    replayed_batch_ids = [2, 3, 9]
    for batch_id in sorted([*range(20), *replayed_batch_ids]):
        write_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
    assert sorted(row.id for row in table.read().collect()) == list(range(20))
    assert table.labels() == ["batch-8++", "batch-17++", "batch-18", "batch-19"]
    assert len(table.superseded_folders()) == 9


def test_new_on_time_shipments_retract_late_rate_alerts(spark, tmp_path):
    history_dir = tmp_path / "history"
    output_dir = str(tmp_path / "out")
    history_dir.mkdir()
    assert monitors.watch_late_rates(spark, str(history_dir), output_dir).isEmpty()

    write_file(
        history_dir / "first.parquet",
        "order_history",
        [make_order_line("2022-03-01", delay=9)],
    )
    assert monitors.watch_late_rates(spark, str(history_dir), output_dir).count() == 7

    write_file(
        history_dir / "second.parquet",
        "order_history",
        [make_order_line("2022-03-10", delay=1)] * 10,
    )
    (alert,) = monitors.watch_late_rates(spark, str(history_dir), output_dir).collect()
    assert (str(alert.window_start), alert.late_rate_pct) == ("2022-03-04", 100)


def test_out_of_order_update_does_not_overwrite_newer_state(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "out")
    newer_update = update(1, 7, "2024-02-01", cancels=True)
    write_file(feed_dir / "first.parquet", "order_updates", [newer_update])
    change_feed.track_line_states(spark, str(feed_dir), output_dir)
    write_file(
        feed_dir / "second.parquet",
        "order_updates",
        [update(2, 7, "2024-01-01"), newer_update],
    )
    states_df = change_feed.track_line_states(spark, str(feed_dir), output_dir)
    assert collect_rows(
        states_df.select("update_id", "is_cancelled", "change_count")
    ) == [(1, True, 2)]


def test_state_table_has_one_row_per_line_during_and_after_a_run(
    spark, tmp_path, stop_at
):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "out")
    for update_id in range(3):
        write_file(
            feed_dir / f"{update_id}.parquet",
            "order_updates",
            [update(update_id, 7, "2024-01-01")],
        )
    table = Table(spark, output_dir, change_feed.LINE_STATES)
    stop_at(table.name, skip=2)
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        change_feed.track_line_states(
            spark, str(feed_dir), output_dir, Pace(batch_bytes=1)
        )
    assert len(table.folders()) == 2 and collect_rows(
        table.read().select("change_count")
    ) == [(2,)]
    change_feed.track_line_states(spark, str(feed_dir), output_dir, Pace(batch_bytes=1))
    assert collect_rows(
        spark.read.parquet(*table.folders())["update_id", "change_count"]
    ) == [(2, 3)]


def test_ingest_state_size_is_independent_of_record_length(spark, tmp_path):
    def measure_state_bytes(note_bytes):
        run_dir = tmp_path / str(note_bytes)
        rng = random.Random(0)
        # Every other line has an unmatched quote in its note field and is rejected.
        csv_lines = [
            f"{n}{',' * 14}{rng.randbytes(note_bytes).hex()}" + '"' * (n % 2)
            for n in range(200)
        ]
        source_path = write_file(
            run_dir / "lines.parquet", "order_csv", make_landing_records(csv_lines)
        )
        assert ingest.ingest_csv_lines(spark, source_path, str(run_dir)).count() == 100
        return sum(path.stat().st_size for path in run_dir.rglob("*.changelog"))

    assert 0 < measure_state_bytes(5000) < 1.1 * measure_state_bytes(5)


def test_risk_score_scale_is_stable_as_history_grows(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    history_dir = tmp_path / "history"
    output_dir = str(tmp_path / "out")
    for run_number in (1, 2):
        lines = [
            make_order_line(sales=quantity * 10 * run_number, quantity=quantity)
            for quantity in (1, 2, 3)
        ]
        write_file(history_dir / f"{run_number}.parquet", "order_history", lines)
        line_update = update(run_number, 7, "2024-01-01", sales=10, quantity=3)
        write_file(feed_dir / f"{run_number}.parquet", "order_updates", [line_update])
        scores_df = change_feed.score_updates(
            spark, str(feed_dir), str(history_dir), output_dir
        )
    assert collect_rows(scores_df.select("stockout_risk_score")) == [(2,), (2,)]
