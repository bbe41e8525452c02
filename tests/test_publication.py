"""Test publishing files to fixed paths and cleaning up superseded table versions."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest

from ordertide.errors import MissingInputError
from ordertide.jobs import dashboard, maintenance, publication, warehouse
from ordertide.operators import star
from ordertide.plans import reporting
from ordertide.plans.statements import load_statement
from ordertide.sources import files
from tests.compare import assert_matches_sql, collect_rows
from tests.made_up import create_enriched_lines_df, make_order_line, update, write_file


def write_fact_table(spark, warehouse_dir, *rows):
    warehouse.store_fact(
        create_enriched_lines_df(spark, list(rows)).select(*star.FACT_COLUMNS),
        str(warehouse_dir),
    )


def read_published_json(site_dir):
    return {
        path.name: json.loads(path.read_text("utf-8"))
        for path in site_dir.glob("[!.]*")
    }


def test_publish_fully_replaces_previous_edition_after_interruption(
    spark, tmp_path, monkeypatch
):
    site_dir = tmp_path / "site"
    with pytest.raises(MissingInputError):
        publication.publish_edition(spark, str(tmp_path), str(site_dir))
    assert not site_dir.exists()

    write_fact_table(
        spark,
        tmp_path,
        make_order_line(market="Zürich", delay=9),
        make_order_line(market=None),
    )
    publication.publish_edition(spark, str(tmp_path), str(site_dir))
    first_edition = read_published_json(site_dir)
    assert [bar["region"] for bar in first_edition["regional.json"]] == ["Zürich", None]

    def failing_json_array(rows):
        yield "["
        raise RuntimeError("simulated stop")

    write_fact_table(spark, tmp_path, make_order_line(sales=7))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(publication, "_json_array", failing_json_array)
        publication.publish_edition(spark, str(tmp_path), str(site_dir))
    assert read_published_json(site_dir) == first_edition

    publication.publish_edition(spark, str(tmp_path), str(site_dir))
    expected_names = {
        f"{name}.json" for name in (publication.REPORT, *dashboard.PLOTTED_FIELDS)
    }
    assert {path.name for path in site_dir.iterdir()} == expected_names
    assert (
        read_published_json(site_dir)["forecast_output.json"]["kpis"]["total_revenue"]
        == 7
    )
    assert "Zürich" not in str(read_published_json(site_dir))


def test_publish_overwrites_when_filesystem_rename_cannot_replace(
    spark, tmp_path, monkeypatch
):
    original_hadoop_path = files.hadoop_path

    def fake_hdfs_path(session, path):
        fs, location = original_hadoop_path(session, path)
        raw_fs = fs.getRawFileSystem()
        stub_fs = SimpleNamespace(
            create=raw_fs.create, getUri=raw_fs.getUri, getConf=raw_fs.getConf
        )
        stub_fs.rename, stub_fs.getRawFileSystem = lambda *_: False, lambda: stub_fs
        return stub_fs, location

    monkeypatch.setattr(files, "hadoop_path", fake_hdfs_path)
    for text in ("1", "2"):
        files.publish_texts(spark, str(tmp_path), {"edition.json": [text]})
    assert [path.read_text() for path in tmp_path.iterdir()] == ["2"]


def test_published_panels_match_reference_sql(spark, awkward_dir):
    metrics_df = reporting.report_publish_job(spark, awkward_dir)
    metrics_df = metrics_df.filter("file_name = section || '.json'")
    dashboard_sql = load_statement("dashboard_refresh_job")
    merged_dashboard_sql = dashboard_sql.replace("order_history", "merged")
    post_merge_sql = f"WITH merged AS ({load_statement('merged_lines')}) FROM ({merged_dashboard_sql})"
    for edition, expected_sql in enumerate([dashboard_sql, post_merge_sql], 1):
        panels_df = metrics_df.filter(f"edition = {edition}").withColumnRenamed(
            "section", "panel"
        )
        assert_matches_sql(
            panels_df["panel", "item", "metric", "value"], expected_sql, awkward_dir
        )


def test_cleanup_leaves_one_plain_parquet_copy_that_supports_upserts(
    spark, tmp_path, stop_at
):
    table_dir = tmp_path / warehouse.FACT
    changes = [update(1, 0, "2024-01-01", cancels=True), update(2, 9, "2024-01-01")]
    feed = write_file(tmp_path / "feed.parquet", "order_updates", changes)
    write_fact_table(spark, tmp_path, make_order_line(), make_order_line(None))
    maintenance.upsert_fact(spark, feed, str(tmp_path))
    stop_at(warehouse.FACT)
    with pytest.raises(RuntimeError, match="simulated stop"):
        maintenance.upsert_fact(spark, feed, str(tmp_path))

    report = maintenance.clean_up_table(spark, str(table_dir)).collect()
    assert [Path(row.folder).name for row in report] == ["v000001", "v000003"]
    assert all(row.is_freed and row.byte_count > row.file_count > 0 for row in report)
    assert sorted(
        collect_rows(spark.read.parquet(str(table_dir)).select("line_id"))
    ) == [(1,), (9,)]
    arrow_table = ds.dataset(table_dir, partitioning="hive").to_table()
    assert sorted(arrow_table["line_id"].to_pylist()) == [1, 9]
    assert maintenance.clean_up_table(spark, str(table_dir)).isEmpty()
    assert maintenance.upsert_fact(spark, feed, str(tmp_path)).count() == 2


def test_cleanup_keeps_versions_not_written_by_this_process(spark, tmp_path):
    table_dir = tmp_path / warehouse.FACT
    write_fact_table(spark, tmp_path, make_order_line())
    shutil.copytree(table_dir / "v000001", table_dir / "v000000")
    (report,) = maintenance.clean_up_table(spark, str(table_dir)).collect()
    assert not report.is_freed and (table_dir / "v000000").exists()
    with pytest.raises(MissingInputError):
        maintenance.clean_up_table(spark, str(tmp_path))
