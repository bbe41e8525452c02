"""Tests for loading lenient date and number formats, using synthetic valid and malformed CSV lines."""

import pytest

from ordertide.functions.notations import LENIENT_FORMATS, STRICT_FORMATS
from ordertide.jobs import typed_load
from ordertide.jobs.etl import REJECTED_LINES
from ordertide.plans import ingest
from ordertide.sources.store import Table
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import HEADER, at, make_landing_records, write_file

LINES = [
    HEADER,
    "1,1,3/7/2022 9:05:30.25,2022-03-08T9:05,,,,,,+2,1,1e-3,.5,1,",
    "2,2, 2022-03-07 09:05:00.000001 ,3/7/2022 9:05:30.1234567,,,,,,5.,1,-1.5E+2,NA,1,",
    '3,3,2/30/2022,,,,"Zürich ""Nord""",,,1,1,1,1,1,',
    "4,4,3/7/2022,,,,,,,1e999,1,1,1,1,",
    "5,5,3/7/2022,,,,,,,1,+1,1,1,1,",
    "6,6,3/7/2022,,,,,,,.,1,1,1,1,",
]


def load(spark, output_dir, formats):
    source_path = write_file(
        output_dir / "lines.parquet", "order_csv", make_landing_records(LINES)
    )
    stats_df = typed_load.load_typed_orders(
        spark, source_path, str(output_dir), formats
    )
    return {row[:2]: row[2:] for row in collect_rows(stats_df)}


def test_lenient_load_parses_extra_formats_and_records_failures(spark, tmp_path):
    stats = load(spark, tmp_path, LENIENT_FORMATS)
    date_range = (at("2022-03-07 09:05:00.000001"), at("2022-03-07 09:05:30.250"))
    assert stats["source", "order_date"] == (2, 0, 1, *date_range, None, 3)
    assert stats["export", "order_date"] == (2, 1, 0, *date_range, None, 0)
    assert stats["source", "discount_rate"] == (2, 1, 0, None, None, 1.5, 3)
    assert stats["export", "profit"] == (
        3,
        0,
        0,
        None,
        None,
        pytest.approx(-148.999),
        0,
    )
    unparsed_df = Table(spark, tmp_path, typed_load.UNPARSED_DATES).read()
    assert sorted(
        collect_rows(unparsed_df.select("record_no", "column_name", "text"))
    ) == [
        (2, "ship_date", "3/7/2022 9:05:30.1234567"),
        (3, "order_date", "2/30/2022"),
    ]
    rejected_df = Table(spark, tmp_path, REJECTED_LINES).read()
    assert sorted(row.line_text for row in rejected_df.collect()) == LINES[4:]


def test_strict_load_rejects_extra_formats(spark, tmp_path):
    assert load(spark, tmp_path, STRICT_FORMATS)["source", "sales"] == (
        1,
        0,
        0,
        None,
        None,
        1,
        5,
    )


def test_export_preserves_all_parsed_values(spark, data_dir):
    stats = ingest.notation_load_job(spark, data_dir).collect()
    source_stats, export_stats = (
        [row for row in stats if row.load_name == load_name]
        for load_name in ("source", "export")
    )
    assert len(source_stats) == 5
    assert_same_rows(
        [tuple(row[1:]) for row in export_stats],
        [
            (column, parsed, missing + unparsed, 0, *rest, 0)
            for _, column, parsed, missing, unparsed, *rest, _ in source_stats
        ],
    )
