"""Tests for the ETL job and CSV-to-report pipeline, using synthetic valid and malformed CSV lines."""

import csv
from pathlib import Path

import pytest

from ordertide.errors import CorruptInputError, SchemaError, MissingInputError
from ordertide.functions.notations import LENIENT_FORMATS
from ordertide.jobs import etl, forecasting
from ordertide.jobs.reporting import run_reports
from ordertide.jobs.warehouse import read_fact, read_star_schema, store_fact
from ordertide.policy import Policy
from ordertide.session import unless_configured
from ordertide.sources.store import CSV, Table
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import HEADER

KITE_CSV_LINE = '9,1,1/3/2021 10:00,1/8/2021 9:00,Air,Toys,"Kite, ""red""",Zürich,CH,100,1,20,0.1,5,'
SAW_CSV_LINE = "2,2,2021-02-01,2021-02-02,Air, Tools ,Saw,NA,CH,NULL,2,-5,0,5,né"
BALL_CSV_LINE = "3,3,pending,,Ground,Balls,Ball,Aarau,CH,301,10,30"
INVALID_CSV_LINE = "4,4,1/1/2021,,Air,Toys,Kite,Bern,CH,5,3 pcs,1,0,5,"


def write_export(export_dir, **contents):
    export_dir.mkdir(exist_ok=True)
    for name, lines in contents.items():
        (export_dir / f"{name}.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    return str(export_dir)


@pytest.fixture
def source(tmp_path):
    contents = {
        "a": [HEADER, KITE_CSV_LINE, "", SAW_CSV_LINE],
        "b": [
            "",
            HEADER,
            BALL_CSV_LINE,
            KITE_CSV_LINE,
            INVALID_CSV_LINE,
            INVALID_CSV_LINE,
        ],
        "c": [],
    }
    return write_export(tmp_path / "export", **contents)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


def test_etl_writes_star_schema_clean_csv_quarantine_and_audit(
    spark, source, warehouse
):
    with unless_configured(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        audit = {
            row[:2]: row.value
            for row in etl.run_etl(spark, source, warehouse).collect()
        }

    star_schema = read_star_schema(spark, warehouse)
    fact_df = star_schema["fact_orders"].select(
        "product_name", "sales", "delivery_delay_days", "order_week"
    )
    assert_same_rows(
        collect_rows(fact_df),
        [
            ('Kite, "red"', 100.0, 4, 53),
            ("Saw", 200.5, 1, 5),
            ("Ball", 301.0, None, None),
        ],
    )
    assert sorted(collect_rows(star_schema["dim_product"])) == [
        (0, "Toys"),
        (1, "Tools"),
        (2, "Balls"),
    ]
    assert sorted(collect_rows(star_schema["dim_region"])) == [
        (0, "Zürich"),
        (1, "Unknown"),
        (2, "Aarau"),
    ]
    assert sorted(collect_rows(star_schema["dim_date"].select("day_of_week"))) == [
        ("Monday",),
        ("Sunday",),
    ]

    rejected_df = Table(spark, warehouse, etl.REJECTED_LINES).read()
    assert (
        collect_rows(rejected_df.select("bad_column", "line_text"))
        == [("quantity", INVALID_CSV_LINE)] * 2
    )
    assert sorted(row.record_no for row in rejected_df.collect()) == [5, 6]
    assert (
        audit["dates_unparsed", "order_date"] == 1
        and audit["dates_unparsed", "ship_date"] == 0
    )
    assert audit["input_rows", "all"] == 4 and audit["duplicates_removed", "all"] == 1
    assert (
        audit["nulls_filled", "sales"] == 1
        and audit["lines_rejected", "bad_number"] == 2
    )

    (clean_csv_dir,) = Table(spark, warehouse, etl.CLEAN_ORDERS, CSV).folders()
    csv_texts = [
        path.read_text(encoding="utf-8") for path in Path(clean_csv_dir).glob("*.csv")
    ]
    exported_rows = [
        row for text in csv_texts for row in csv.DictReader(text.splitlines())
    ]
    notes = sorted((row["note"], row["order_dayofweek"]) for row in exported_rows)
    assert notes == [("Unknown", ""), ("Unknown", "6"), ("né", "0")]


def test_missing_input_fails_before_any_write(spark, tmp_path, warehouse):
    with pytest.raises(MissingInputError, match="nowhere"):
        etl.run_etl(spark, str(tmp_path / "nowhere"), warehouse)
    assert not Path(warehouse).exists()


@pytest.mark.parametrize(
    "contents",
    [
        {"a": [HEADER, KITE_CSV_LINE], "b": ["Sales,Market", "1,Bern"]},
        {"a": ["Sales $,Sales %", "1,2"]},
        {"a": ['"Sales', "1"]},
        {"a": ["Booked,Total", "1/1/2021,5"]},
    ],
    ids=["mixed headers", "colliding names", "stray quote", "no business column"],
)
def test_invalid_headers_fail_before_any_write(spark, tmp_path, warehouse, contents):
    with pytest.raises(SchemaError):
        etl.run_etl(spark, write_export(tmp_path / "export", **contents), warehouse)
    assert not Path(warehouse).exists()


def test_exceeding_reject_threshold_fails_before_any_write(spark, source, warehouse):
    with pytest.raises(CorruptInputError, match="2 of 6 lines .*bad_number"):
        etl.run_etl(spark, source, warehouse, policy=Policy(max_rejected_pct=33))
    assert not Path(warehouse).exists()
    etl.run_etl(spark, source, warehouse, policy=Policy(max_rejected_pct=34))
    assert etl.is_loaded(spark, source, warehouse)
    assert not etl.is_loaded(spark, source, warehouse, policy=Policy(late_after_days=4))


def test_load_with_different_schema_overwrites_previous_load(
    spark, tmp_path, source, warehouse
):
    lines = [
        "Shipping Mode,Date of Order,Delivery Date,Depot Capacity,City,Revenue,Weight",
        "Air,1/1/2021,1/6/2021,900,Bern,10.5,1",
        "Air,2/1/2021,2/2/2021,900,Chur,20,",
        "Air,2/1/2021,2/2/2021,900,Chur,twenty,2",
    ]
    etl.run_etl(spark, source, warehouse)
    etl.run_etl(spark, write_export(tmp_path / "other", a=lines), warehouse)
    star_schema = read_star_schema(spark, warehouse)
    assert (
        "dim_product" not in star_schema
        and "profit_margin_pct" not in star_schema["fact_orders"].columns
    )
    fact_df = star_schema["fact_orders"].select(
        "market", "sales", "delivery_delay_days"
    )
    assert sorted(collect_rows(fact_df)) == [("Bern", 10.5, 5), ("Chur", 20, 1)]


def test_all_reports_run_on_wide_export_with_nonstandard_column_names(
    spark, tmp_path, warehouse
):
    business_columns = "Type,Days for shipping,2024 Sales,Qty,Profit,City,order date (UTC),shipping date"
    header_parts = [
        business_columns,
        "Shipping Mode,Product Name,Reason,Fields,Value,File Name,Select,1d",
    ]
    header = ",".join(header_parts + [f"Extra {i}" for i in range(40)])
    filler_values = ",".join(["x", "1"] * 23)
    records = [
        f"Cash,4,10.5,1,2,Bern,1/1/2021,1/5/2021,Air,Kite,{filler_values}",
        f"Card,1,20,3,-1,Chur,2/1/2021,2/2/2021,Sea,Saw,{filler_values}",
    ]
    etl.run_etl(
        spark, write_export(tmp_path / "export", a=[header, *records]), warehouse
    )
    control_totals_df = run_reports(spark, warehouse, warehouse)
    quarterly_totals = [(1, 30.5)]
    assert (
        sorted(collect_rows(control_totals_df.drop("report")))
        == quarterly_totals + [(2, 30.5)] * 7
    )
    shipping_modes_df = Table(spark, warehouse, "shipping_mode_performance").read()
    assert sorted(
        collect_rows(shipping_modes_df.select("shipping_mode", "late_count"))
    ) == [("Air", 1), ("Sea", 0)]


def test_parses_multiline_records_when_enabled(spark, tmp_path, warehouse):
    lines = [
        HEADER,
        KITE_CSV_LINE + '"one,\r\ntwo"',
        "",
        SAW_CSV_LINE.replace("Saw", '12" Saw'),
        INVALID_CSV_LINE,
        SAW_CSV_LINE + ",more",
    ]
    source = write_export(tmp_path / "export", a=lines, b=[HEADER, BALL_CSV_LINE])
    etl.run_etl(spark, source, warehouse, multiline=True)
    clean_df = Table(spark, warehouse, etl.CLEAN_ORDERS, CSV).read()
    notes = {row.product_name: row.note.split() for row in clean_df.collect()}
    assert notes == {
        'Kite, "red"': ["one,", "two"],
        '12" Saw': ["né"],
        "Ball": ["Unknown"],
    }
    reasons_df = Table(spark, warehouse, etl.REJECTED_LINES).read().select("reason")
    assert sorted(collect_rows(reasons_df)) == [("bad_number",), ("too_many_fields",)]


def test_multiline_records_with_extra_fields_are_rejected_without_truncation(
    spark, tmp_path, warehouse
):
    extra_field_records = ["3,4,,lost", '5,6,a,"b\nb",c', "7,8,"]
    lines = ["Sales,Profit", "1,2", "9", *extra_field_records, '"1,5",2']
    etl.run_etl(
        spark, write_export(tmp_path / "export", a=lines), warehouse, multiline=True
    )
    rejected_df = (
        Table(spark, warehouse, etl.REJECTED_LINES)
        .read()
        .select("record_no", "line_text")
    )
    assert sorted(collect_rows(rejected_df)) == list(enumerate(lines, 1))[3:]
    assert sorted(row.sales for row in read_fact(spark, warehouse).collect()) == [1, 9]


def test_clean_csv_round_trip_preserves_dates(spark, tmp_path, source, warehouse):
    etl.run_etl(spark, source, warehouse)
    (clean_csv_dir,) = Table(spark, warehouse, etl.CLEAN_ORDERS).folders()
    reload_warehouse = str(tmp_path / "again")
    etl.run_etl(spark, clean_csv_dir, reload_warehouse, notations=LENIENT_FORMATS)
    original_df, reloaded_df = (
        read_fact(spark, path)["line_id", "order_date"]
        for path in (warehouse, reload_warehouse)
    )
    assert sorted(collect_rows(reloaded_df)) == sorted(collect_rows(original_df))


def test_column_roles_can_be_overridden(spark, source, warehouse):
    etl.run_etl(spark, source, warehouse, {"region": "country"})
    assert set(collect_rows(read_fact(spark, warehouse).select("market"))) == {("CH",)}
    assert etl.is_loaded(spark, source, warehouse, {"region": "country"})
    assert not etl.is_loaded(spark, source, warehouse)

    store_fact(read_fact(spark, warehouse), warehouse)
    assert not etl.is_loaded(spark, source, warehouse, {"region": "country"})


def test_pipeline_resumes_after_failure_in_either_stage(
    spark, tmp_path, source, warehouse, stop_at
):
    report_df = forecasting.run_csv_to_report(spark, source, str(tmp_path / "unbroken"))
    expected_report = report_df.first()
    summary = forecasting.summarize_report(report_df).first()
    assert (summary.total_revenue, *summary[-2:]) == (601.5, "2021-03", 301)

    for stage in ("dim_region", forecasting.FORECAST_REPORT):
        assert not etl.is_loaded(spark, source, warehouse)
        stop_at(stage)
        with pytest.raises(RuntimeError, match="simulated stop"):
            forecasting.run_csv_to_report(spark, source, warehouse)
    fact_files = read_fact(spark, warehouse).inputFiles()

    assert (
        forecasting.run_csv_to_report(spark, source, warehouse).first()
        == expected_report
    )
    assert read_fact(spark, warehouse).inputFiles() == fact_files
    write_export(Path(source), d=[HEADER, SAW_CSV_LINE])
    assert not etl.is_loaded(spark, source, warehouse)
