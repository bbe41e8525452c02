"""Test partner upload ingestion with synthetic files, including malformed records."""

import json

import pytest

from ordertide.jobs import partners
from ordertide.jobs.warehouse import read_fact, read_star_schema
from ordertide.operators import layouts
from ordertide.plans.statements import load_statement
from ordertide.sources.feeds import feed_path
from ordertide.sources.store import Table
from tests.compare import collect_rows, run_sql
from tests.made_up import make_upload, write_file

FULL_HEADER = "Ship Mode,Order Date,Ship Date,Category,Region,Revenue,Qty,#,Weight\n"
DUPLICATE_LINE = "Air,1/1/2021,1/9/2021,Toys,East,10,1,a,2\n"
UPLOADS = [
    make_upload(1, f"{FULL_HEADER}{DUPLICATE_LINE}Air,1/2/2021,,Toys, West ,NA,2,b,\n"),
    make_upload(
        2, f"{FULL_HEADER}{DUPLICATE_LINE}Sea,1/3/2021,1/4/2021,,East,15,6,c,5"
    ),
    make_upload(3, 'Amount,Article\r\n1000,Saw\r\n,Saw\r\n3,"Saw\r\n4,Saw,x\r\n'),
    make_upload(4, ""),
    make_upload(5, '"Amount\n1\n'),
]


def test_file_load_is_idempotent_after_interruption(spark, tmp_path, stop_at):
    source = tmp_path / "uploads"
    output = str(tmp_path / "out")
    write_file(source / "first.parquet", "partner_files", UPLOADS[:1])
    partners.load_partner_files(spark, str(source), output)
    write_file(source / "second.parquet", "partner_files", UPLOADS[1:])
    stop_at(partners.RECEIVED_FILES)
    with pytest.raises(RuntimeError, match="simulated stop"):
        partners.load_partner_files(spark, str(source), output)

    for _ in range(2):
        loaded_df = partners.load_partner_files(spark, str(source), output)
        keys = sorted(collect_rows(loaded_df.select("file_id", "record_no")))
        assert keys == [
            (file_id, record_no) for file_id in (1, 2, 3) for record_no in (1, 2)
        ]
    rejects_df = (
        Table(spark, output, partners.REJECTED_RECORDS).read().drop("line_text")
    )
    assert sorted(collect_rows(rejects_df)) == [
        (3, 3, "bad_quoting"),
        (3, 4, "too_many_fields"),
    ]
    received_files_df = (
        Table(spark, output, partners.RECEIVED_FILES).read().orderBy("file_id")
    )
    assert [row.status for row in received_files_df.collect()] == ["loaded"] * 3 + [
        "no_header",
        "bad_header",
    ]


@pytest.mark.parametrize(
    "plan_bytes", [layouts.MAX_PLAN_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_each_layout_is_cleaned_independently(spark, tmp_path, monkeypatch, plan_bytes):
    monkeypatch.setattr(layouts, "MAX_PLAN_BYTES", plan_bytes)
    source = write_file(tmp_path / "uploads.parquet", "partner_files", UPLOADS)
    catalogue = partners.run_any_layout_etl(spark, source, str(tmp_path))

    star_schema = read_star_schema(spark, str(tmp_path))
    fact_df = star_schema["fact_orders"].orderBy("file_id", "record_no")
    actual_df = fact_df.select(
        "file_id", "product_type", "market", "sales", "is_late_delivery"
    )
    assert collect_rows(actual_df) == [
        (1, "Toys", "East", 10, 1),
        (1, "Toys", "West", 12.5, 0),
        (2, "Unknown", "East", 15, 0),
        (3, None, None, 1000, None),
        (3, None, None, 1000, None),
    ]
    assert json.loads(fact_df.collect()[1].extras) == {"#7": "b", "weight": "3.5"}
    assert sorted(collect_rows(star_schema["dim_product"])) == [
        (0, "Toys"),
        (1, "Unknown"),
        (2, None),
    ]
    assert catalogue.filter("roles = 'ship_date'").first().name == "ship_date"


def test_columns_and_dimensions_missing_from_all_layouts_are_omitted(spark, tmp_path):
    source = write_file(tmp_path / "uploads.parquet", "partner_files", UPLOADS[2:])
    partners.run_any_layout_etl(spark, source, str(tmp_path))
    star_schema = read_star_schema(spark, str(tmp_path))
    assert list(star_schema) == ["fact_orders"]
    assert star_schema["fact_orders"].columns == [
        "sales",
        "file_id",
        "record_no",
        "layout_id",
        "extras",
    ]


def test_non_numeric_amount_is_quarantined_not_imputed(spark, tmp_path):
    invalid_lines = ['Saw,"9999,50",1', "Saw,5,70 pcs", '"Saw",x,NA']
    text = "\n".join(
        [
            "Product,Revenue,Qty",
            *[f"Saw,{n}0,{n}" for n in (1, 2, 3)],
            "Axe,,",
            *invalid_lines,
        ]
    )
    source = write_file(
        tmp_path / "uploads.parquet", "partner_files", [make_upload(1, text)]
    )
    partners.run_any_layout_etl(spark, source, str(tmp_path))
    rejects_df = Table(spark, tmp_path, partners.LAYOUT_REJECTS).read()
    assert sorted(collect_rows(rejects_df)) == [
        (1, n, "bad_number", line) for n, line in enumerate(invalid_lines, 5)
    ]
    fact_rows = read_fact(spark, str(tmp_path)).collect()
    assert sorted(row.sales for row in fact_rows) == [10, 15, 20, 30]


def test_fact_duplicate_and_reject_counts_reconcile_with_input(
    spark, data_dir, tmp_path
):
    source = feed_path(data_dir, "partner_files")
    catalogue = partners.run_any_layout_etl(spark, source, str(tmp_path))
    duplicate_count = sum(
        row.duplicates_removed for row in catalogue.filter("position = 0").collect()
    )
    rejects_df = (
        Table(spark, tmp_path, partners.LAYOUT_REJECTS)
        .read()
        .filter("reason = 'bad_number'")
    )
    well_formed_count = run_sql(
        load_statement("partner_files_load_job"), data_dir
    ).num_rows
    assert (
        read_fact(spark, str(tmp_path)).count() + duplicate_count + rejects_df.count()
        == well_formed_count
    )
