"""Test column expressions on synthetic edge cases and malformed values."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertide.errors import SchemaError
from ordertide.functions.csv_fields import split_fields
from ordertide.functions.dates import elapsed_days, parse_timestamp
from ordertide.functions.numbers import exact_sum
from ordertide.functions.text import (
    WHITE_SPACE,
    normalize_names,
    normalized_name,
    strip_whitespace,
    tidied,
)
from ordertide.operators.features import risk_tier
from tests.compare import collect_rows
from tests.made_up import at


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_rows(df.select(function(F.col("value"))))]


def test_split_fields_enforces_strict_quoting(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"""",\\': ['"', "\\"],
        'a"b': None,
        '"a" ,b': None,
        '"a,b': None,
    }
    assert apply_column_function(spark, split_fields, cases) == list(cases.values())


def test_split_fields_preserves_very_long_quoted_field(spark):
    text = 'x", ' * 200_000
    quoted = '"' + text.replace('"', '""') + '"'
    assert apply_column_function(spark, split_fields, [f"1,{quoted}"]) == [["1", text]]


def test_parse_timestamp_handles_mixed_formats_and_invalid_values(spark):
    valid_cases = {
        "3/7/2022 9:05": at("2022-03-07 09:05"),
        "\t12/31/2261\xa0": at("2261-12-31"),
        "2022-09-11T00:30:00": at("2022-09-11 00:30"),
        "1678-01-01": at("1678-01-01"),
    }
    out_of_range = ["2/30/2022", "31/12/2023", "1/1/2022 25:10", "1677-12-31"]
    invalid_values = [*out_of_range, "2022-3-7", "٣/7/2022", "", None]
    actual = apply_column_function(
        spark,
        lambda text: parse_timestamp(strip_whitespace(text)),
        [*valid_cases, *invalid_values],
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_values)]


def test_elapsed_days_floors_with_microsecond_precision(spark):
    micros = (-1_000_001, -999_999, -1, 0, 1, 999_999)
    offsets = [timedelta(microseconds=count) for count in micros]
    pairs = [
        (at(day) + start_offset, at(day) + timedelta(hours=hours) + end_offset)
        for day in ("1969-12-30", "1970-01-01", "2022-09-10")
        for hours in (-48, -1, 0, 74, 96)
        for start_offset in offsets
        for end_offset in offsets
    ]
    df = spark.createDataFrame(pairs, "start timestamp_ntz, end timestamp_ntz")
    actual = collect_rows(df.select(elapsed_days("start", "end")))
    assert actual == [((end - start).days,) for start, end in pairs]


def test_text_cleaning_strips_only_leading_and_trailing_whitespace(spark):
    cases = {
        f"{WHITE_SPACE}a  b{WHITE_SPACE}": "a  b",
        "à\x85": "à",
        "\x1f\u200b": "\x1f\u200b",
    }
    assert apply_column_function(spark, tidied, [*cases, " ", None]) == [
        *cases.values(),
        "",
        "Unknown",
    ]


def test_name_normalization_is_consistent_for_schemas_and_rows(spark):
    cases = {
        " Unit-Price (USD) ": "unitprice_usd",
        "Net  Amount": "net__amount",
        "\tÉté\xa0": "t",
    }
    assert normalize_names(list(cases)) == list(cases.values())
    assert apply_column_function(spark, normalized_name, cases) == list(cases.values())


@pytest.mark.parametrize("headers", [["#", "a"], ["Sales $", "Sales %"]])
def test_empty_or_duplicate_normalized_names_are_rejected(headers):
    with pytest.raises(SchemaError):
        normalize_names(headers)


def test_boundary_score_maps_to_lower_risk_tier(spark):
    tiers = apply_column_function(
        spark, lambda _: risk_tier("value"), [-0.5, -0.499, 0.5, 0.501, None], "double"
    )
    assert tiers == ["Low", "Medium", "Medium", "High", None]


@pytest.mark.parametrize(
    ("kind", "decimals", "digits"),
    [("decimal(12,2)", 2, 12), ("decimal(30,4)", 4, 25), ("double", 3, 9)],
)
def test_sums_are_exact_under_any_partitioning(spark, kind, decimals, digits):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randrange(10**digits)).scaleb(-decimals) for _ in range(2000)
    ]
    strings_df = spark.createDataFrame(
        [(str(amount),) for amount in amounts], "amount string"
    )
    df = strings_df.select(F.col("amount").cast(kind))
    for partitions in (1, 7):
        total = df.repartition(partitions).select(exact_sum(df, "amount")).first()[0]
        assert int(f"{total:.{decimals}f}".replace(".", "")) == sum(
            int(amount.scaleb(decimals)) for amount in amounts
        )


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("kind", ["decimal(12,2)", "double"])
def test_sum_is_exact_beyond_double_precision(spark, partitions, kind):
    amounts = spark.range(200_000, numPartitions=partitions).selectExpr(
        f"CAST(9999999999.75 - id * 0.25 AS {kind}) AS sales"
    )
    expected_quarter_units = sum(39_999_999_999 - step for step in range(200_000))
    assert (
        amounts.agg(exact_sum(amounts, "sales")).first()[0] * 4
        == expected_quarter_units
    )
