"""Select a canonical name and category per SKU, and find the lines that do not match.

Lines are first counted per variant, and every later step is an aggregation or a salted join, so
high-volume SKUs do not cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import as_double, exact_sum, zero_if_null
from ordertide.operators.skew import HotKeys

# Maps each attribute to canonicalise to the prefix used in derived column names.
ATTRIBUTES = {"product_name": "name", "product_type": "category"}


def spellings(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines``, ``sales`` and ``first_line`` per SKU, name and category."""
    return (
        lines.filter("sku_id IS NOT NULL")
        .groupBy("sku_id", *ATTRIBUTES)
        .agg(
            F.count("*").alias("lines"),
            exact_sum(lines, "sales").alias("sales"),
            F.min("line_id").alias("first_line"),
        )
    )


def choices(variants_df: DataFrame) -> DataFrame:
    """Return each SKU's most frequent name and category, and its totals, from ``spellings``.

    Nulls are never selected, and ties are broken by the smallest line id.
    """
    value_counts = (
        variants_df.unpivot(
            ["sku_id", "lines", "sales", "first_line"], None, "attribute", "value"
        )
        .groupBy("sku_id", "attribute", "value")
        .agg(
            *map(
                F.expr,
                ["sum(lines) lines", "sum(sales) sales", "min(first_line) first_line"],
            )
        )
    )

    def build_candidate(attribute: str) -> Column:
        is_candidate = (F.col("attribute") == attribute) & F.col("value").isNotNull()
        return F.when(is_candidate, F.struct(-F.col("lines"), "first_line", "value"))

    def sum_measure(name: str) -> Column:
        return F.sum(F.when(F.col("attribute") == "product_name", F.col(name)))

    return value_counts.groupBy("sku_id").agg(
        *[F.min(build_candidate(name))["value"].alias(name) for name in ATTRIBUTES],
        *[
            F.count(build_candidate(name)).alias(f"{prefix}_count")
            for name, prefix in ATTRIBUTES.items()
        ],
        sum_measure("lines").alias("line_count"),
        as_double(zero_if_null(sum_measure("sales"))).alias("total_revenue"),
    )


def find_mismatched_lines(lines: DataFrame, canonical_df: DataFrame) -> DataFrame:
    """Return lines with a non-null name or category that differs from their SKU's ``choices``."""
    conflicts_df = canonical_df.filter("name_count > 1 OR category_count > 1")
    expected_df = conflicts_df.select(
        "sku_id", *[F.col(name).alias(f"chosen_{name}") for name in ATTRIBUTES]
    )
    actual_df = lines.filter("sku_id IS NOT NULL").select(
        "line_id", "sku_id", *ATTRIBUTES, "sales"
    )
    hot_keys = HotKeys.among(
        conflicts_df.selectExpr("sku_id", "line_count AS count"), ["sku_id"]
    )
    is_mismatch = " OR ".join(f"{name} != chosen_{name}" for name in ATTRIBUTES)
    return hot_keys.join(actual_df, expected_df, spread_by=["line_id"]).filter(
        is_mismatch
    )


def with_mismatch_totals(
    canonical_df: DataFrame, mismatched_df: DataFrame
) -> DataFrame:
    """Add each SKU's line count and revenue from ``find_mismatched_lines`` to ``choices``."""
    totals = mismatched_df.groupBy("sku_id").agg(
        F.count("*").alias("misfiled_lines"),
        as_double(exact_sum(mismatched_df, "sales")).alias("misfiled_revenue"),
    )
    return canonical_df.join(totals, "sku_id", "left").fillna(
        0, ["misfiled_lines", "misfiled_revenue"]
    )
