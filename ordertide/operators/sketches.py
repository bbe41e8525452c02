"""Approximate aggregations with known error bounds, using fixed-size mergeable sketches.

Each sketch is small, but a large scan can produce a million of them, too many to merge in one task
per group. They are merged in two stages instead, starting with adjacent scan partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number_of, period_label
from ordertide.functions.numbers import finite, zero_if_null
from ordertide.operators.cleaning import ImputationStats, measure_columns
from ordertide.operators.totals import filter_dated
from ordertide.session import unless_configured
from ordertide.sources.scratch import checkpoint_frame

TASKS_PER_MERGE = 256
COUNTERS_PER_ITEM = 50

# By default, a task with over 128 sketches falls back to sort-based aggregation. At this higher
# threshold, the quantile sketches still use less than 100 MB.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def approximate_medians(df: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Compute exact value and missing counts and a median ``fill_value`` per measure in one pass.

    The median comes from a KLL sketch. Its normalised rank error is below ``3 / sketch_size`` with
    99% confidence, and it is exact for up to ``sketch_size`` values.
    """
    partial_aggs, column_stats = [], []
    for i, name in enumerate(measure_columns(df)):
        count_col = f"values_{i}"
        sketch_col = f"sketch_{i}"
        partial_aggs += [
            F.count(finite(name)).alias(count_col),
            F.kll_sketch_agg_double(finite(name), sketch_size).alias(sketch_col),
        ]
        median = F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double(sketch_col), F.lit(0.5)
        )
        stats = F.struct(
            F.lit(name).alias("column_name"),
            zero_if_null(F.sum(count_col)).alias("value_count"),
            zero_if_null(F.sum("rows") - F.sum(count_col)).alias("missing_count"),
            F.when(F.sum(count_col) > 0, median).alias("fill_value"),
        )
        column_stats.append(stats)
    sketches = _group_by_adjacent_partitions(df).agg(
        F.count("*").alias("rows"), *partial_aggs
    )
    return sketches.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def to_imputation_stats(medians: DataFrame) -> dict[str, ImputationStats]:
    """Collect ``approximate_medians`` output (one row per column) for ``fill_missing_values``."""
    return {
        row.column_name: ImputationStats(row.missing_count, row.fill_value)
        for row in medians.collect()
    }


def margin_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (10, 50, 90), sketch_size: int = 800
) -> DataFrame:
    """Estimate margin quantiles per category and month. See ``approximate_medians`` for accuracy."""
    valid_df = filter_dated(lines).filter("profit IS NOT NULL AND sales != 0")
    sketches = _group_by_adjacent_partitions(
        valid_df, _order_month(), F.col("product_type")
    ).agg(
        F.count("*").alias("line_count"),
        F.kll_sketch_agg_double("profit_margin_pct", sketch_size).alias("sketch"),
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), probabilities
    )
    quantiles_df = sketches.groupBy("month", "product_type").agg(
        F.sum("line_count").alias("line_count"), quantiles.alias("quantiles")
    )
    with unless_configured(lines.sparkSession, _HASH_AGGREGATE_CONF):
        quantiles_df = checkpoint_frame(quantiles_df)
    return quantiles_df.select(
        F.col("product_type").alias("category"),
        period_label(F.col("month")).alias("period"),
        "line_count",
        *[
            F.col("quantiles")[i].alias(f"p{p}_margin_pct")
            for i, p in enumerate(percentiles)
        ],
    )


def distinct_counts(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct orders, customers and SKUs per month, per year and overall.

    HyperLogLog sketches are built per month and unioned for the longer periods.
    The standard error is about ``2 ** (-precision_bits / 2)``: 0.8% by default.
    """
    id_cols = {
        "order_count": "order_id",
        "customer_count": "customer_id",
        "sku_count": "sku_id",
    }
    monthly_sketches = _group_by_adjacent_partitions(
        filter_dated(lines), _order_month()
    ).agg(
        F.count("*").alias("line_count"),
        *[
            F.hll_sketch_agg(key, precision_bits).alias(name)
            for name, key in id_cols.items()
        ],
    )
    year = F.format_string("%04d", F.floor(F.col("month") / 12))
    periods = F.explode(F.array(period_label(F.col("month")), year, F.lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ],
        )
    )


def frequent_late_skus(lines: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find SKUs with at least ``1 / inverse_support`` of late lines, without counting every SKU.

    A frequent-items sketch keeps a fixed number of counters, so shuffle size does not grow
    with the catalogue. It never undercounts, and overcounts by less than a tenth of the threshold.
    """
    num_counters = COUNTERS_PER_ITEM * inverse_support
    late_df = lines.filter("sku_id IS NOT NULL AND is_late_delivery = 1")
    sketches = _group_by_adjacent_partitions(late_df, F.col("is_late_delivery")).agg(
        F.expr(f"approx_top_k_accumulate(sku_id, {num_counters}) AS sketch"),
        F.count("*").alias("lines"),
    )
    # Combining zero sketches raises an error, so group by the constant flag to handle empty input.
    merged_df = sketches.groupBy("is_late_delivery").agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("lines").alias("total_late_lines"),
    )
    top_skus = F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})"))
    counts = merged_df.select(
        top_skus.alias("sku_id", "late_lines"), "total_late_lines"
    )
    return counts.filter(f"late_lines * {inverse_support} >= total_late_lines")


def _group_by_adjacent_partitions(df: DataFrame, *keys: Column) -> GroupedData:
    """Group ``df`` by ``keys`` within each block of ``TASKS_PER_MERGE`` adjacent partitions."""
    return df.groupBy(*keys, F.expr(f"spark_partition_id() div {TASKS_PER_MERGE}"))


def _order_month() -> Column:
    return month_number_of("order_date").alias("month")
