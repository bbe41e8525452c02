"""Distributed row numbers, running totals and lead values.

A plain window would process a whole table or key in a single task. Instead, rows are
range-partitioned into ordered slices. Each slice is processed independently, using one broadcast
row of offsets or boundary values from the other slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.numbers import zero_if_null
from ordertide.sources.scratch import checkpoint_frame

SLICE = "slice_no"

# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition into roughly equal slices and add the partition id as ``SLICE``.

    Every action resamples the range boundaries, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers, ordered by ``order_by`` and beginning at ``start``."""
    indexed_df = _with_slice_offsets(
        _indexed_slices(df, order_by, name), {name: F.lit(1)}
    )
    return indexed_df.select(
        *df.columns, F.expr(f"{start} + earlier_{name} + {name} AS {name}")
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: dict[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each name in ``measures``.

    The grand total is also added as ``all_<name>``.
    """
    sliced_df = checkpoint_frame(with_range_slices(df, order_by))
    window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (zero_if_null(F.sum(measure).over(window)) + F.col(f"earlier_{name}")).alias(
            name
        )
        for name, measure in measures.items()
    ]
    grand_totals = [f"all_{name}" for name in measures]
    # Hash partitioning on the slice number would give some tasks several slices and others none.
    num_slices = max(sliced_df.rdd.getNumPartitions(), 1)
    with_offsets = _with_slice_offsets(sliced_df, measures).repartitionById(
        num_slices, SLICE
    )
    return with_offsets.select(*df.columns, *totals, *grand_totals)


def with_lead(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``next``, a struct of the ``order_by`` columns from the key's next row, if any.

    Equivalent to ``lead``, but scales to any number of rows per key. The key must not be null.
    """
    sliced_df = _indexed_slices(df, [key, *order_by], "index_in_slice")
    sort_key = F.struct(*order_by)
    # A key can span slices, so make each slice's first row available to the previous slice.
    boundary_df = sliced_df.filter("index_in_slice = 0").select(
        key,
        F.lag(SLICE).over(Window.orderBy(SLICE)).alias(SLICE),
        sort_key.alias("handed_back"),
    )
    lead_in_slice = F.lead(sort_key).over(
        Window.partitionBy(key, SLICE).orderBy(*order_by)
    )
    return (
        sliced_df.withColumn("next", lead_in_slice)
        .join(F.broadcast(boundary_df), [key, SLICE], "left")
        .select(*df.columns, F.coalesce("next", "handed_back").alias("next"))
    )


def _indexed_slices(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Return sorted, checkpointed slices with a zero-based row index within each slice."""
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    sorted_df = with_range_slices(df, order_by).sortWithinPartitions(*order_by)
    return checkpoint_frame(sorted_df.withColumn(name, index))


def _with_slice_offsets(sliced_df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Join each measure's total over preceding slices and all slices, using one row per slice."""
    per_slice = sliced_df.groupBy(SLICE).agg(
        *[
            zero_if_null(F.sum(measure)).alias(name)
            for name, measure in measures.items()
        ]
    )
    offsets = per_slice.selectExpr(
        SLICE,
        *[
            f"sum({name}) OVER (ORDER BY {SLICE}) - {name} AS earlier_{name}"
            for name in measures
        ],
        *[f"sum({name}) OVER () AS all_{name}" for name in measures],
    )
    return sliced_df.join(F.broadcast(offsets), SLICE)
