"""Exact medians for arbitrarily large datasets.

Spark's built-in ``median`` holds every distinct value of a group in one task's memory. This module
never collects or sorts large groups. Each pass builds a histogram using map-side aggregation, and
the next pass refines only the bucket that contains the median.
Amounts with cent precision take two passes; no input takes more than five.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ordertide.functions.numbers import finite
from ordertide.operators.skew import HotKeys

CELLS_PER_DOUBLING = 64
CELLS_PER_RANGE = 1 << 16

# Offset that keeps a base-2 logarithm positive, even for the smallest double.
_EXPONENT_BIAS = 1100


class _MedianRange(NamedTuple):
    """The range containing a slot's middle values, and their zero-based ranks within it."""

    slot: int
    low: float
    high: float
    lower_rank: int
    upper_rank: int


def column_medians(frame: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each named column's finite values, or ``None`` if it has none."""
    if not names:
        return {}
    medians = _slot_medians(_unpivot_to_slots(frame, names).dropna())
    return {name: medians.get(slot) for slot, name in enumerate(names)}


def missing_counts_and_medians(
    frame: DataFrame, names: Sequence[str]
) -> dict[str, tuple[int, float | None]]:
    """Return the missing count and median for each named column with null or non-finite values.

    The median uses finite values only. The first histogram also counts the missing values, so
    they need no extra pass.
    """
    if not names:
        return {}
    values = _unpivot_to_slots(frame, names)
    buckets = _first_pass(values)
    missing_counts = {
        bucket.slot: bucket.size for bucket in buckets if bucket.smallest is None
    }
    median_buckets = [
        bucket
        for bucket in buckets
        if bucket.slot in missing_counts and bucket.smallest is not None
    ]
    medians = _refine_medians(values, median_buckets)
    return {
        names[slot]: (missing_counts[slot], medians.get(slot))
        for slot in sorted(missing_counts)
    }


def group_medians(frame: DataFrame, value_column: str, hot_keys: HotKeys) -> DataFrame:
    """Return the key columns and ``median`` of each group with a finite ``value_column`` value.

    Hot keys use histogram refinement; the remaining groups are small enough to sort.
    """
    values = frame.select(*hot_keys.keys, finite(value_column).alias("value")).dropna()
    if hot_keys.table is None:
        return _sorted_medians(values, hot_keys.keys)
    slots = F.broadcast(hot_keys.table.drop("salts"))
    medians_by_slot = _slot_medians(
        values.join(slots, hot_keys.keys).select("slot", "value")
    )
    medians_table = pa.table(
        {"slot": list(medians_by_slot), "median": list(medians_by_slot.values())},
        pa.schema({"slot": pa.int64(), "median": pa.float64()}),
    )
    hot_medians = (
        frame.sparkSession.createDataFrame(medians_table)
        .join(slots, "slot")
        .drop("slot")
    )
    return _sorted_medians(
        values.join(slots, hot_keys.keys, "left_anti"), hot_keys.keys
    ).unionByName(hot_medians)


def _unpivot_to_slots(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    return frame.select(
        F.posexplode(F.array(*map(finite, names))).alias("slot", "value")
    )


def _sorted_medians(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy("value")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = (
        F.row_number().over(rank_window) - (F.count("*").over(group_window) + 1) / 2
    )
    middle_rows = values.withColumn("is_middle", F.abs(midpoint_offset) <= 0.5).filter(
        "is_middle"
    )
    return middle_rows.groupBy(*keys).agg(F.avg("value").alias("median"))


def _slot_medians(values: DataFrame) -> dict[int, float]:
    """Return the median ``value`` per ``slot``, for a bounded number of slots of any size."""
    return _refine_medians(values, _first_pass(values))


def _refine_medians(values: DataFrame, median_buckets: list[Row]) -> dict[int, float]:
    medians = {}
    while True:
        buckets_by_slot = {}
        for bucket in sorted(median_buckets, key=lambda bucket: bucket.smallest):
            buckets_by_slot.setdefault(bucket.slot, []).append(bucket)
        ranges = []
        for slot, buckets in buckets_by_slot.items():
            result = _median_or_range(buckets)
            if isinstance(result, _MedianRange):
                ranges.append(result)
            else:
                medians[slot] = result
        if not ranges:
            return medians
        median_buckets = _refinement_pass(values, ranges)


def _first_pass(values: DataFrame) -> list[Row]:
    """Find the median buckets using a log-scale histogram, which needs no known value range.

    Nulls go into a separate bucket, which is always returned and is excluded from ranking.
    """
    magnitude = f"floor((log2(abs(value)) + {_EXPONENT_BIAS}) * {CELLS_PER_DOUBLING})"
    histogram = _histogram(
        values, f"if(value = 0, 0, if(value > 0, 1, -1) * {magnitude})"
    )
    count = "sum(if(cell IS NULL, 0, size)) OVER (PARTITION BY slot)"
    ranks = [f"({count} - 1) div 2 AS lower_rank", f"{count} div 2 AS upper_rank"]
    return _middle_cells(histogram.selectExpr("*", *ranks))


def _refinement_pass(values: DataFrame, ranges: list[_MedianRange]) -> list[Row]:
    """Split each unresolved range into equal-width buckets, filtering out values outside it."""
    bounds = values.sparkSession.createDataFrame(
        pa.Table.from_pylist([bound._asdict() for bound in ranges])
    )
    lowest = min(bound.low for bound in ranges)
    highest = max(bound.high for bound in ranges)
    candidates = values.filter(F.col("value").between(lowest, highest))
    values_in_range = candidates.join(F.broadcast(bounds), "slot").filter(
        "value BETWEEN low AND high"
    )
    bucket_expr = f"floor((value - low) / (high - low) * {CELLS_PER_RANGE})"
    return _middle_cells(
        _histogram(values_in_range, bucket_expr, "lower_rank", "upper_rank")
    )


def _histogram(values: DataFrame, bucket_expr: str, *extra_keys: str) -> DataFrame:
    agg_exprs = ["count(*) AS size", "min(value) AS smallest", "max(value) AS largest"]
    return values.groupBy("slot", *extra_keys, F.expr(f"{bucket_expr} AS cell")).agg(
        *map(F.expr, agg_exprs)
    )


def _middle_cells(histogram: DataFrame) -> list[Row]:
    """Collect the one or two buckets per slot holding a middle rank, with bucket-relative ranks."""
    preceding_count = (
        "(sum(size) OVER (PARTITION BY slot ORDER BY cell NULLS LAST) - size)"
    )
    ranks = [
        f"{rank} - {preceding_count} AS {rank}" for rank in ("lower_rank", "upper_rank")
    ]
    ranked = histogram.selectExpr("slot", "size", "smallest", "largest", *ranks)
    return ranked.filter(
        "smallest IS NULL OR upper_rank >= 0 AND lower_rank < size"
    ).collect()


def _median_or_range(buckets: list[Row]) -> float | _MedianRange:
    first, last = buckets[0], buckets[-1]
    lower = _value_at_rank(first, first.lower_rank)
    upper = _value_at_rank(last, last.upper_rank)
    if lower is None or upper is None:
        return _MedianRange(
            first.slot,
            first.smallest,
            first.largest,
            first.lower_rank,
            first.upper_rank,
        )
    return lower if lower == upper else lower / 2 + upper / 2


def _value_at_rank(bucket: Row, rank: int) -> float | None:
    """Return the value at ``rank`` if the bucket's min and max determine it, else ``None``."""
    if rank == 0 or bucket.smallest == bucket.largest:
        return bucket.smallest
    return bucket.largest if rank == bucket.size - 1 else None
