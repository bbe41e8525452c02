"""Daily sales trends that are robust to outliers such as campaign days and bulk orders."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import from_cents, sum_cents

GROUP_KEYS = ["category", "region"]
FIT_COLUMNS = ["intercept", "slope", "mae"]
RELATIVE_TOLERANCE = 1e-9
MAX_STEPS = 200

# Pickle this module by value so executors can run the solver without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def robust_daily_trend(lines_df: DataFrame) -> DataFrame:
    """Fit a least absolute deviations (LAD) trend to daily sales per category and market.

    Sales are pre-aggregated by day in Spark, so each fit gets one point per calendar day regardless
    of the number of order lines. Days are counted from the group's first day.
    """
    daily_df = (
        lines_df.filter("order_date IS NOT NULL AND sales IS NOT NULL")
        .groupBy(
            F.col("product_type").alias("category"),
            F.col("market").alias("region"),
            F.unix_date(F.to_date("order_date")).alias("day"),
        )
        .agg(from_cents(sum_cents(lines_df, "sales")).alias("sales"))
    )
    points = F.sort_array(F.collect_list(F.struct("day", "sales"))).alias("points")
    series_df = daily_df.groupBy(GROUP_KEYS).agg(
        F.count("*").alias("day_count"), points
    )
    schema = [
        series_df.drop("points").schema.toDDL(),
        *[f"{name} double" for name in FIT_COLUMNS],
    ]
    return series_df.mapInArrow(_fit_groups, ", ".join(schema))


def fit_lad_regression(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return the intercept and slope that minimize absolute error, for distinct integers ``x``.

    Given the optimal intercept for each slope, the loss is convex and piecewise linear in the
    slope. Kelley's cutting-plane method intersects a falling and a rising tangent to get a lower
    bound, then replaces one of them with the tangent at that slope until the gap closes.
    """
    half = len(x) // 2
    if not half:
        return float(y[0]), 0.0

    def compute_tangent(slope: float) -> tuple[float, float]:
        order = np.argsort(y - slope * x)
        below = order[:half]
        above = order[len(x) - half :]
        return y[above].sum() - y[below].sum(), x[below].sum() - x[above].sum()

    max_slope = float(np.ptp(y)) + 1
    left_tangent = compute_tangent(-max_slope)
    right_tangent = compute_tangent(max_slope)
    for _ in range(MAX_STEPS):
        slope = (left_tangent[0] - right_tangent[0]) / (
            right_tangent[1] - left_tangent[1]
        )
        offset, gradient = tangent = compute_tangent(slope)
        loss = offset + gradient * slope
        lower_bound = left_tangent[0] + left_tangent[1] * slope
        if loss - lower_bound <= RELATIVE_TOLERANCE * loss or gradient in (
            0,
            left_tangent[1],
            right_tangent[1],
        ):
            return float(np.median(y - slope * x)), float(slope)
        left_tangent, right_tangent = (
            (tangent, right_tangent) if gradient < 0 else (left_tangent, tangent)
        )
    raise RuntimeError(f"the robust trend did not settle in {MAX_STEPS} steps")


def _fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each group's ``points`` with ``FIT_COLUMNS``. Small groups share a batch."""
    for batch in batches:
        days, sales = (
            values.to_numpy() for values in batch["points"].flatten().flatten()
        )
        sizes = batch["day_count"].to_numpy()
        group_slices = map(slice, sizes.cumsum() - sizes, sizes.cumsum())
        fits = np.reshape(
            [_fit_group(days[group], sales[group]) for group in group_slices],
            (-1, len(FIT_COLUMNS)),
        )
        passthrough = batch.drop_columns("points")
        yield pa.record_batch(
            [*passthrough.columns, *fits.T], [*passthrough.column_names, *FIT_COLUMNS]
        )


def _fit_group(days: np.ndarray, sales: np.ndarray) -> tuple[float, float, float]:
    x = (days - days[0]).astype(float)
    intercept, slope = fit_lad_regression(x, sales)
    return (
        intercept,
        slope,
        np.abs(sales - intercept - slope * x).mean() if len(x) > 2 else 0.0,
    )
