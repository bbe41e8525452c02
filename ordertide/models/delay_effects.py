"""Estimate the effects of market, shipping mode and product category on delivery delay.

The factors are confounded: a market can look slow merely because it ships mostly by freight. A
least-squares fit with one additive effect per factor level separates them. The normal equations
need only each level's total delay and the co-occurrence count of each pair of levels, so the order
lines are scanned once. The highest-cardinality ("wide") factor is eliminated by aggregation,
regardless of its size. The reduced system is solved with the conjugate gradient method, which also
handles perfectly collinear levels.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.errors import InputError
from ordertide.functions.numbers import ratio
from ordertide.operators.totals import filter_shipped, aggregate_totals
from ordertide.sources.scratch import checkpoint_frame

FACTORS = ("market", "ship_mode", "product_type")

# The reduced system is collected to the driver, so reject it if it has more non-zero terms.
MAX_REDUCED_TERMS = 10_000_000

# The fit converges when no level's mean residual exceeds this fraction of the largest mean delay.
TOLERANCE = 1e-11
MAX_STEPS = 10_000


def estimate_delay_effects(
    lines: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Return the line count, mean delay and ``adjusted_delay`` for each factor level.

    The adjusted delay is the predicted mean if every line had this level, with its other factors
    held fixed.
    """
    terms = checkpoint_frame(_build_normal_equations(lines, factors))
    levels = terms.filter("id = other_id")
    max_mean_delay = F.expr("max(abs(delay_sum / line_count))")
    factor_stats = levels.groupBy("factor").agg(
        F.count("*"), max_mean_delay
    ).collect() or [("", 0, 0)]
    _, wide_factor = max(
        (level_count, factor) for factor, level_count, _ in factor_stats
    )
    wide_terms = terms.filter(F.col("factor") == wide_factor)
    other_terms = terms.filter(
        ~F.lit(wide_factor).isin(F.col("factor"), F.col("other_factor"))
    )
    solution = _solve(
        _eliminate_wide_factor(wide_terms, other_terms),
        TOLERANCE * max(delay for *_, delay in factor_stats),
    )
    effects = lines.sparkSession.createDataFrame(solution)
    fitted = levels.join(effects.union(_wide_effects(wide_terms, effects)), "id")
    partial_residual = F.col("delay_sum") - F.col("effect") * F.col("line_count")
    other_effects = fitted.groupBy("factor").agg(
        ratio(F.sum(partial_residual), F.sum("line_count")).alias("other_effects")
    )
    return fitted.join(F.broadcast(other_effects), "factor").select(
        "factor",
        "level",
        "line_count",
        ratio("delay_sum", "line_count").alias("mean_delay"),
        (F.col("effect") + F.col("other_effects")).alias("adjusted_delay"),
    )


def _build_normal_equations(lines: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Sum line counts and delays per level pair (``id``, ``other_id``), including the diagonal."""
    levels = [
        F.struct(
            F.xxhash64(F.lit(factor), F.isnull(factor), factor).alias("id"),
            F.lit(factor).alias("factor"),
            F.col(factor).cast("string").alias("level"),
        )
        for factor in factors
    ]
    return (
        aggregate_totals(filter_shipped(lines), *factors)
        .select("line_count", "delay_sum", F.array(*levels).alias("levels"))
        .select("*", F.inline("levels"))
        .select(
            "*", F.inline("levels").alias("other_id", "other_factor", "other_level")
        )
        .groupBy("id", "other_id", "factor", "other_factor", "level")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("delay_sum").alias("delay_sum"),
        )
    )


def _eliminate_wide_factor(wide_terms: DataFrame, other_terms: DataFrame) -> DataFrame:
    """Eliminate the wide factor and return the reduced system (its Schur complement)."""
    diagonal = wide_terms.filter("id = other_id").selectExpr(
        "id AS via", "double(line_count) AS via_lines", "delay_sum AS via_delay"
    )
    cross_terms = wide_terms.filter("id != other_id").selectExpr(
        "id AS via", "other_id", "line_count"
    )
    shares = cross_terms.join(diagonal, "via").selectExpr(
        "via", "other_id AS id", "line_count / via_lines AS share", "via_delay"
    )
    corrections = shares.join(cross_terms, "via").selectExpr(
        "id", "other_id", "0L", "-share * line_count", "-share * via_delay"
    )
    base_terms = other_terms.selectExpr(
        "id", "other_id", "line_count", "line_count AS shared", "delay_sum"
    )
    sums = [F.sum(name).alias(name) for name in ("line_count", "shared", "delay_sum")]
    return base_terms.union(corrections).groupBy("id", "other_id").agg(*sums)


def _solve(terms: DataFrame, tolerance: float) -> pa.Table:
    """Solve for each level's ``effect`` with preconditioned conjugate gradients.

    Residuals are divided by line count, so rare levels carry as much weight as common ones.
    """
    table = terms.limit(MAX_REDUCED_TERMS + 1).toArrow().sort_by("id")
    if len(table) > MAX_REDUCED_TERMS:
        raise InputError(
            f"over {MAX_REDUCED_TERMS} pairs of levels meet outside the widest factor"
        )
    row_ids, col_ids, line_counts, coefficients, delays = (
        column.to_numpy() for column in table.columns
    )
    ids = row_ids[row_ids == col_ids]
    counts = line_counts[row_ids == col_ids]
    residual = delays[row_ids == col_ids]
    rows = np.searchsorted(ids, row_ids)
    columns = np.searchsorted(ids, col_ids)
    effects = np.zeros(len(ids))
    direction = 0.0
    rho = 1.0
    for _ in range(MAX_STEPS):
        mean_residual = residual / counts
        if np.abs(mean_residual).max(initial=0) <= tolerance:
            return pa.table({"id": ids, "effect": effects})
        rho, prev_rho = residual @ mean_residual, rho
        direction = mean_residual + direction * rho / prev_rho
        matvec = np.bincount(rows, coefficients * direction[columns])
        step_size = rho / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
    raise RuntimeError(f"delay effects did not settle in {MAX_STEPS} steps")


def _wide_effects(wide_terms: DataFrame, effects: DataFrame) -> DataFrame:
    """Compute each wide-factor level's effect as its mean delay net of the other factors."""
    joined = wide_terms.join(
        F.broadcast(effects.toDF("other_id", "effect")), "other_id", "left"
    )
    residual_sum = "sum(if(id = other_id, delay_sum, -line_count * effect))"
    return joined.groupBy("id").agg(
        F.expr(f"{residual_sum} / max(line_count) AS effect")
    )
