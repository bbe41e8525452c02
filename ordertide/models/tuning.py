"""Hyperparameter tuning for the sales random forest, cross-validated on the training split."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import zero_if_null
from ordertide.models.forest import BAGS, Forest, ForestParams
from ordertide.models.sales_model import SalesModel, split_and_aggregate
from ordertide.models.splits import TRAIN
from ordertide.session import run_concurrently

# Each candidate differs from the defaults in at most one hyperparameter.
CANDIDATES = (
    ForestParams(max_depth=3),
    ForestParams(max_depth=5),
    ForestParams(),
    ForestParams(feature_subset="sqrt"),
)


class TuningResult(NamedTuple):
    """Cross-validated RMSE per candidate, the best hyperparameters and the refitted model."""

    errors: dict[ForestParams, float | None]
    best: ForestParams
    model: SalesModel


def tune(
    fact: DataFrame, candidates: Sequence[ForestParams] = CANDIDATES, folds: int = 3
) -> TuningResult:
    """Cross-validate the candidates as given, then refit the best on all folds.

    Order lines are scanned once and aggregated into cells, which are assigned to folds. The cells
    hold sufficient statistics for the exact line-level error, so more candidates need no extra
    scans. Test rows are excluded from model selection, and ties go to the earlier candidate.
    """
    # Use enough bags that at least BAGS remain for training when one fold is held out.
    rows, cells, features = split_and_aggregate(
        fact, bags=folds * math.ceil(BAGS / (folds - 1))
    )
    train_cells = cells.filter(F.col("split") == TRAIN)
    trials = [
        partial(
            _fold_error, train_cells, features, candidate, F.col("bag") % folds == fold
        )
        for candidate in candidates
        for fold in range(folds)
    ]
    fold_errors = run_concurrently(fact.sparkSession, trials)
    errors = {
        candidate: _pooled_rmse(fold_errors[i * folds : (i + 1) * folds])
        for i, candidate in enumerate(candidates)
    }
    best = min(errors, key=lambda c: math.inf if errors[c] is None else errors[c])
    return TuningResult(
        errors, best, SalesModel(rows, cells, Forest.fit(train_cells, features, best))
    )


def _fold_error(
    cells: DataFrame, features: Sequence[str], settings: ForestParams, in_fold: Column
) -> tuple[float, int]:
    """Fit on the other folds; return the held-out fold's sum of squared errors and line count."""
    forest = Forest.fit(cells.filter(~in_fold), features, settings)
    predictions = forest.predict(cells.filter(in_fold)).dropna(subset="prediction")
    sse = F.col("lines") * (F.col("label") - F.col("prediction")) ** 2 + F.col(
        "scatter"
    )
    return tuple(
        predictions.agg(zero_if_null(F.sum(sse)), zero_if_null(F.sum("lines"))).first()
    )


def _pooled_rmse(fold_errors: Sequence[tuple[float, int]]) -> float | None:
    sse, line_count = map(sum, zip(*fold_errors))
    return math.sqrt(sse / line_count) if line_count else None
