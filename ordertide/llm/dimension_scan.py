"""Maximum inner product scan that uses adaptive dimension sampling to prune candidates early.

Vectors are normalised, transformed by a shared random rotation and stored in column blocks. The
fraction of a squared distance in the first ``d`` of ``D`` rotated dimensions then follows
Beta(d / 2, (D - d) / 2), regardless of the data. After each block, a candidate is pruned if its
partial distance rejects the hypothesis that it can beat the query's current k-th best score.
The few candidates that pass every test are rescored exactly on the original vectors.
"""

from dataclasses import dataclass

import numpy as np

from ordertide.llm.arrays import positions_in_runs

# Tolerance for float32 rounding in the blocks, so ties are not pruned before exact scoring.
_SLACK = 1e-4
_TILE_ROWS = 512
_GATHERED_VALUES = 1 << 20
# While more than this fraction of a tile's pairs remain, a dense matmul is faster than a gather.
_DENSE_SHARE = 1 / 16


@dataclass(frozen=True)
class Vectors:
    """Original vectors together with their normalised, rotated column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]


class DimensionScan:
    """The rotation, block layout and pruning tests for vectors of a given dimension.

    ``significance`` is the probability that a single test prunes a borderline qualifying candidate.
    """

    def __init__(self, dimension: int, significance: float, seed: int):
        rng = np.random.default_rng(seed)
        self._rotation = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
        block_width = max(16, dimension // 8)
        self._cuts = list(range(block_width, dimension, block_width))
        quantiles = [
            _beta_upper_quantile(d / 2, (dimension - d) / 2, significance)
            for d in self._cuts
        ]
        self._critical_shares = np.array([*quantiles, 1], np.float32)

    def prepare(self, ids: np.ndarray, originals: np.ndarray) -> Vectors:
        """Normalise and rotate vectors, then split them into column blocks."""
        rotated = (originals / _norms(originals)[:, None] @ self._rotation).astype(
            np.float32
        )
        return Vectors(
            ids, originals, [block.copy() for block in np.hsplit(rotated, self._cuts)]
        )

    def search(
        self, queries: Vectors, min_scores: np.ndarray, candidates: Vectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, match ids and scores for each query's top ``k`` >= its minimum score."""
        min_scores = min_scores.copy()
        query_norms = _norms(queries.originals)
        match_query_idx = np.zeros(0, int)
        match_ids = np.zeros(0, int)
        scores = np.zeros(0)
        # Nothing can be pruned until a query has a minimum score, so start with small tiles.
        start = 0
        tile_rows = (
            _TILE_ROWS if np.isfinite(min_scores).all() else min(2 * k, _TILE_ROWS)
        )
        while start < len(candidates.ids):
            tile = slice(start, start + tile_rows)
            min_cosines = (min_scores / query_norms)[:, None] / _norms(
                candidates.originals[tile]
            )
            squared_radii = (2 + _SLACK - 2 * np.clip(min_cosines, -1e9, 2)).astype(
                np.float32
            )
            row_blocks = [block[tile] for block in candidates.blocks]
            query_idx, row_idx = self.survivors(
                queries.blocks, row_blocks, squared_radii
            )
            row_idx += start
            exact_scores = _paired_dot_products(
                queries.originals, candidates.originals, query_idx, row_idx
            )
            is_match = (exact_scores >= min_scores[query_idx]) & (
                queries.ids[query_idx] != candidates.ids[row_idx]
            )
            match_query_idx = np.append(match_query_idx, query_idx[is_match])
            match_ids = np.append(match_ids, candidates.ids[row_idx[is_match]])
            scores = np.append(scores, exact_scores[is_match])
            order = np.lexsort((match_ids, -scores, match_query_idx))
            ranks = positions_in_runs(match_query_idx[order])
            kth = order[ranks == k - 1]
            top_k = order[ranks < k]
            min_scores[match_query_idx[kth]] = scores[kth]
            match_query_idx = match_query_idx[top_k]
            match_ids = match_ids[top_k]
            scores = scores[top_k]
            start = tile.stop
            tile_rows = min(2 * tile_rows, _TILE_ROWS)
        return queries.ids[match_query_idx], match_ids, scores

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        row_blocks: list[np.ndarray],
        squared_radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of pairs that pass every partial-distance test."""
        steps = zip(query_blocks, row_blocks, self._critical_shares)
        distances = np.zeros_like(squared_radii)
        is_candidate = np.ones(squared_radii.shape, bool)
        for queries, rows, critical_value in steps:
            distances += (
                _squared_norms(queries)[:, None]
                + _squared_norms(rows)
                - 2 * queries @ rows.T
            )
            is_candidate &= distances <= critical_value * squared_radii
            if np.count_nonzero(is_candidate) < _DENSE_SHARE * is_candidate.size:
                break
        query_idx, row_idx = np.nonzero(is_candidate)
        distances = distances[query_idx, row_idx]
        for queries, rows, critical_value in steps:
            distances += _squared_norms(queries[query_idx] - rows[row_idx])
            passes = distances <= critical_value * squared_radii[query_idx, row_idx]
            query_idx = query_idx[passes]
            row_idx = row_idx[passes]
            distances = distances[passes]
        return query_idx, row_idx


def _beta_upper_quantile(alpha: float, beta: float, upper_tail: float) -> float:
    edges = np.linspace(0, 1, 4097)
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (alpha - 1) * np.log(midpoints) + (beta - 1) * np.log1p(-midpoints)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return edges[1:][
        np.searchsorted(cumulative_mass, (1 - upper_tail) * cumulative_mass[-1])
    ]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _norms(rows: np.ndarray) -> np.ndarray:
    max_abs = np.abs(rows).max(axis=1)
    return max_abs * np.sqrt(_squared_norms(rows / max_abs[:, None]))


def _paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    products = np.zeros(len(left_idx))
    batch_size = _GATHERED_VALUES // left.shape[1] + 1
    for start in range(0, len(products), batch_size):
        chunk = slice(start, start + batch_size)
        products[chunk] = (left[left_idx[chunk]] * right[right_idx[chunk]]).sum(axis=1)
    return products
