"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Each set's tokens are hashed into buckets, and the bucket counts form its vector. The overlap of two
sets in a bucket cannot exceed the smaller count, so the sum of element-wise minima bounds their
total overlap. The upper corners of two nodes' bounding boxes bound it for all descendant pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FANOUT = 4

_STEP_PAIRS = 1 << 14
_STEP_COORDINATES = 1 << 21


def meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of pairs with Jaccard similarity >= ``threshold``, using exact arithmetic."""
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


@dataclass(frozen=True)
class _Level:
    """Bounding boxes for one level. Node ``n``'s ``FANOUT`` children start at ``n * FANOUT``."""

    upper_counts: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray

    def __len__(self) -> int:
        return len(self.least_size)

    def parents(self) -> "_Level":
        children = np.minimum(
            np.arange(0, len(self), FANOUT) + np.c_[:FANOUT], len(self) - 1
        )
        return _Level(
            self.upper_counts[children].max(axis=0),
            self.least_size[children].min(axis=0),
            self.most_size[children].max(axis=0),
            self.first_block[children[0]],
            self.last_block[children[-1]],
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        min_counts = np.minimum(self.upper_counts[left], self.upper_counts[right])
        size_bound = np.minimum(self.most_size[left], self.most_size[right])
        max_overlaps = np.minimum(min_counts.sum(axis=1, dtype=np.uint32), size_bound)
        return meets_jaccard_threshold(
            max_overlaps, self.least_size[left] + self.least_size[right], threshold
        )

    def pairs_below(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand parent node pairs into this level's child pairs that share a block."""
        left_offset, right_offset = np.divmod(np.arange(FANOUT**2), FANOUT)
        left = left[:, None] * FANOUT + left_offset
        right = right[:, None] * FANOUT + right_offset
        is_valid = (left <= right) & (right < len(self))
        left, right = left[is_valid], right[is_valid]
        shares_block = self.last_block[left] >= self.first_block[right]
        return left[shares_block], right[shares_block]


class CountTree:
    """An R-tree bulk-loaded with Sort-Tile-Recursive (STR) over points from multiple blocks.

    The block number is an extra dimension, and only points in the same block are paired.
    """

    def __init__(
        self, ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray, blocks: np.ndarray
    ):
        order = _tiled_order(counts, sizes, blocks)
        self._ids = ids[order]
        sizes = sizes[order]
        blocks = blocks[order]
        self._levels = [_Level(counts[order], sizes, sizes, blocks, blocks)]
        while len(self._levels[-1]) > 1:
            self._levels.append(self._levels[-1].parents())

    def surviving_pairs(
        self,
        threshold: Fraction,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join the tree depth first, in bounded batches of node pairs.

        Yields each id pair once if it passes ``pair_filter`` and its upper bound meets
        ``threshold``. The filter runs just before yielding, so it can skip pairs that earlier
        results made redundant.
        """
        dimensions = self._levels[0].upper_counts.shape[1]
        batch_size = min(_STEP_PAIRS, _STEP_COORDINATES // dimensions + 1)
        stack = [(len(self._levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                passes_filter = (left != right) & pair_filter(
                    self._ids[left], self._ids[right]
                )
                left = left[passes_filter]
                right = right[passes_filter]
            is_candidate = self._levels[height].may_reach(left, right, threshold)
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield self._ids[left], self._ids[right]
                continue
            left, right = self._levels[height - 1].pairs_below(left, right)
            for start in range(0, len(left), batch_size):
                chunk = slice(start, start + batch_size)
                stack.append((height - 1, left[chunk], right[chunk]))


def _tiled_order(
    counts: np.ndarray, sizes: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    """Order points by block and size, then within each node by a different coordinate per level."""
    order = np.lexsort((sizes, blocks))
    max_block_size = np.unique(blocks, return_counts=True)[1].max()
    for height in range(int(np.log(max_block_size) / np.log(FANOUT)), 1, -1):
        tiles = np.arange(len(order)) // FANOUT**height
        order = order[
            np.lexsort((counts[order, height % counts.shape[1]], blocks[order], tiles))
        ]
    return order
