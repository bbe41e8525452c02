"""Word shingle sets, their count vectors, and the signatures used as blocking keys.

Signatures use prefix filtering. Shingles are hashed into groups, so two sets that differ in ``d``
shingles differ in at most ``d`` groups. Under a global ordering, their first ``d + 1`` groups must
therefore share one with identical contents. The hashes of those groups are a set's signatures.
Groups with the most uncommon shingles sort first, as they rarely match by chance or boilerplate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ordertide.llm.arrays import (
    GOLDEN_RATIO_64,
    count_distinct,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
    mix64,
)
from ordertide.llm.words import Words, window_hashes

_MIN_GROUPS = 32
# Maximum fraction of a set's groups used as signatures, so the sparsest groups are excluded.
_SIGNATURE_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class ShingleSets:
    """The 64-bit hashes of each text's distinct shingles, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words; a shorter text is one shingle."""
        words = Words(texts)
        word_hashes = words.hashes(fold_case=True)
        full_hashes = window_hashes(word_hashes, width)[
            np.flatnonzero(words.begins_window(width))
        ]
        counts = np.maximum(words.counts - width + 1, 0)
        is_short = (counts == 0) & (words.counts > 0)
        short_hashes = [
            xxhash.xxh3_64_intdigest(
                word_hashes[words.offsets[row] : words.offsets[row + 1]]
            )
            for row in np.flatnonzero(is_short)
        ]
        shingles = np.insert(
            full_hashes,
            lengths_to_offsets(counts)[:-1][is_short],
            np.array(short_hashes, np.uint64),
        )
        hashes, _, offsets = count_distinct(
            shingles, lengths_to_offsets(counts + is_short)
        )
        return cls(hashes, offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit hash of each set."""
        digests = [
            xxhash.xxh3_128_digest(self.hashes[a:b]) for a, b in pairwise(self.offsets)
        ]
        return pa.array(digests, pa.binary())

    def count_vectors(self, num_groups: int) -> np.ndarray:
        """Count each set's shingles per group. ``num_groups`` must be a power of two."""
        return np.bincount(
            self._cells(num_groups), None, len(self.sizes) * num_groups
        ).reshape(-1, num_groups)

    def signatures(
        self, num_groups: int, prefix_lengths: np.ndarray, is_uncommon: np.ndarray
    ) -> np.ndarray:
        """Return the hashes of each set's first ``prefix_lengths`` groups as one flat array."""
        cells = self._cells(num_groups)
        group_hashes = np.tile(
            np.arange(num_groups, 2 * num_groups, dtype=np.uint64) * GOLDEN_RATIO_64,
            len(prefix_lengths),
        )
        np.add.at(group_hashes, cells, self.hashes)
        uncommon_counts = np.bincount(cells[is_uncommon], None, len(group_hashes))
        precedence = (15 - np.minimum(uncommon_counts, 15)).view(np.uint64)
        sorted_hashes = np.sort(
            (precedence << 60 | mix64(group_hashes) >> 4).reshape(-1, num_groups)
        )
        return sorted_hashes[np.arange(num_groups) < prefix_lengths[:, None]].view(
            np.int64
        )

    def _cells(self, num_groups: int) -> np.ndarray:
        return segment_ids(self.offsets) * num_groups + (
            self.hashes.view(np.int64) & (num_groups - 1)
        )


class OverlapCounter:
    """Computes exact intersection sizes for batches of set pairs."""

    def __init__(self, sets: ShingleSets):
        self._offsets = sets.offsets
        self._sizes = sets.sizes
        self._numbers = np.unique(sets.hashes, return_inverse=True)[1]
        self._entries = segment_ids(sets.offsets) << 32 | self._numbers

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self._sizes[left]
        lookup_keys = (
            np.repeat(right, sizes) << 32
            | self._numbers[concat_ranges(self._offsets[left], sizes)]
        )
        found_keys = self._entries.take(
            np.searchsorted(self._entries, lookup_keys), mode="clip"
        )
        return reduce_segments(found_keys == lookup_keys, lengths_to_offsets(sizes))


def plan_signatures(
    sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each group count in use, the indices of the sets using it, and their signature counts.

    A pair is matched at the group count of its larger set, so each set emits signatures for every
    group count a match might need. Sets too small to match anything but exact duplicates emit none.
    """
    numerator, denominator = threshold.as_integer_ratio()
    signature_num, signature_den = _SIGNATURE_FRACTION.as_integer_ratio()

    def get_signature_counts(size_sums: np.ndarray) -> np.ndarray:
        return size_sums * (denominator - numerator) // (denominator + numerator) + 1

    def get_group_counts(larger_sizes: np.ndarray) -> np.ndarray:
        return power_of_two_groups(
            get_signature_counts(2 * larger_sizes) * signature_den / signature_num
        )

    max_match_sizes = sizes * denominator // numerator
    signature_counts = get_signature_counts(sizes + max_match_sizes)
    min_groups = get_group_counts(sizes)
    max_groups = get_group_counts(max_match_sizes)
    for power in range(int(max_groups.max()).bit_length()):
        num_groups = 1 << power
        indices = np.flatnonzero(
            (signature_counts > 1)
            & (min_groups <= num_groups)
            & (num_groups <= max_groups)
        )
        if len(indices):
            yield num_groups, indices, np.minimum(
                signature_counts[indices], num_groups * signature_num // signature_den
            )


def power_of_two_groups(min_groups: np.ndarray) -> np.ndarray:
    """Round each group count up to a power of two, no smaller than ``_MIN_GROUPS``."""
    return 1 << np.ceil(np.log2(np.maximum(min_groups, _MIN_GROUPS))).astype(np.int64)
