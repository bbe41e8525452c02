"""Vectorized byte-pair merging of many pieces using padded NumPy matrices.

Pieces are bucketed by length into matrices, one piece per row. Each iteration merges the leftmost
lowest-rank pair in every row, shrinks the matrix by one column and removes finished rows. Only the
two pairs adjacent to a merge are looked up again, in a hash table probed for all rows at once.
"""

import heapq
from collections.abc import Mapping

import numpy as np

from ordertide.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)

NO_MERGE = np.iinfo(np.int32).max

# Matrix width for each length bucket. Merging a row is quadratic in its length, so the rare longer
# piece falls back to a heap, which applies the same merges in the same order.
WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

_MATRIX_CELLS = 1 << 18
_EMPTY_SLOT = np.iinfo(np.uint64).max


class PairTable:
    """An open-addressing hash table mapping token id pairs to the rank of their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self._bits = (3 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.uint64)
        self._ranks = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._after(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_MERGE`` where it is not in the table."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = self._after(slots[pending])
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self._ranks[slots].reshape(left.shape)

    def lookup_one(self, left: int, right: int) -> int:
        """Return the rank of a single pair, or ``NO_MERGE`` if it is not in the table."""
        key = left << 32 | right
        slot = key * int(GOLDEN_RATIO_64) % (1 << 64) >> 64 - self._bits
        while self._keys.item(slot) not in (key, _EMPTY_SLOT):
            slot = self._after(slot)
        return self._ranks.item(slot)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).view(np.uint64)
        return keys, (keys * GOLDEN_RATIO_64 >> 64 - self._bits).view(np.int64)

    def _after(self, slots: np.ndarray | int) -> np.ndarray | int:
        return (slots + 1) & (len(self._keys) - 1)


class PairMerger:
    """Encodes the bytes of pieces as token ids using a vocabulary of merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)
        self._padding = max(ranks.values()) + 1

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces given as flat bytes and offsets, returning token ids and their offsets."""
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        buckets = np.searchsorted(WIDTHS, lengths)
        for bucket, width in enumerate(WIDTHS):
            pieces = np.flatnonzero(buckets == bucket)
            batch_size = _MATRIX_CELLS // width
            for start in range(0, len(pieces), batch_size):
                rows = pieces[start : start + batch_size]
                positions = concat_ranges(offsets[rows], lengths[rows])
                is_filled = np.arange(width + 1) < lengths[rows, None]
                matrix = np.full(is_filled.shape, self._padding, np.int32)
                matrix[is_filled] = ids[positions]
                ids[positions] = self._merge_rows(matrix)[is_filled]
        for piece in np.flatnonzero(buckets == len(WIDTHS)):
            positions = slice(offsets[piece], offsets[piece + 1])
            ids[positions] = self._merge_by_heap(ids[positions].tolist())
        is_token = ids != self._padding
        return ids[is_token], lengths_to_offsets(reduce_segments(is_token, offsets))

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Fully merge every row. The last column is padding and is the sentinel for both ends."""
        result = np.full_like(ids, self._padding)
        rows = np.arange(len(ids))
        ranks = np.full_like(ids, NO_MERGE)
        ranks[:, :-2] = self._pairs.lookup(ids[:, :-2], ids[:, 1:-1])
        while len(rows):
            column = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), column]
            can_merge = merged != NO_MERGE
            if not can_merge.all():
                result[rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
                rows = rows[can_merge]
                column = column[can_merge]
                merged = merged[can_merge]
                ids, ranks = ids[can_merge], ranks[can_merge]
            in_prefix = np.arange(ids.shape[1] - 1) <= column[:, None]
            ids = np.where(in_prefix, ids[:, :-1], ids[:, 1:])
            ranks = np.where(in_prefix, ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            ids[row_idx, column] = merged
            ranks[row_idx, column] = self._pairs.lookup(
                merged, ids[row_idx, column + 1]
            )
            ranks[row_idx, column - 1] = self._pairs.lookup(
                ids[row_idx, column - 1], merged
            )
        return result

    def _merge_by_heap(self, piece: list[int]) -> list[int]:
        """Merge one long piece using a heap, replacing each merged right token with padding."""
        ids = [self._padding, *piece, self._padding]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[int] = []

        def get_rank(pos: int) -> int:
            return self._pairs.lookup_one(ids[pos], ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) != NO_MERGE:
                heapq.heappush(heap, rank * len(ids) + pos)

        for pos in range(1, len(piece)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), len(ids))
            if get_rank(pos) == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = rank, self._padding
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return ids[1:-1]
