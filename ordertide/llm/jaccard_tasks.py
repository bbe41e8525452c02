"""Executor-side Arrow batch functions for the Jaccard join, orchestrated by ``jaccard_join``."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from ordertide.llm.arrays import (
    flatten_strings,
    build_list_array,
    lengths_to_offsets,
    segment_ids,
    reduce_segments,
    slices_by_weight,
)
from ordertide.llm.batches import (
    BATCH_BYTES,
    rebatch_by_text_bytes,
    build_struct_array,
    rebatch_by_group,
)
from ordertide.llm.components import DisjointSets
from ordertide.llm.count_tree import CountTree, meets_jaccard_threshold
from ordertide.llm.shingles import (
    OverlapCounter,
    ShingleSets,
    power_of_two_groups,
    plan_signatures,
)

Batches = Iterable[pa.RecordBatch]

DOC_STATS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, n_bytes bigint, digest binary, "
    "common array<struct<slot: bigint, holders: bigint>>"
)
POINT_SCHEMA = "node bigint, digest binary, groups int, size bigint, counts binary, signatures array<bigint>"
DOC_FREQUENCY_SCHEMA = "shingle bigint, node bigint, holders bigint"
PAIR_SCHEMA = "doc_id bigint, other_id bigint, jaccard double"

# A row with this side is compared with every other row in its cell, not just the opposite side.
EITHER_SIDE = -1

# Number of leading hash bits used to identify a common shingle.
_SLOT_BITS = 24
# Minimum document frequency within a batch for a shingle to be reported as common.
_COMMON_DOC_FREQUENCY = 6


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose ``width``-word shingles have Jaccard similarity >= ``threshold``."""

    width: int
    threshold: Fraction

    def census(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's shingle count, byte length and shingle set digest.

        The first row also lists the batch's common shingles.
        """
        sets = ShingleSets.of(docs["text"], self.width)
        shingles, doc_freqs = np.unique(sets.hashes, return_counts=True)
        is_common = doc_freqs >= _COMMON_DOC_FREQUENCY
        common = build_struct_array(
            slot=_hash_slots(shingles[is_common]), holders=doc_freqs[is_common]
        )
        columns = {
            "doc_id": docs["doc_id"],
            "n_shingles": sets.sizes,
            "n_bytes": np.diff(flatten_strings(docs["text"])[1]),
            "digest": sets.digests(),
            "common": build_list_array(
                common, np.minimum(np.arange(len(docs) + 1), 1) * len(common)
            ),
        }
        return pa.record_batch(columns)

    def points(
        self, batches: Batches, common_slots: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each set's count vector and signatures for every group count planned for it."""
        is_uncommon = np.ones(1 << _SLOT_BITS, bool)
        is_uncommon[common_slots] = False
        for docs in rebatch_by_text_bytes(batches):
            all_sets = ShingleSets.of(docs["text"], self.width)
            for groups, rows, num_signatures in plan_signatures(
                all_sets.sizes, self.threshold
            ):
                sets = all_sets.take(rows)
                signatures = sets.signatures(
                    groups, num_signatures, is_uncommon[_hash_slots(sets.hashes)]
                )
                columns = {
                    "node": docs["doc_id"].take(rows),
                    "digest": sets.digests(),
                    "groups": np.full(len(rows), groups, np.int32),
                    "size": sets.sizes,
                    "counts": [
                        row.tobytes()
                        for row in sets.count_vectors(groups).astype("<u2")
                    ],
                    "signatures": build_list_array(
                        signatures, lengths_to_offsets(num_signatures)
                    ),
                }
                yield pa.record_batch(columns)

    def candidate_links(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield a minimal set of edges connecting each block's R-tree candidate pairs."""
        for points, offsets in rebatch_by_group(batches, ["signature"]):
            yield self._connect_survivors(points, segment_ids(offsets))

    def spanning_links(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield a minimal set of edges connecting the labels of each cell's similar pairs."""
        for rows, offsets in _cells(batches):
            components = DisjointSets(rows["label"].to_numpy())
            for left, right, _ in self._verified(rows, offsets, components):
                components.join(left, right)
            yield components.links()

    def holders(self, members: pa.RecordBatch) -> pa.RecordBatch:
        """Return each shingle's document frequency in the batch and one node that contains it."""
        sets = ShingleSets.of(members["text"], self.width)
        shingles, first, doc_freqs = np.unique(
            sets.hashes, return_index=True, return_counts=True
        )
        nodes = members["node"].take(segment_ids(sets.offsets)[first])
        return pa.record_batch(
            {"shingle": shingles.view("i8"), "node": nodes, "holders": doc_freqs}
        )

    def all_links(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield every similar pair in each cell, with the smaller label first."""
        for rows, offsets in _cells(batches):
            labels = rows["label"].to_numpy()
            for left, right, jaccard in self._verified(
                rows, offsets, DisjointSets(labels)
            ):
                smaller, larger = np.sort([labels[left], labels[right]], axis=0)
                yield pa.record_batch(
                    {"doc_id": smaller, "other_id": larger, "jaccard": jaccard}
                )

    def _connect_survivors(
        self, points: pa.RecordBatch, blocks: np.ndarray
    ) -> pa.RecordBatch:
        def decode_counts(rows: np.ndarray, groups: int) -> np.ndarray:
            return (
                flatten_strings(points["counts"].take(rows))[0]
                .view("<u2")
                .reshape(-1, groups)
            )

        components = DisjointSets(points["node"].to_numpy())
        groups = points["groups"].to_numpy()
        sizes = points["size"].to_numpy()
        for pairs in self._survivors(
            decode_counts, groups, sizes, blocks, components.are_apart
        ):
            components.join(*pairs)
        return components.links()

    def _verified(
        self, rows: pa.RecordBatch, offsets: np.ndarray, components: DisjointSets
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield similar pairs and their similarities, skipping pairs connected so far."""
        sets = ShingleSets.of(rows["text"], self.width)
        sides = rows["side"].to_numpy()
        sizes = sets.sizes
        cells = segment_ids(offsets)
        count_overlaps = OverlapCounter(sets)

        def compute_counts(indices: np.ndarray, groups: int) -> np.ndarray:
            counts = sets.take(indices).count_vectors(groups)
            return counts.astype(np.min_scalar_type(counts.max()))

        def should_compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            sides_compatible = (sides[left] != sides[right]) | (
                sides[left] == EITHER_SIDE
            )
            return sides_compatible & components.are_apart(left, right)

        # With about one group per shingle, the upper bound is close to the true overlap.
        groups = power_of_two_groups(
            reduce_segments(sizes, offsets) / np.diff(offsets)
        )[cells]
        for lefts, rights in self._survivors(
            compute_counts, groups, sizes, cells, should_compare
        ):
            for part in slices_by_weight(sizes[lefts], 1 << 17):
                is_disconnected = components.are_apart(lefts[part], rights[part])
                left, right = (
                    lefts[part][is_disconnected],
                    rights[part][is_disconnected],
                )
                overlaps = count_overlaps(left, right)
                size_sums = sizes[left] + sizes[right]
                is_match = meets_jaccard_threshold(overlaps, size_sums, self.threshold)
                yield left[is_match], right[is_match], (
                    overlaps / (size_sums - overlaps)
                )[is_match]

    def _survivors(
        self,
        get_counts: Callable[[np.ndarray, int], np.ndarray],
        groups: np.ndarray,
        sizes: np.ndarray,
        blocks: np.ndarray,
        should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Build one R-tree per distinct group count and yield its candidate row pairs."""
        for dimensions in np.unique(groups).tolist():
            rows = np.flatnonzero(groups == dimensions)
            tree = CountTree(
                rows, get_counts(rows, dimensions), sizes[rows], blocks[rows]
            )
            yield from tree.surviving_pairs(self.threshold, should_compare)


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _cells(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete cells, about ``BATCH_BYTES`` of text each, with cell offsets."""
    for rows, offsets in rebatch_by_group(batches, ["family", "cell"]):
        for part in slices_by_weight(
            np.diff(flatten_strings(rows["text"])[1][offsets]), BATCH_BYTES
        ):
            cell_offsets = offsets[part.start : part.stop + 1]
            yield rows[cell_offsets[0] : cell_offsets[-1]], cell_offsets - cell_offsets[
                0
            ]
