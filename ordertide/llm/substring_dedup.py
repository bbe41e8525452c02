"""Substring deduplication: remove every repeated passage using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into it by a
common offset smaller than the period. The first pass therefore hashes and compares only the short
windows at cover positions (the anchors), since every long match must share one. The second pass
extends each shared anchor to the full windows that contain it and compares only those.

Occurrences are never compared pairwise. Each batch resolves its own duplicates map-side and emits
one representative per hash, so even a passage found in a third of all documents sends its reducer
only one row per batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
    mix64,
    build_string_array,
)
from ordertide.llm.batches import (
    make_text_batch_mapper,
    release_memory_after,
    slices_by_bytes,
    build_struct_array,
)
from ordertide.llm.tables import StagingTables, unique_column_name, with_struct_fields
from ordertide.llm.words import Words, window_hashes

# Perfect difference sets by period: every non-zero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter anchors would often match by chance.
_MIN_ANCHOR_WORDS = 10

# Word positions are shuffled as bitmaps ("marks"), one per 64-word block, indexed by `stretch`.
_OCCURRENCE_SCHEMA = "hash bigint, check int, doc_id bigint, text_tag int, stretch int, bits bigint, settled boolean"
_RESULT_SCHEMA = (
    "struct<text: string, n_words: bigint, n_removed: bigint, "
    "removed_spans: array<struct<first_word: bigint, end_word: bigint>>>"
)


@dataclass(frozen=True)
class AnchorScheme:
    """The sparsest sampling that guarantees a shared anchor in every ``window``-word match."""

    window: int

    @property
    def period(self) -> int:
        max_period = max(self.window - _MIN_ANCHOR_WORDS + 1, 1)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    def anchors(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the anchor occurrences in a batch of documents."""
        words = Words(docs["text"])
        width = self.window - self.period + 1
        in_cover = np.isin(
            words.positions() % self.period, DIFFERENCE_COVERS[self.period]
        )
        starts = np.flatnonzero(in_cover & words.begins_window(width))
        hashes = window_hashes(words.hashes(), width)[starts]
        return _build_occurrence_batch(
            docs, words, starts, hashes, np.zeros(len(starts), np.int32)
        )

    def extensions(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return occurrences of full windows that contain a marked anchor, with 96-bit hashes."""
        words = Words(docs["text"])
        has_anchor = _dilate_marks(
            words, docs["marks"], before=self.period - 1, after=0
        )
        starts = np.flatnonzero(has_anchor & words.begins_window(self.window))
        word_hashes = words.hashes()
        hashes, checks = (
            window_hashes(word_hashes, self.window, seed)[starts] for seed in (1, 2)
        )
        return _build_occurrence_batch(
            docs, words, starts, hashes, checks.astype(np.int32)
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Words are compared without normalisation. All occurrences are removed, including repeats within
    a document, and duplicates are detected on the original input. Each word is removed with its
    trailing whitespace; all other bytes are preserved. Adds or replaces the ``n_words``,
    ``n_removed`` and ``removed_spans`` columns.

    No rows are dropped and other columns pass through. Null, empty and short texts are unchanged,
    and long texts are searched in full. ``doc_id`` may be null or non-unique: a duplicate row
    counts as another occurrence.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    scheme = AnchorScheme(window)

    def remove_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, marks in release_memory_after(batches):
            for chunk in slices_by_bytes(texts):
                yield _remove_marked_windows(texts[chunk], marks[chunk], window)

    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("text_tag"), "text"
    )
    with StagingTables(docs.sparkSession) as staging:
        anchors = keyed_docs.mapInArrow(
            make_text_batch_mapper(scheme.anchors), _OCCURRENCE_SCHEMA
        )
        anchor_marks = staging.stage(_find_duplicate_marks(anchors))
        candidates = _join_marks(keyed_docs, anchor_marks, "marks", "inner")
        windows = candidates.mapInArrow(
            make_text_batch_mapper(scheme.extensions), _OCCURRENCE_SCHEMA
        )
        window_marks = staging.keep(_find_duplicate_marks(windows))
    marks_col = unique_column_name(docs, "marks")
    marked_docs = _join_marks(docs, window_marks, marks_col, "left")
    return with_struct_fields(
        marked_docs, F.arrow_udf(remove_passages, _RESULT_SCHEMA)("text", marks_col)
    ).drop(marks_col)


def _find_duplicate_marks(occurrences: DataFrame) -> DataFrame:
    """Collect each document's ``marks`` for the occurrences that have a duplicate hash."""
    is_repeated = F.col("settled") | (
        F.count("*").over(Window.partitionBy("hash", "check")) > 1
    )
    return (
        occurrences.withColumn("is_repeated", is_repeated)
        .filter("is_repeated")
        .groupBy("doc_id", "text_tag", "stretch")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("doc_id", "text_tag")
        .agg(F.collect_list(F.struct("stretch", "bits")).alias("marks"))
    )


def _join_marks(
    docs: DataFrame, marks: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join marks on ``doc_id`` and a text hash, which distinguishes rows that share an ID.

    Uses a sort-merge join rather than a broadcast: marks grow with the corpus, and their
    compressed size underestimates their size in memory.
    """
    marks_struct = F.col(output_col)
    join_condition = F.col("doc_id").eqNullSafe(marks_struct["doc_id"]) & (
        F.hash("text") == marks_struct["text_tag"]
    )
    joined = docs.join(
        marks.select(F.struct("*").alias(output_col)).hint("merge"), join_condition, how
    )
    return joined.withColumn(output_col, marks_struct["marks"])


def _build_occurrence_batch(
    docs: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    hashes: np.ndarray,
    checks: np.ndarray,
) -> pa.RecordBatch:
    """Build one representative row per distinct hash, plus marks for duplicates in the batch."""
    rows = segment_ids(words.offsets)[starts]
    block_ids, bit_positions = np.divmod(starts - words.offsets[rows], 64)
    hash_order = np.argsort(hashes)
    hash_offsets = run_offsets(hashes[hash_order], checks[hash_order])
    representatives = np.sort(np.minimum.reduceat(hash_order, hash_offsets[:-1]))
    duplicates = np.sort(
        hash_order[np.repeat(np.diff(hash_offsets) > 1, np.diff(hash_offsets))]
    )
    block_offsets = run_offsets(rows[duplicates], block_ids[duplicates])
    resolved = duplicates[block_offsets[:-1]]
    resolved_bits = reduce_segments(
        1 << bit_positions[duplicates], block_offsets, np.bitwise_or
    )
    # Duplicates resolved in this batch need no co-location, so salt their keys to avoid skew.
    salted_hashes = mix64(hashes[resolved] + resolved.view(np.uint64))
    output_indices = np.concatenate([representatives, resolved])
    columns = {
        "hash": np.concatenate([hashes[representatives], salted_hashes]).view(np.int64),
        "check": checks[output_indices],
        "doc_id": docs["doc_id"].take(rows[output_indices]),
        "text_tag": docs["text_tag"].take(rows[output_indices]),
        "stretch": block_ids[output_indices].astype(np.int32),
        "bits": np.concatenate([1 << bit_positions[representatives], resolved_bits]),
        "settled": np.arange(len(output_indices)) >= len(representatives),
    }
    return pa.record_batch(columns)


def _dilate_marks(words: Words, marks: pa.Array, before: int, after: int) -> np.ndarray:
    """Return a word mask that extends each mark ``before`` words back and ``after`` forward."""
    block_ids, bits = (field.to_numpy() for field in marks.flatten().flatten())
    block_starts = (
        np.repeat(words.offsets[:-1], marks.value_lengths().fill_null(0))
        + 64 * block_ids
    )
    bitmap_indices, bit_positions = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view("u1"), bitorder="little")), 64
    )
    marked_words = block_starts[bitmap_indices] + bit_positions
    size = len(words) + 1
    start_counts = np.bincount(np.maximum(marked_words - before, 0), minlength=size)
    end_counts = np.bincount(marked_words + after + 1, minlength=size)
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_marked_windows(texts: pa.Array, marks: pa.Array, window: int) -> pa.Array:
    words = Words(texts)
    is_removed = _dilate_marks(words, marks, before=0, after=window - 1)
    rows = segment_ids(words.offsets)
    runs = run_offsets(rows, is_removed)
    is_removed_run = is_removed[runs[:-1]]
    span_starts = runs[:-1][is_removed_run]
    span_ends = runs[1:][is_removed_run]
    span_offsets = np.searchsorted(span_starts, words.offsets)
    next_starts = np.append(words.starts, len(words.data))[span_ends]
    text_ends = words.byte_offsets[rows[span_starts] + 1]
    span_bytes = np.minimum(next_starts, text_ends) - words.starts[span_starts]
    deduplicated_texts = build_string_array(
        np.delete(words.data, concat_ranges(words.starts[span_starts], span_bytes)),
        words.byte_offsets - lengths_to_offsets(span_bytes)[span_offsets],
    )
    first_words = span_starts - words.offsets[rows[span_starts]]
    spans = build_struct_array(
        first_word=first_words, end_word=first_words + span_ends - span_starts
    )
    return build_struct_array(
        text=pc.if_else(texts.is_valid(), deduplicated_texts, None).cast(pa.string()),
        n_words=words.counts,
        n_removed=reduce_segments(span_ends - span_starts, span_offsets),
        removed_spans=build_list_array(spans, span_offsets),
    )
