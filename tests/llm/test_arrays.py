import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm.arrays import count_distinct, lengths_to_offsets, slices_by_weight
from ordertide.llm.batches import rebatch_by_group
from ordertide.llm.words import Words, window_hashes
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \t\n\x1c"), min_size=1))
def test_word_splitting_matches_regex(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_word_hashes_match_iff_words_are_equal():
    words = [
        stem * n + suffix
        for stem in "a\x00"
        for n in range(1, 70)
        for suffix in ("", "b")
    ]
    words += split_words(" ".join(filter(None, EDGE_CASE_TEXTS))) * 2
    hashes = Words(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_case_folding_applies_only_to_ascii_letters():
    hashes = Words(pa.array(["AZ az É é @ ` [ {"])).hashes(fold_case=True)
    assert hashes[0] == hashes[1] and len(set(hashes)) == 7


@settings(deadline=None)
@given(st.text("ab", max_size=60), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(letters, width):
    hashes = window_hashes(
        Words(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = [letters[i : i + width] for i in range(len(letters) - width + 1)]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_distinct_values_are_counted_per_segment():
    values, counts, offsets = count_distinct(
        np.array([5, 3, 5, 5, 5]), lengths_to_offsets([3, 0, 2])
    )
    assert list(zip(values, counts)) == [(3, 1), (5, 2), (5, 2)]
    assert offsets.tolist() == [0, 2, 2, 3]


def test_slices_by_weight_isolates_oversized_element():
    parts = slices_by_weight(np.array([4, 6, 50, 1, 0, 9, 1]), 10)
    assert [(part.start, part.stop) for part in parts] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_rebatching_does_not_split_groups():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [3])]
    rebatched = [
        (batch["key"].to_pylist(), offsets.tolist())
        for batch, offsets in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [([1], [0, 1]), ([2, 2, 2, 2], [0, 4]), ([3, 3], [0, 2])]
