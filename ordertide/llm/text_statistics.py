"""Language-agnostic document statistics for separating prose from low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ordertide.llm.arrays import count_distinct, lengths_to_offsets, reduce_segments
from ordertide.llm.words import Words, window_hashes

_SENTENCE_ENDS = b".?"

# Byte classes whose share of each text is measured.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "line_break": b"\n",
    "sentence_end": _SENTENCE_ENDS,
    "exclamation": b"!",
    "punctuation": b",;:'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}

_PHRASE_WIDTHS = (2, 4, 8)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name. All are 0 for a null or empty text."""
    words = Words(texts)
    return {
        **_byte_statistics(words),
        **_word_statistics(words),
        **_repetition_statistics(words),
    }


def _byte_statistics(words: Words) -> dict[str, np.ndarray]:
    sizes = np.diff(words.byte_offsets)
    counts = np.array(
        [
            np.bincount(words.data[start:end], minlength=256)
            for start, end in pairwise(words.byte_offsets)
        ]
    )
    probabilities = _safe_ratio(counts, sizes[:, None])
    class_shares = {
        f"{byte_class}_share": _safe_ratio(
            counts[:, list(byte_values)].sum(axis=1), sizes
        )
        for byte_class, byte_values in _BYTE_KINDS.items()
    }
    entropy = -(probabilities * np.log2(np.where(counts, probabilities, 1))).sum(axis=1)
    return {"bytes": sizes, "byte_entropy": entropy, **class_shares}


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    word_features = {
        "mean_word_bytes": lengths,
        # Short words approximate function words in most languages.
        "short_word_share": (lengths > 1) & (lengths < 4),
        "long_word_share": lengths > 20,
        "capitalised_word_share": (first_bytes >= ord("A")) & (first_bytes <= ord("Z")),
        "sentences_per_word": np.isin(words.data[words.ends - 1], list(_SENTENCE_ENDS)),
    }
    means = {
        name: _safe_ratio(reduce_segments(values, words.offsets), words.counts)
        for name, values in word_features.items()
    }
    return {"words": words.counts, **means}


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes(fold_case=True)
    _, frequencies, offsets = count_distinct(hashes, words.offsets)
    matches_next = (hashes == np.roll(hashes, -1)) & words.begins_window(2)
    counts = {
        "distinct_word_share": np.diff(offsets),
        "top_word_share": reduce_segments(frequencies, offsets, np.maximum),
        "doubled_word_share": reduce_segments(matches_next, words.offsets),
    }
    for width in _PHRASE_WIDTHS:
        ngram_hashes = window_hashes(hashes, width)[
            np.flatnonzero(words.begins_window(width))
        ]
        ngram_counts = np.maximum(words.counts - width + 1, 0)
        _, _, offsets = count_distinct(ngram_hashes, lengths_to_offsets(ngram_counts))
        counts[f"repeated_{width}_gram_share"] = ngram_counts - np.diff(offsets)
    return {name: _safe_ratio(count, words.counts) for name, count in counts.items()}


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
