"""Vectorised word splitting and hashing for text batches, with no Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from ordertide.llm.arrays import GOLDEN_RATIO_64, flatten_strings, sliding_uint64, mix64

# Longer words are rare enough to be hashed one by one.
_SHORT_WORD_BYTES = 48


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (0x20, or 0x09 to 0x0D)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words:
    """Word boundaries for a batch of texts, split on ASCII whitespace. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``offsets[t]:offsets[t + 1]``
    and bytes ``byte_offsets[t]:byte_offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = flatten_strings(texts)
        in_word = is_word_byte(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    def begins_window(self, width: int) -> np.ndarray:
        """Return a mask of words that start a full ``width``-word window within their text."""
        return np.arange(len(self)) <= np.repeat(self.offsets[1:] - width, self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word; ``fold_case`` lowercases ASCII letters first."""
        data, lengths = self.data, self.ends - self.starts
        if fold_case:
            data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
        chunks = sliding_uint64(data)

        def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            excess_bits = 8 * np.maximum(offset + 8 - lengths[word_indices], 0)
            return chunks[self.starts[word_indices] + offset] << excess_bits.view(
                np.uint64
            )

        hashes = mix64(
            read_chunk(slice(None), 0) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[remaining] = mix64(hashes[remaining] + read_chunk(remaining, offset))
            remaining = remaining[lengths[remaining] > offset + 8]
        for index in remaining:
            hashes[index] = xxhash.xxh3_64_intdigest(
                data[self.starts[index] : self.ends[index]]
            )
        return hashes


def window_hashes(word_hashes: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` words.

    Each step combines window hashes into hashes of windows up to twice as wide, so the cost is
    logarithmic in the width. Different seeds give independent hashes.
    """
    hashes, current_width = word_hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(
            hashes[:-step] * GOLDEN_RATIO_64 + (hashes[step:] ^ np.uint64(seed))
        )
        current_width += step
    return hashes
