"""Regex pre-tokenization: split texts into pieces that byte-pair merges cannot cross.

The ``regex`` module and ``tiktoken`` use different Unicode versions, so a recently added character
can be a letter in one and unassigned in the other. Such characters are matched via a substitute
from the character class that ``tiktoken`` assigns them, so the piece boundaries are the same.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from ordertide.llm.arrays import lengths_to_offsets, run_offsets

# Contractions, then runs of letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A letter, a digit and a symbol that keep their character class in every Unicode version.
_CLASS_MEMBERS = {r"\p{L}": "ª", r"\p{N}": "²"}
_OTHER_SYMBOL = "¤"


class PreTokenizer:
    """Splits texts into regex matches, classifying letters and digits as ``tiktoken`` does."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()
        self._disputed = _build_char_class(np.array(sorted(self._stand_ins), int))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as bytes, along with per-text offsets. Null texts have no pieces."""
        texts = texts.fill_null("")
        pieces = []
        counts = []
        has_class_mismatch = pc.match_substring_regex(texts, self._disputed).to_pylist()
        for text, needs_substitution in zip(texts.to_pylist(), has_class_mismatch):
            if needs_substitution:
                matches = self._pattern.finditer(text.translate(self._stand_ins))
                text_pieces = [text[match.start() : match.end()] for match in matches]
            else:
                text_pieces = self._pattern.findall(text, concurrent=False)
            pieces += text_pieces
            counts.append(len(text_pieces))
        return pa.array(pieces, pa.large_binary()), lengths_to_offsets(counts)


def _stand_ins() -> dict[int, str]:
    """Map each code point that ``regex`` and ``tiktoken`` classify differently to a substitute."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only, tiktoken_only = {}, {}
    for pattern, substitute in _CLASS_MEMBERS.items():
        # Without merges, the token ids are just the bytes that the pattern matches.
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(bytes(encoding.encode_ordinary(all_chars)).decode())
        regex_chars = set(regex.findall(pattern, all_chars))
        regex_only |= dict.fromkeys(regex_chars - tiktoken_chars, _OTHER_SYMBOL)
        tiktoken_only |= dict.fromkeys(tiktoken_chars - regex_chars, substitute)
    return str.maketrans(regex_only | tiktoken_only)


def _build_char_class(code_points: np.ndarray) -> str:
    """Build an Arrow regex that matches any of the given sorted code points."""
    runs = pairwise(run_offsets(code_points - np.arange(len(code_points))))
    ranges = [
        rf"[\x{{{code_points[start]:x}}}-\x{{{code_points[end - 1]:x}}}]"
        for start, end in runs
    ]
    return "|".join(ranges) or r"[^\s\S]"
