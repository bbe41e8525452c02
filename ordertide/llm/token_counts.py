"""Exact token counts from a pretrained tokenizer, without storing the tokens.

An Arrow UDF reads texts in batches of similar byte size and splits them at spaces that no token
can span. The tokenizer batch-encodes each distinct segment once per batch, and only the lengths
are returned. This avoids encoding very long texts in one call and requires no shuffle.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertide.llm.arrays import flatten_strings, reduce_segments, build_string_array
from ordertide.llm.batches import slices_by_bytes, batched_text_udf
from ordertide.llm.tables import with_struct_fields

# Larger batches have a higher share of duplicate segments, which are encoded only once.
_BATCH_BYTES = 8 << 20
# Input bytes per tokenizer call, which limits the tokens held in memory at once.
_CALL_BYTES = 128 << 10

_SPACE_MARK = "▁"


class SentencePieceCounter:
    """Token counter backed by a ``sentencepiece`` model."""

    # SentencePiece prepends a space to every input, replacing the one dropped at a split.
    restores_space = True

    def __init__(self, path: Path):
        self._model = model = SentencePieceProcessor(model_proto=path.read_bytes())
        pieces = model.id_to_piece(list(range(len(model))))
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        self.can_split = not spans_words and model.normalize("a") == f"{_SPACE_MARK}a"

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return list(map(len, self._model.encode(texts, num_threads=1)))


class TokenizersCounter:
    """Token counter backed by a Hugging Face ``tokenizers`` JSON file."""

    restores_space = False

    def __init__(self, path: Path):
        config_json = path.read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(config_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        self.can_split = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config.get("normalizer")
            and not any(
                token["rstrip"] or " " in token["content"] for token in added_tokens
            )
        )

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` columns.

    A ``.json`` file is loaded with ``tokenizers`` and any other with ``sentencepiece``. No BOS or
    EOS tokens are added, and nothing is truncated or padded. Null and empty texts count as 0,
    duplicate rows are each counted, and other columns pass through, including nulls. Texts are
    encoded without splitting if the tokenizer's tokens might span a space.
    """
    path = Path(tokenizer_file)
    counter = (
        TokenizersCounter(path)
        if path.suffix == ".json"
        else SentencePieceCounter(path)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        if counter.can_split:
            segments, offsets = split_at_safe_spaces(
                texts, drop_space=counter.restores_space
            )
        else:
            segments = texts.fill_null("")
            offsets = np.arange(len(texts) + 1)
        encoded = segments.dictionary_encode()
        lengths = np.zeros(len(encoded.dictionary), np.int64)
        for chunk in slices_by_bytes(encoded.dictionary, _CALL_BYTES):
            lengths[chunk] = counter.lengths(
                encoded.dictionary[chunk].to_numpy(False).tolist()
            )
        return pa.array(reduce_segments(lengths[encoded.indices.to_numpy()], offsets))

    n_tokens = batched_text_udf(count_batch_tokens, "bigint", _BATCH_BYTES)(
        F.make_valid_utf8(text_col)
    )
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    return with_struct_fields(
        docs, F.struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )


def split_at_safe_spaces(
    texts: pa.Array, drop_space: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the flattened segments with each text's segment offsets.

    A text is split before any space that is not its last character and that follows a character
    known not to be whitespace: printable ASCII, or U+00C0 to U+07FF.
    """
    data, offsets = flatten_strings(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:] = (data > 0x20) & (data < 0x7F)
    is_split[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split[:-1] &= data == 0x20
    is_split[offsets] = is_split[offsets - 1] = False
    split_points = np.flatnonzero(is_split)
    splits_before = np.searchsorted(split_points, offsets)
    if drop_space:
        data = data[~is_split[:-1]]
        split_points = split_points - np.arange(len(split_points))
        offsets = offsets - splits_before
    segments = build_string_array(data, np.insert(split_points, splits_before, offsets))
    return segments, splits_before + np.arange(len(offsets))
