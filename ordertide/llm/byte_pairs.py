"""Byte-level BPE encoding and decoding from a ranks file, with ``tiktoken``-compatible ids.

Texts are pre-tokenized into pieces with a regex, and each distinct piece is merged once per batch.
Rows are processed within their input partition, with no shuffle.
"""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import (
    flatten_strings,
    build_list_array,
    lengths_to_offsets,
    slices_by_weight,
    build_string_array,
    flatten_lists,
)
from ordertide.llm.batches import build_struct_array, batched_text_udf
from ordertide.llm.pair_merging import PairMerger
from ordertide.llm.pieces import SPLIT_PATTERN, PreTokenizer
from ordertide.llm.tables import with_struct_fields

# Keep batches small: every piece is temporarily materialised as a Python object.
_BATCH_BYTES = 1 << 20


class BytePairCodec:
    """A BPE tokenizer whose token ids are also merge ranks. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._merger = PairMerger(ranks)
        self._splitter = PreTokenizer(pattern)
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, piece_offsets = self._splitter.split(texts)
        dict_array = pieces.dictionary_encode()
        ids, offsets = flatten_lists(
            self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        )
        return build_list_array(ids, offsets[piece_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        data, offsets = flatten_strings(tokens.fill_null("�".encode()))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return build_string_array(data, offsets[lengths_to_offsets(lengths)]).cast(
            pa.binary()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        # A piece found in the vocabulary is a single token, even if merges would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens)
        single_tokens = build_list_array(
            vocab_ids.fill_null(0), np.arange(len(pieces) + 1)
        )
        merged = self._merger.merge(
            *flatten_strings(pc.if_else(vocab_ids.is_valid(), None, pieces))
        )
        encodings = pa.concat_arrays([single_tokens, build_list_array(*merged)])
        return encodings.take(
            np.arange(len(pieces)) + len(pieces) * vocab_ids.is_null().to_numpy(False)
        )


def encode(
    docs_df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, replacing any with the same names.

    Texts are never truncated. Null and empty texts produce no ids. Duplicate rows are each
    encoded, and other columns pass through unchanged, including nulls.
    """
    ids = batched_text_udf(codec.encode, "array<int>", _BATCH_BYTES)(
        F.make_valid_utf8(text_col)
    )
    encoded_df = docs_df.withColumn("token_ids", ids)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing any with the same name.

    A null list decodes to empty bytes; a null or unknown id decodes to the replacement character.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for chunk in slices_by_weight(lengths, _BATCH_BYTES // 4):
                yield codec.decode(id_lists[chunk])

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")(ids_col))


def round_trip_digests(
    docs_df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Encode and decode each text in one pass, keeping only counts and checksums for auditing.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256``. Edge cases and column name collisions are handled as in ``encode``.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        id_lists = codec.encode(texts)
        ids, offsets = flatten_lists(id_lists)
        return build_struct_array(
            n_tokens=np.diff(offsets),
            ids_sha256=_sha256(ids.astype("<u4"), offsets),
            decoded_sha256=_sha256(*flatten_strings(codec.decode(id_lists))),
        )

    schema = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    return with_struct_fields(
        docs_df,
        batched_text_udf(compute_digests, schema, _BATCH_BYTES)(
            F.make_valid_utf8(text_col)
        ),
    )


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [hashlib.sha256(values[a:b]).hexdigest() for a, b in pairwise(offsets)]
    )
