import base64
import hashlib
import struct
import subprocess
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertide.llm import byte_pairs
from ordertide.llm.arrays import reduce_segments
from ordertide.llm.queries import COUNTING_TOKENIZER, ENCODING_RANKS
from ordertide.llm.token_counts import (
    SentencePieceCounter,
    TokenizersCounter,
    count_tokens,
    split_at_safe_spaces,
)
from ordertide.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
)

LONG_TEXTS = [
    " ".join(generate_words(0, 40_000)),
    "".join(generate_words(1, 3000)),
    "a" * 20_001,
    " " * 3000 + "x",
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
    (None, "no id"),
    (4, "one"),
    (40, "a\u0558's"),
]

edge_case_text_lists = st.lists(
    st.text("   ▁\n\t 'sSthe1.é語🙂<>/"), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec.from_file(tokenizer_path(ENCODING_RANKS))


@pytest.fixture(scope="module")
def library_ids():
    lines = map(bytes.split, tokenizer_path(ENCODING_RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_pairs.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def counters():
    sentencepiece_counter = SentencePieceCounter(tokenizer_path(COUNTING_TOKENIZER))
    return [
        sentencepiece_counter,
        TokenizersCounter(tokenizer_path("byte_bpe_50k.json")),
    ]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_counts_match_reference_tokenizer_on_unsplit_text(spark, name):
    path = tokenizer_path(name)
    docs_df = add_conflicting_columns(
        create_documents_df(spark, ROWS), "n_tokens", "fields"
    )
    result_rows = count_tokens(docs_df, path).collect()
    texts = [row.text or "" for row in result_rows]
    if path.suffix == ".json":
        encoded = Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert [(row.doc_id, row.text, row.fields) for row in result_rows] == [
        (*r, "mine") for r in ROWS
    ]
    assert [row.n_tokens for row in result_rows] == list(map(len, encoded))
    assert [row.n_bytes for row in result_rows] == [
        len(text.encode()) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(edge_case_text_lists)
def test_splitting_preserves_token_counts(counters, texts):
    for counter in counters:
        chunks, offsets = split_at_safe_spaces(pa.array(texts), counter.restores_space)
        totals = reduce_segments(counter.lengths(chunks.to_pylist()), offsets)
        assert counter.can_split and totals.tolist() == counter.lengths(texts)


@settings(deadline=None)
@given(edge_case_text_lists)
def test_token_ids_match_tiktoken(codec, library_ids, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_pretokenization_matches_tiktoken_across_code_points(codec, library_ids):
    characters = list(
        map(chr, [*range(0xD800), *range(0xE000, 0x40000), 0xE0100, 0x10FFFF])
    )
    # After a letter or digit, "'s" is one pre-token; after a symbol, the "s" starts the next one.
    texts = [
        "".join(f"{char}'s 1{char}2" for char in characters[start : start + 2000])
        for start in range(0, len(characters), 2000)
    ]
    for text in texts:
        assert codec.encode(pa.array([text, None])).to_pylist() == [
            library_ids(text),
            [],
        ]


def test_bpe_merges_match_tiktoken_across_pretoken_lengths(codec, library_ids):
    letters = "".join(generate_words(2, 200))
    texts = [
        pretoken[:length]
        for length in range(1, 530)
        for pretoken in (letters, "=" * 600)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_bpe_breaks_ties_leftmost_and_preserves_exact_vocabulary_matches():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    encoded = byte_pairs.BytePairCodec(ranks).encode(pa.array(["aaa", "xyz", "xyzz"]))
    assert encoded.to_pylist() == [[256, 97], [257], [120, 121, 122, 122]]


def test_encode_decode_round_trip_and_digests(spark, codec, library_ids):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, ROWS), "token_ids", "decoded", "n_tokens"
    )
    decoded_rows = byte_pairs.decode(byte_pairs.encode(docs_df, codec), codec).collect()
    digest_rows = byte_pairs.round_trip_digests(docs_df, codec).collect()
    for (_, text), row, digest_row in zip(ROWS, decoded_rows, digest_rows, strict=True):
        ids = library_ids(text)
        text_bytes = (text or "").encode()
        assert (row.token_ids, row.decoded) == (ids, text_bytes)
        assert row.n_tokens == digest_row.n_tokens == len(ids)
        assert (
            digest_row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert digest_row.decoded_sha256 == hashlib.sha256(text_bytes).hexdigest()


def test_pickled_codec_works_without_package_installed(codec, library_ids, tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['ordertide'] = None; "
        "print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['one two'])).to_pylist())"
    )
    pickled_codec = cloudpickle.dumps(codec)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_codec, cwd=tmp_path
    )
    assert stdout.decode().strip() == str([library_ids("one two")])


def test_decode_handles_null_lists_and_unknown_ids(codec):
    decoded = codec.decode(
        pa.array([None, [], [-1, None, 10**6]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [b"", b"", "�".encode() * 3]


def test_empty_table(spark, codec):
    docs_df = create_documents_df(spark, [])
    assert count_tokens(docs_df, tokenizer_path(COUNTING_TOKENIZER)).collect() == []
    assert byte_pairs.decode(byte_pairs.encode(docs_df, codec), codec).collect() == []
