"""Word-level language identification with support for code-switched text.

A conditional random field is fitted on a bounded sample of labelled text. It then labels every
word of every document using the forward-backward algorithm, in one pass without a shuffle.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.errors import InputError
from ordertide.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    reduce_segments,
    run_offsets,
)
from ordertide.llm.batches import (
    BATCH_BYTES,
    make_text_batch_mapper,
    build_struct_array,
    batched_text_udf,
)
from ordertide.llm.language_crf import LanguageCrf, LetterWords, fit_crf
from ordertide.llm.tables import uniform_draw, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 500
DOCUMENTS_PER_LANGUAGE = 1_000
MAX_TRAINING_SPANS = 12_000

_SPAN_WORDS = 40
# Keeps spans small in scripts that are written without spaces.
_SPAN_CHARACTERS = 1_000

_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<lang: string, start_byte: bigint, end_byte: bigint>>>"
)


def fit_language_model(
    docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> LanguageCrf:
    """Train a model to predict ``lang`` from ``text``, ignoring rows that lack either.

    About ``documents_per_language`` documents per language are sampled and split into spans of up
    to 40 words. Spans are drawn round-robin across documents, from random positions, and at most
    ``max_training_spans`` are collected. With no training data, the model always predicts ``und``.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise InputError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot be a language"
        )
    spans = (
        labelled.join(F.broadcast(docs.sparkSession.createDataFrame(counts)), "lang")
        .filter(
            uniform_draw(0, "doc_id", "text") * F.col("count") < documents_per_language
        )
        .select("lang", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(
            make_text_batch_mapper(_training_spans),
            "lang string, span string, turn bigint",
        )
        .orderBy("turn", F.xxhash64("span"), "lang")
        .limit(max_training_spans)
        .toArrow()
    )
    if not len(spans):
        return LanguageCrf([UNDETERMINED], {})
    spans = spans.take(np.random.default_rng(0).permutation(len(spans)))
    return fit_crf(spans["span"].to_pylist(), spans["lang"].to_pylist())


def identify_languages(
    docs: DataFrame, model: LanguageCrf, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, replacing any with the same names.

    ``spans`` lists runs of words with the same most likely language, as UTF-8 byte ranges.
    ``lang_pred`` is the language with the largest expected share of word bytes, with ties broken
    by name, and ``score`` is that share. A text that is null or has no letters gets ``und``, score
    0 and no spans. Predictions use only the text, untruncated; other columns pass through
    unchanged, including nulls.
    """
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict(texts: pa.Array) -> pa.Array:
        words = LetterWords(texts)
        marginals = model.marginals(words)
        lengths = words.ends - words.starts
        coverage = np.array(
            [reduce_segments(probs * lengths, words.offsets) for probs in marginals]
        )
        totals = coverage.sum(axis=0)
        return build_struct_array(
            lang_pred=names.take(
                np.where(totals > 0, coverage.argmax(axis=0), len(names) - 1)
            ),
            score=coverage.max(axis=0) / np.where(totals > 0, totals, 1),
            spans=_build_language_spans(words, marginals.argmax(axis=0), names),
        )

    # Intermediate arrays have one row per language, so use smaller batches for more languages.
    batch_bytes = BATCH_BYTES * 4 // max(len(model.languages), 4)
    return with_struct_fields(
        docs,
        batched_text_udf(predict, _RESULT_SCHEMA, batch_bytes)(
            F.make_valid_utf8(text_col)
        ),
    )


def _build_language_spans(
    words: LetterWords, labels: np.ndarray, names: pa.Array
) -> pa.Array:
    runs = run_offsets(words.text_of, labels)
    spans = build_struct_array(
        lang=names.take(labels[runs[:-1]]),
        start_byte=words.starts[runs[:-1]],
        end_byte=words.ends[runs[1:] - 1],
    )
    return build_list_array(spans, np.searchsorted(runs, words.offsets))


def _training_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Split each full text into spans and rank them in a random order seeded by the text."""
    rows = []
    for lang, text in zip(
        docs["lang"].to_pylist(), docs["text"].fill_null("").to_pylist()
    ):
        words, rng = text.split(), np.random.default_rng(zlib.crc32(text.encode()))
        offsets = lengths_to_offsets(rng.integers(1, _SPAN_WORDS + 1, len(words)))
        runs = [
            " ".join(words[a:b])
            for a, b in zip(offsets[offsets < len(words)], offsets[1:])
        ]
        spans = [
            run[start : start + _SPAN_CHARACTERS]
            for run in runs
            for start in range(0, len(run), _SPAN_CHARACTERS)
        ]
        ranks = rng.permutation(len(spans)).tolist()
        rows += [
            {"lang": lang, "span": span, "turn": rank}
            for span, rank in zip(spans, ranks)
        ]
    schema = pa.schema({"lang": pa.string(), "span": pa.string(), "turn": pa.int64()})
    return pa.RecordBatch.from_pylist(rows, schema)
