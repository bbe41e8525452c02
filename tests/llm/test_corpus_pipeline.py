from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from ordertide.llm.byte_pairs import BytePairCodec
from ordertide.llm.queries import ENCODING_RANKS
from ordertide.llm.tokenizer_files import tokenizer_path
from ordertide.sources.store import Table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    add_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, ["books", "web", None][i % 3], text and len(text) or None)
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "n_removed", "copies"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return docs_df


def run_pipeline_stages(spark, data_dir, docs_df):
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        Table(spark, f"{data_dir}/out", name).read()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    results = [df.collect() for df in stage_dfs]
    assert all(
        row.score == row.n_removed == row.copies == "mine" for row in results[-2]
    )
    return results


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    passage = " ".join(generate_words(999, 55))
    clean = {n: " ".join(generate_words(n, 100 + n)) for n in range(60)}
    # Synthetic text, deliberately corrupted for this test.
    corrupted = {n: "!! ".join(generate_words(n, 100)).upper() for n in range(100, 130)}
    duplicates = {200: clean[0], 201: replace_random_words(split_words(clean[1]), 1, 0)}
    with_passage = {
        n: " ".join([*generate_words(n, 80), passage, "end" * (n - 299)])
        for n in (300, 301)
    }
    labels = [(n, int(n in clean)) for n in [*clean, *corrupted] if n % 2]
    docs_df = write_tables(
        spark, tmp_path, (clean | corrupted | duplicates | with_passage).items(), labels
    )

    filtered, deduped, passages_removed, mixed, encoded = run_pipeline_stages(
        spark, tmp_path, docs_df
    )
    assert {row.doc_id for row in filtered} == {*clean, *duplicates, *with_passage}
    assert {row.doc_id for row in deduped} == {*clean, *with_passage}
    expected_texts = clean | {
        n: text.replace(passage + " ", "") for n, text in with_passage.items()
    }
    assert {row.doc_id: row.text for row in passages_removed} == expected_texts
    assert all(row.n_chars == len(row.text) for row in passages_removed)
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (passages_removed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    codec = BytePairCodec.from_file(tokenizer_path(ENCODING_RANKS))
    decoded = codec.decode(pa.array([row.token_ids for row in encoded])).to_pylist()
    assert decoded == [expected_texts[row.doc_id].encode() for row in encoded]

    # A rerun must skip stages whose output already exists.
    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        encoded
    )


def test_edge_case_rows_without_labels(spark, tmp_path):
    long_text = " ".join(generate_words(0, 50_000))
    repetitive_text = "echo " * 60
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, long_text),
        (50, long_text),
        (51, repetitive_text),
    ]
    docs_df = write_tables(spark, tmp_path, texts, [])
    filtered, deduped, passages_removed, mixed, encoded = run_pipeline_stages(
        spark, tmp_path, docs_df
    )
    assert len(filtered) == len(texts)
    assert Counter(row.doc_id for row in deduped) == Counter(set(dict(texts)) - {5})
    assert {row[:2] for row in passages_removed} == {row[:2] for row in deduped} - {
        (51, repetitive_text)
    }
    assert (
        mixed
        and all(split_words(row.text) for row in mixed)
        and len(encoded) == len(mixed)
    )


def test_empty_table(spark, tmp_path):
    assert (
        run_pipeline_stages(spark, tmp_path, write_tables(spark, tmp_path, [], []))
        == [[]] * 5
    )
