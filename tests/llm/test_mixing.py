from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordertide.llm import mixing
from ordertide.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    add_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, source string, text string"


def make_source_rows(source, first_id, num_docs, words_per_doc):
    return [
        (first_id + n, source, " ".join(generate_words(first_id + n, words_per_doc)))
        for n in range(num_docs)
    ]


def group_by_source(mixed_df):
    groups = defaultdict(list)
    for row in mixed_df.collect():
        groups[row.source].append(row)
    return groups


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(
    spark, monkeypatch
):
    # Weights are assigned in code point order: B 3, a 1, é 2, null 3. Of the 1.5 * 6,000 word budget,
    # B is capped at 200 and then null at 1,800, leaving 7,000 to split 1:2.
    rows = make_source_rows("B", 0, 10, 10) + make_source_rows("a", 100, 250, 10)
    rows += make_source_rows("é", 1000, 125, 20) + make_source_rows(None, 2000, 90, 10)
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "plan", "measured", "rank"
    )
    mixed_df = mixing.mix_sources(docs_df, (3, 1, 2), budget_share=1.5)
    groups = group_by_source(mixed_df)
    targets = {source: group[0].target for source, group in groups.items()}
    assert targets == pytest.approx(
        {"B": 200, "a": 7000 / 3, "é": 14000 / 3, None: 1800}
    )
    sampled_words = {
        source: sum(row.size * row.copies for row in group)
        for source, group in groups.items()
    }
    assert sampled_words == {"B": 200, "a": 2330, "é": 4660, None: 1800}
    assert {row.copies for row in groups["a"]} == {0, 1}
    assert {row.copies for row in groups["é"]} == {1, 2}
    assert {(row.plan, row.measured, row.rank) for row in groups["B"]} == {
        ("mine",) * 3
    }
    assert mixing.repeat_rows(mixed_df).agg(F.sum("size")).first()[0] == sum(
        sampled_words.values()
    )

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rerun_df = mixing.mix_sources(docs_df.repartition(7), (3, 1, 2), budget_share=1.5)
    assert sorted(rerun_df.collect()) == sorted(
        row for group in groups.values() for row in group
    )


def test_inclusion_odds_are_proportional_to_preference(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'web' AS source", "'same text' AS text"
    )
    preference = F.when(F.col("doc_id") % 2 == 0, 9).otherwise(1)
    mixed_df = mixing.mix_sources(
        docs_df, {"web": 1}, budget_share=0.5, preference=preference
    )
    inclusion_rates = dict(
        mixed_df.groupBy(F.col("doc_id") % 2).agg(F.avg("copies")).collect()
    )
    # Odds of 3 and 1/3 give an odds ratio of 9 and a mean inclusion probability of 0.5.
    assert inclusion_rates == pytest.approx({0: 0.75, 1: 0.25}, abs=0.025)
    assert inclusion_rates[0] + inclusion_rates[1] == pytest.approx(1)


def test_edge_case_rows_and_unlisted_sources(spark):
    rows = [(None, "odd", text) for text in EDGE_CASE_TEXTS] + [(1, "twice", "a b")] * 2
    rows += [
        (2, "wordless", " "),
        (3, "unlisted", "a b c"),
        (4, "long", "word " * 200_000),
    ]
    weights = {"odd": 1, "twice": 1, "wordless": 5, "long": 1, "absent": 4}
    groups = group_by_source(
        mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights, 5.0, 3)
    )
    assert sum(map(len, groups.values())) == len(rows)
    for source, group in groups.items():
        assert [row.size for row in group] == [
            len(split_words(row.text)) for row in group
        ]
        assert all(
            row.copies == (3 if row.size and source in weights else 0) for row in group
        )


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), (1,)).collect() == []
