import numpy as np
import pyarrow as pa
import pytest

from ordertide.llm.boosting import fit_trees
from ordertide.llm.quality import fit_quality_model, score_quality
from ordertide.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def text_of(doc_id, num_words=None):
    """Generate clean text for even IDs and one of three kinds of corrupted text for odd IDs."""
    words = generate_words(doc_id, num_words or 30 + doc_id % 50)
    corrupted = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:3] * (len(words) // 3)),
    ]
    return corrupted[doc_id % 3] if doc_id % 2 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark, [(n, text_of(n)) for n in [*range(300), 0, 0]] + [(None, None)]
    )
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (0, 1),
        (None, 0),
        (2, None),
        (4, 7),
    ]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    return fit_quality_model(
        add_conflicting_columns(docs_df, "quality"), labels, max_training_rows=200
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    rows = [(n, text_of(n)) for n in range(1000, 1100)]
    rows += [(2, text_of(2, 100_000)), (3, text_of(2, 500) + " " + text_of(3, 100_000))]
    scored = (
        score_quality(create_documents_df(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert 190 < model.training_rows <= 200
    assert [score >= 0.7 for _, score in scored] == [
        doc_id % 2 == 0 for doc_id, _ in rows
    ]


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS]), "score"
    )
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:4] == [0] * 4 and scores[4] == scores[5]
    assert scores == [
        row.score for row in score_quality(docs_df.coalesce(1), model).collect()
    ]


def test_empty_documents_and_labels(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = fit_quality_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        score_quality(create_documents_df(spark, [(1, "any text")]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_quality(empty_df, untrained_model).collect() == []


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(pa.array(["Go go go on.\n42 #", None]))
    expected = {
        "bytes": 17,
        "words": 6,
        "digit_share": 2 / 17,
        "symbol_share": 1 / 17,
        "mean_word_bytes": 2,
        "sentences_per_word": 1 / 6,
        "distinct_word_share": 4 / 6,
        "top_word_share": 3 / 6,
        "doubled_word_share": 2 / 6,
        "repeated_2_gram_share": 1 / 6,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())


def test_trees_learn_xor_and_vectorized_prediction_matches_naive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.5)).astype(float)
    trees = fit_trees(rows[:2000], labels[:2000])
    probabilities = trees.probabilities(rows[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97
    for row, probability in zip(rows[2000:2020], probabilities):
        log_odds = trees.prior_log_odds
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))
