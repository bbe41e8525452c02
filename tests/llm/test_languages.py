from itertools import pairwise, product

import numpy as np
import pytest

from ordertide.llm.chain import ChainPosterior
from ordertide.llm.languages import fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, lang string, text string"

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka lo mi ru ta an",
    "bb": "sch ung ei ber ta an",
    "cc": "é ou çi ère ta an",
}


def generate_text(lang, seed, num_words):
    return " ".join(generate_words(seed, num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 200 + ["bb", "cc"] * 20
    rows = [(n, lang, generate_text(lang, n, 80)) for n, lang in enumerate(langs)]
    rows += [(None, "aa", text) for text in EDGE_CASE_TEXTS] + [
        (0, None, "no language"),
        rows[0],
    ]
    return fit_language_model(
        spark.createDataFrame(rows, SCHEMA), documents_per_language=40
    )


def test_identifies_language_of_unseen_texts(spark, model):
    langs = list(SYLLABLES) * 30
    docs_df = create_documents_df(
        spark, [(n, generate_text(lang, 1000 + n, 6)) for n, lang in enumerate(langs)]
    )
    assert [
        row.lang_pred for row in identify_languages(docs_df, model).collect()
    ] == langs
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_locates_language_switches_and_predicts_dominant_language(spark, model):
    segments = [("cc", 300), ("aa", 12), ("bb", 50_000)]
    texts = [generate_text(lang, 5000, num_words) for lang, num_words in segments]
    row = identify_languages(
        create_documents_df(spark, [(1, " ".join(texts))]), model
    ).first()
    assert row.lang_pred == "bb" and 0.95 < row.score < 1
    assert [span.lang for span in row.spans[:3]] == ["cc", "aa", "bb"]
    assert row.spans[1].start_byte == pytest.approx(len(texts[0].encode()), abs=12)
    assert row.spans[-1].end_byte == len(row.text.encode())


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3 = 15 — 🙂", "x", "語", "語"]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "score", "spans"
    )
    rows = identify_languages(docs_df, model).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:4]] == [
        ("und", 0.0, [])
    ] * 4
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[4:])
    assert rows[-1] == rows[-2]


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    untrained_model = fit_language_model(empty_df)
    prediction = identify_languages(
        create_documents_df(spark, [(1, "any text")]), untrained_model
    ).first()
    assert prediction.lang_pred == "und"
    assert identify_languages(empty_df, untrained_model).collect() == []


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 5))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=5):
        weight = np.exp(
            scores[labels, range(5)].sum() + transitions[labels[:-1], labels[1:]].sum()
        )
        marginals[labels, range(5)] += weight
        for transition in pairwise(labels):
            transition_counts[transition] += weight
    total = marginals[:, 0].sum()
    # Repeat the sequence 40 times so that it crosses several lane boundaries.
    posterior = ChainPosterior(
        np.tile(scores, 40), transitions, np.arange(200) % 5 == 0
    )
    assert posterior.marginals() == pytest.approx(
        np.tile(marginals / total, 40), abs=1e-5
    )
    assert posterior.expected_transitions() == pytest.approx(
        40 * transition_counts / total, rel=1e-4
    )


def test_evidence_propagates_across_lanes():
    scores = np.zeros((2, 1000))
    scores[1, 0] = 30
    posterior = ChainPosterior(
        scores, np.log([[999, 1], [1, 999]]), np.arange(1000) == 0
    )
    assert posterior.marginals()[1] == pytest.approx(
        0.5 + 0.5 * 0.998 ** np.arange(1000), abs=1e-3
    )
