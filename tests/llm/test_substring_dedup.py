from collections import Counter

import pytest

from ordertide.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
    split_words,
)


def brute_force_duplicate_positions(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*[words[offset:] for offset in range(window)]))
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return {
        text: {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        for text, ngrams in zip(texts, ngrams_by_doc)
    }


def make_rows_with_duplicates(window):
    texts = [
        *EDGE_CASE_TEXTS,
        "again " * window,
        "more " * (window + 1),
        "tick tock " * window,
    ]
    for shift in range(40):
        # Duplicate passages of exactly the window size and one word shorter, at every relative offset.
        for length in (window, window - 1):
            passage = [f"p{shift}-{length}-{i}" for i in range(length)]
            texts.append(" ".join(generate_words(shift, shift % 3) + passage))
            texts.append(
                "\n".join(generate_words(length + shift, 2 * shift) + passage + ["end"])
            )
    long_doc_words = generate_words(1000, 40_000)
    shared_passage = generate_words(1001, window + 9)
    texts.append(" ".join(long_doc_words + long_doc_words[20_001 : 20_001 + window]))
    texts += [
        " ".join(generate_words(2000 + seed, seed) + shared_passage)
        for seed in range(60)
    ]
    duplicate_text = " ".join(generate_words(3000, 60))
    unique_text = " ".join(generate_words(3001, 60))
    return [
        *enumerate(texts),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, unique_text),
        (None, texts[-1]),
    ]


@pytest.mark.parametrize("window", [1, 12, 35, 50])
def test_removed_words_match_brute_force(spark, window):
    rows = make_rows_with_duplicates(window)
    positions_by_text = brute_force_duplicate_positions(
        [text for _, text in rows], window
    )
    docs_df = create_documents_df(spark, rows)
    cleaned_rows = remove_repeated_passages(
        docs_df.withColumn("original", docs_df.text), window
    ).collect()
    assert Counter((row.doc_id, row.original) for row in cleaned_rows) == Counter(rows)
    for row in cleaned_rows:
        words, duplicate_positions = (
            split_words(row.original),
            positions_by_text[row.original],
        )
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert {
            pos for span in row.removed_spans for pos in range(*span)
        } == duplicate_positions
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        assert duplicate_positions or row.text == row.original


def test_preserves_whitespace_and_passthrough_columns(spark):
    rows = [(1, " Keep\tthis  a b c \nand this\n"), (2, "a\nb\nc"), (3, "A b c")]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "marks", "fields", "text_tag", "n_words"
    )
    cleaned_rows = (
        remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned_rows] == [
        " Keep\tthis  and this\n",
        "",
        "A b c",
    ]
    assert [row.n_words for row in cleaned_rows] == [7, 3, 3]
    assert {
        (row.marks, row.fields, row.text_tag, row["odd.name"]) for row in cleaned_rows
    } == {("mine",) * 4}


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
