import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordertide.llm.components import connected_components
from ordertide.llm.count_tree import CountTree
from ordertide.llm.jaccard_join import (
    JoinLimits,
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from ordertide.llm.jaccard_tasks import Similarity
from ordertide.llm.tables import StagingTables
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_words,
    add_conflicting_columns,
    split_words,
)

SMALL_JOIN_LIMITS = JoinLimits(block_points=6, chunk_documents=7, common_shingles=20)


def shingle_set(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(rows, width, threshold_percent):
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    return {
        (min(a, b), max(a, b)): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def corpus():
    base_words = generate_words(1, 120)
    boilerplate = generate_words(2, 90)
    chain_words = generate_words(3, 400)
    long_doc_words = generate_words(4, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *["Three short WORDS", "three\nshort words", "three short", "ÉTÉ", "été"],
        # A large cluster with similarities above and below the threshold, and many exact duplicates.
        *[replace_random_words(base_words, seed % 6, seed) for seed in range(90)],
        # Texts dominated by shared boilerplate, but not enough to make them all near-duplicates.
        *[
            " ".join(boilerplate + generate_words(100 + seed, 4 + seed))
            for seed in range(25)
        ],
        # A chain of sliding windows in which only adjacent texts are similar.
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)],
        # Sharing 17 of 20 shingles puts a pair exactly at the threshold.
        *[" ".join(generate_words(5, 23)[:length]) for length in (23, 20, 16)],
        *[
            replace_random_words(long_doc_words, num_edits, num_edits)
            for num_edits in (0, 300, 3_000)
        ],
    ]
    ids = random.Random(0).sample(range(-50, 10**12), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize(
    "limits", [JoinLimits(), SMALL_JOIN_LIMITS], ids=["whole", "split"]
)
def test_components_match_brute_force(spark, corpus, limits):
    component_ids = find_connected_components(
        dict(corpus), brute_force_similar_pairs(corpus, 4, 85)
    )
    expected = [
        (doc_id, len(shingle_set(text, 4)), component_ids[doc_id])
        for doc_id, text in corpus
    ]
    result_df = similarity_components(
        create_documents_df(spark, corpus), 4, 0.85, limits
    )
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_similar_pairs_include_all_matches_between_distinct_shingle_sets(spark, corpus):
    canonical_ids = {
        shingle_set(text, 5): doc_id for doc_id, text in sorted(corpus, reverse=True)
    }
    expected = {
        pair: jaccard
        for pair, jaccard in brute_force_similar_pairs(corpus, 5, 80).items()
        if set(pair[: 1 if jaccard == 1 else 2]) <= set(canonical_ids.values())
    }
    actual = collect_rows(
        similar_pairs(create_documents_df(spark, corpus), limits=SMALL_JOIN_LIMITS)
    )
    assert sorted(actual) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text_a = " ".join(generate_words(1, 40))
    text_b = " ".join(generate_words(2, 40))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
        (5, ""),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "component_id", "node", "count"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row[:3] for row in collect_rows(deduped_df)), key=str) == [
        (1, text_a, "mine"),
        (4, None, "mine"),
        (5, "", "mine"),
        (None, text_a, "mine"),
    ]


def test_empty_table(spark):
    assert similarity_components(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 99])
def test_similar_sets_always_share_a_signature(percent):
    words = [f"w{i}" for i in range(700)]
    spans = [(0, size, size - -(-size * percent // 100)) for size in range(1, 700)]
    texts = [
        " ".join(words[start:end])
        for _, end, offset in spans
        if offset
        for start in (0, offset)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    signatures = [set() for _ in texts]
    for points in Similarity(1, Fraction(percent, 100)).points(
        [batch], np.arange(1 << 22)
    ):
        for point in points.to_pylist():
            signatures[point["node"]].update(point["signatures"])
    assert all(left & right for left, right in zip(signatures[::2], signatures[1::2]))


def test_count_tree_returns_exactly_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    counts = rng.poisson(3, (700, 8)).astype(np.uint8) + 1
    blocks = rng.integers(0, 3, 700)
    sizes = counts.sum(axis=1, dtype=int)
    overlap_bounds = np.minimum(counts[:, None], counts).sum(axis=2, dtype=int)
    is_candidate = (
        5 * overlap_bounds >= 4 * (sizes[:, None] + sizes - overlap_bounds)
    ) & (blocks[:, None] == blocks)
    tree = CountTree(np.arange(700), counts, sizes, blocks)
    pair_batches = tree.surviving_pairs(
        Fraction(4, 5), lambda left, _: np.ones(len(left), bool)
    )
    actual = sorted(
        sorted(pair) for batch in pair_batches for pair in np.transpose(batch).tolist()
    )
    assert actual == np.argwhere(np.triu(is_candidate, 1)).tolist() != []


def test_components_converge_when_edges_span_many_tasks(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(60)] + [
        (100, node) for node in range(101, 140)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    rng.shuffle(edges)
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with StagingTables(spark) as staging:
        result_df = connected_components(
            spark.createDataFrame(edges), staging, links_per_task=40
        )
        assert sorted(collect_rows(result_df)) == sorted(
            (a, b) for a, b in component_ids.items() if a != b
        )
