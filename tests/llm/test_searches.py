from collections import Counter

import numpy as np
import pytest

from ordertide.llm.approximate_search import build_index, probes_for_recall, search
from ordertide.llm.dimension_scan import DimensionScan
from ordertide.llm.hamming_search import MultiIndex, nearest_codes, sign_codes
from tests.compare import collect_rows
from tests.llm.corpora import add_conflicting_columns

NAN, INFINITY = float("nan"), float("inf")


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return add_conflicting_columns(df, "query_id", "rank", "score", "list_no", "code")


def brute_force_dot_product_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        for rank, neighbour_id in enumerate(neighbour_ids[:k], 1):
            yield query_id, rank, neighbour_id, scores[neighbour_id]


def brute_force_hamming_top_k(codes, query_ids, k):
    for query_id in query_ids:
        distances = np.bitwise_count(codes ^ codes[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ]
        for rank, neighbour_id in enumerate(neighbour_ids[:k], 1):
            yield query_id, rank, neighbour_id, distances[neighbour_id]


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 40))[rng.integers(0, 30, 3000)]
    vectors = (centres + rng.normal(size=(3000, 40))) * rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, max_training_vectors=1000, cell_components=8000)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    probes = probes_for_recall(index, queries_df, k=10, recall=0.97)
    actual = collect_rows(search(index, queries_df, k=10, probes=probes))
    expected = list(brute_force_dot_product_top_k(vectors, range(0, 3000, 10), 10))
    assert probes < len(index.centroids) and np.diff(index.cell_offsets).max() > 4
    assert index.list_sizes.sum() == 3000
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) > 0.93 * len(expected)
    assert all(score == (vectors[a] * vectors[b]).sum() for a, _, b, score in actual)


def test_invalid_vectors_ties_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [NAN, 1.0],
        [1.0, -INFINITY],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id = 1 OR vec_id > 9"),
        k=5,
        probes=1,
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    expected_codes = {1: b"\x80", 2: b"\x80", 3: b"\xc0", 4: b"\0", 16: b"\xe0"}
    assert dict(collect_rows(sign_codes(vectors_df))) == expected_codes


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    index = build_index(empty_df)
    codes_df = sign_codes(empty_df)
    assert (
        search(index, empty_df, 3, probes_for_recall(index, empty_df, 3, 0.9)).collect()
        == []
    )
    assert nearest_codes(codes_df, codes_df, k=3).collect() == []


def test_scan_prunes_distant_candidates_before_last_block():
    rng = np.random.default_rng(0)
    scan = DimensionScan(128, significance=0.002, seed=0)
    vectors = rng.normal(size=(400, 128))
    queries = scan.prepare(np.arange(400), vectors + 0.3 * rng.normal(size=(400, 128)))
    candidates = scan.prepare(np.arange(400), vectors)
    radii = np.full((400, 400), 0.2, np.float32)
    query_idx, candidate_idx = scan.survivors(
        queries.blocks[:2], candidates.blocks[:2], radii
    )
    assert (query_idx == candidate_idx).sum() == 400 and (
        query_idx != candidate_idx
    ).sum() < 40


@pytest.mark.parametrize(
    ("rows", "width", "k"), [(1, 8, 3), (5, 1, 9), (900, 8, 10), (300, 19, 4)]
)
def test_multi_index_matches_brute_force(rows, width, k):
    codes = np.random.default_rng(rows).integers(0, 256, (rows, width), np.uint8)
    codes[::3] = codes[0]
    actual = MultiIndex(np.arange(rows), codes, k).search(np.arange(rows), codes)
    top_k = brute_force_hamming_top_k(codes, range(rows), k)
    expected = [
        (query_id, neighbour_id, distance)
        for query_id, _, neighbour_id, distance in top_k
    ]
    assert list(zip(*actual)) == expected


def test_max_distance_filters_results_and_stops_search_early(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (900, 4), np.uint8)
    ids = np.arange(900)
    index = MultiIndex(ids, codes, 5)
    max_distances = ids % 8
    calls = []
    get_candidates = index._candidates
    monkeypatch.setattr(
        index, "_candidates", lambda *args: calls.append(args) or get_candidates(*args)
    )
    actual = list(zip(*index.search(ids, codes, max_distances)))
    top_k = brute_force_hamming_top_k(codes, ids, 5)
    assert actual == [
        (query_id, neighbour_id, distance)
        for query_id, _, neighbour_id, distance in top_k
        if distance <= query_id % 8
    ]
    assert actual and len(calls) == 8


def test_sharded_search_matches_brute_force_with_edge_case_rows(spark):
    codes = np.random.default_rng(0).integers(0, 256, (1500, 4), np.uint8)
    codes[::3] = codes[0]
    rows = list(enumerate(map(bytes, codes)))
    rows += [rows[50], (None, bytes(4)), (2000, None), (2050, b""), (2100, bytes(5))]
    codes_df = add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, code binary"), "distance"
    )
    result_df = nearest_codes(
        codes_df, codes_df.filter("vec_id % 50 = 0"), k=7, shard_rows=200
    )
    assert sorted(collect_rows(result_df)) == list(
        brute_force_hamming_top_k(codes, range(0, 1500, 50), 7)
    )


def test_sharded_search_handles_empty_shards_and_completes_partial_top_k(spark):
    codes = np.random.default_rng(1).integers(0, 4, (9, 1), np.uint8)
    codes_df = spark.createDataFrame(
        list(enumerate(map(bytes, codes))), "vec_id bigint, code binary"
    )
    result_df = nearest_codes(codes_df, codes_df, k=6, shard_rows=1)
    assert sorted(collect_rows(result_df)) == list(
        brute_force_hamming_top_k(codes, range(9), 6)
    )
