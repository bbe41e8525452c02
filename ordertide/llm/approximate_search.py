"""Approximate maximum inner product search using an IVF index and adaptive dimension sampling.

K-means is trained on a bounded sample, and each vector is assigned to one inverted list. Lists are
split into cells of bounded size to handle skew. Query blocks are streamed against the cells of the
lists they probe in two passes: the first scans the top few lists, and its k-th best score lets the
second prune most candidates in the remaining lists early.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import lengths_to_offsets
from ordertide.llm.dimension_scan import DimensionScan, Vectors
from ordertide.llm.neighbours import (
    QUERY_BLOCK_ROWS,
    top_k_per_query,
    most_common_length,
    colocate_cells_and_probes,
    lists_to_matrix,
    filter_valid_vectors,
)
from ordertide.llm.tables import StagingTables, bounded_sample

MAX_TRAINING_VECTORS = 20_000
CALIBRATION_QUERIES = 200
# A cell uses 12 bytes per vector component.
CELL_COMPONENTS = 1 << 20

_KMEANS_ROUNDS = 8
_TRAINING_VECTORS_PER_LIST = 20
_CELL_SCHEMA = (
    "list_no int, cell int, ids binary, originals binary, blocks array<binary>"
)
_PROBE_SCHEMA = "cells array<int>, query_ids binary, queries binary, floors binary"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: checkpointed vector cells and the metadata needed to select and scan them."""

    cells: DataFrame
    scan: DimensionScan
    centroids: np.ndarray
    list_sizes: np.ndarray
    # Index of each inverted list's first cell, followed by the total cell count.
    cell_offsets: np.ndarray

    @property
    def task_count(self) -> int:
        """Number of tasks per scan: about one per full cell, and at least the default parallelism."""
        full_cells = (
            int(self.list_sizes.sum()) * self.centroids.shape[1] // CELL_COMPONENTS
        )
        return max(full_cells, self.cells.sparkSession.sparkContext.defaultParallelism)

    def searchable(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries whose dimension matches the index."""
        return filter_valid_vectors(queries).filter(
            F.size("embedding") == self.centroids.shape[1]
        )


def build_index(
    vectors_df: DataFrame,
    max_training_vectors: int = MAX_TRAINING_VECTORS,
    significance: float = 0.002,
    cell_components: int = CELL_COMPONENTS,
    seed: int = 0,
) -> VectorIndex:
    """Index ``vec_id, embedding`` rows, collecting at most ``max_training_vectors`` to the driver.

    Rows are skipped if the id is null, or the vector is null, zero, has a null or non-finite
    component, or differs from the most common length. Other columns are not read. The index may
    be empty.
    """
    valid_df = filter_valid_vectors(vectors_df)
    dimension, count = most_common_length(valid_df, F.size("embedding"))
    valid_df = valid_df.filter(F.size("embedding") == dimension)
    sample = bounded_sample(valid_df, max_training_vectors, "vec_id", count).toArrow()
    num_lists = max(
        min(int(count**0.5 / 4), len(sample) // _TRAINING_VECTORS_PER_LIST), 1
    )
    centroids = _k_means(lists_to_matrix(sample["embedding"], dimension), num_lists)
    scan = DimensionScan(dimension, significance, seed)

    def assign_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(lists_to_matrix(embeddings, dimension), centroids),
            pa.int32(),
        )

    def pack_cell(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cell = scan.prepare(
            rows["vec_id"].to_numpy(), lists_to_matrix(rows["embedding"], dimension)
        )
        fields = {"ids": cell.ids.tobytes(), "originals": cell.originals.tobytes()}
        blocks = [block.tobytes() for block in cell.blocks]
        key_fields = {"list_no": key[0], "cell": key[1]}
        return pa.Table.from_pylist([{**key_fields, **fields, "blocks": blocks}])

    with StagingTables(vectors_df.sparkSession) as staging:
        deduplicated_df = _deduplicate_by_id(valid_df)
        list_no = F.arrow_udf(assign_list, "int")("embedding")
        assigned_df = staging.stage(deduplicated_df.withColumn("list_no", list_no))
        list_counts = assigned_df.groupBy("list_no").count().toArrow()
        sizes = np.zeros(len(centroids), int)
        sizes[list_counts["list_no"].to_numpy()] = list_counts["count"].to_numpy()
        cells_per_list = np.ceil(sizes * dimension / cell_components).astype(np.int32)
        offsets = lengths_to_offsets(cells_per_list).astype(np.int32)
        salt = F.pmod(
            F.xxhash64("vec_id"), F.get(F.lit(cells_per_list), "list_no")
        ).cast("int")
        salted_df = assigned_df.withColumn(
            "cell", F.get(F.lit(offsets), "list_no") + salt
        )
        cells_df = salted_df.groupBy("list_no", "cell").applyInArrow(
            pack_cell, _CELL_SCHEMA
        )
        return VectorIndex(staging.keep(cells_df), scan, centroids, sizes, offsets)


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` in its probed lists.

    Scores are exact double-precision inner products, with ties broken by the smaller id. A query
    never matches its own id. More than ``probes`` lists are probed if they hold too few rows, so
    each query gets ``k`` matches unless the index has fewer. Invalid queries get none. Queries and
    indexed rows are both deduplicated by id, keeping the greatest vector.
    """
    if k < 1 or probes < 1:
        raise ValueError("k and probes must be at least 1")
    initial_probes = -(-probes // 8)
    with StagingTables(queries.sparkSession) as staging:
        valid_df = staging.stage(
            _deduplicate_by_id(index.searchable(queries)).toDF("query_id", "embedding")
        )
        scan_cells = partial(
            _scan_probed_cells, index, k, valid_df.count() // QUERY_BLOCK_ROWS + 1
        )
        initial_df = scan_cells(
            valid_df.withColumn("floor", F.lit(None).cast("double")),
            None,
            initial_probes,
        )
        initial_df = staging.stage(top_k_per_query(initial_df, F.desc("score"), k))
        min_scores_df = initial_df.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        remaining_df = scan_cells(
            valid_df.join(min_scores_df, "query_id", "left"), initial_probes, probes
        )
        return staging.keep(
            top_k_per_query(
                initial_df.drop("rank").union(remaining_df), F.desc("score"), k
            )
        )


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int = CALIBRATION_QUERIES,
) -> int:
    """Estimate the minimum number of probes needed to reach the target ``recall`` at ``k``.

    Ground truth comes from a brute-force search of the whole index for up to ``max_queries``
    sampled queries.
    """
    valid_df = index.searchable(queries)
    sample = bounded_sample(valid_df, max_queries, "vec_id", valid_df.count()).toArrow()
    ids = sample["vec_id"].to_numpy()
    vectors = lists_to_matrix(sample["embedding"], index.centroids.shape[1])

    def search_brute_force(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            cell = _unpack_cell(row)
            scores = np.where(
                ids[:, None] == cell.ids, -np.inf, vectors @ cell.originals.T
            )
            top_k = np.argsort(-scores)[:, :k]
            query_idx = np.arange(len(ids)).repeat(top_k.shape[1])
            match_idx = top_k.ravel()
            columns = {
                "query_id": query_idx,
                "vec_id": cell.ids[match_idx],
                "score": scores[query_idx, match_idx],
            }
            yield pa.record_batch(
                {**columns, "list_no": np.full(len(match_idx), row["list_no"])}
            )

    matches_df = index.cells.mapInArrow(
        search_brute_force, f"{_MATCH_SCHEMA}, list_no bigint"
    )
    ground_truth = top_k_per_query(matches_df, F.desc("score"), k).toArrow()
    if not len(ground_truth):
        return 1
    probe_ranks = np.argsort(_probing_order(vectors, index.centroids))
    required_probes = (
        probe_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["list_no"].to_numpy()
        ]
        + 1
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _deduplicate_by_id(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _scan_probed_cells(
    index: VectorIndex,
    k: int,
    blocks: int,
    queries: DataFrame,
    done: int | None,
    probes: int,
) -> DataFrame:
    """Return the top matches per cell of each query's probed lists, skipping the first ``done``."""
    scan = index.scan
    centroids = index.centroids
    sizes = index.list_sizes
    offsets = index.cell_offsets

    def build_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = lists_to_matrix(batch["embedding"], centroids.shape[1])
            order = _probing_order(vectors, centroids)
            needs_more_rows = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
            probe_rank = np.arange(len(centroids))
            should_probe = needs_more_rows | (probe_rank < probes)
            if done:
                should_probe &= ~needs_more_rows & (probe_rank >= done)
            probe_mask = np.take_along_axis(should_probe, np.argsort(order), axis=1) & (
                sizes > 0
            )
            min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
            ids = batch["query_id"].to_numpy()
            fields = {"query_ids": ids, "queries": vectors, "floors": min_scores}
            for list_no in np.flatnonzero(probe_mask.any(axis=0)):
                query_mask = probe_mask[:, list_no]
                packed = {
                    name: [values[query_mask].tobytes()]
                    for name, values in fields.items()
                }
                cells = np.arange(
                    offsets[list_no], offsets[list_no + 1], dtype=np.int32
                )
                yield pa.record_batch({"cells": [cells], **packed})

    def find_matches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            if not row["is_visit"]:
                cell = _unpack_cell(row)
                continue
            ids = np.frombuffer(row["query_ids"], np.int64)
            query_vectors = scan.prepare(
                ids, np.frombuffer(row["queries"]).reshape(len(ids), -1)
            )
            matches = scan.search(query_vectors, np.frombuffer(row["floors"]), cell, k)
            yield pa.record_batch(list(matches), ["query_id", "vec_id", "score"])

    list_probes_df = queries.repartition(blocks).mapInArrow(build_probes, _PROBE_SCHEMA)
    cell_probes_df = list_probes_df.withColumn("cell", F.explode("cells")).drop("cells")
    return colocate_cells_and_probes(
        index.cells, cell_probes_df, index.task_count
    ).mapInArrow(find_matches, _MATCH_SCHEMA)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _unpack_cell(cell: dict) -> Vectors:
    ids = np.frombuffer(cell["ids"], np.int64)
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1)
        for block in cell["blocks"]
    ]
    return Vectors(ids, np.frombuffer(cell["originals"]).reshape(len(ids), -1), blocks)


def _probing_order(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Unlike matmul, einsum rounds a query's scores identically regardless of its batch.
    return np.argsort(-np.einsum("qd,ld->ql", vectors, centroids), kind="stable")


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first rows of an already shuffled sample."""
    centroids = sample[:num_clusters].copy()
    for _ in range(_KMEANS_ROUNDS if len(sample) else 0):
        assignments = _nearest_centroids(sample, centroids)
        for cluster in np.unique(assignments):
            centroids[cluster] = sample[assignments == cluster].mean(axis=0)
    return centroids
