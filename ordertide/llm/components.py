"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.tables import StagingTables

EDGE_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 1_000_000


class DisjointSets:
    """Vectorised union-find over the rows of one batch. Rows with equal ids start in the same set."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._slot_of = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def are_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that are in different sets."""
        return self._roots[self._slot_of[left]] != self._roots[self._slot_of[right]]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of rows."""
        while (is_disconnected := self.are_apart(left, right)).any():
            left = left[is_disconnected]
            right = right[is_disconnected]
            pair_roots = self._roots[self._slot_of[[left, right]]]
            np.minimum.at(self._roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each id to the smallest id in its set, excluding self-loops."""
        root_ids = self._ids[self._roots]
        return pa.record_batch({"node": self._ids, "other": root_ids}).filter(
            root_ids != self._ids
        )


def connected_components(
    edges_df: DataFrame, staging: StagingTables, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-root ``node`` with the smallest id it can reach, as ``component``.

    Each iteration contracts bounded batches of edges into star graphs, then applies pointer
    jumping. The edge count never grows, and long paths halve in length with each iteration.
    """
    contract = partial(_contract_edges, links_per_task=links_per_task)
    while True:
        edges_df = staging.stage(edges_df.toDF("node", "other"))
        num_tasks = edges_df.count() // links_per_task + 1
        stars_df = staging.stage(
            edges_df.coalesce(num_tasks).mapInArrow(contract, EDGE_SCHEMA)
        )
        if num_tasks == 1 or _are_disjoint(stars_df):
            return stars_df.withColumnRenamed("other", "component")
        edges_df = _jump_pointers(
            stars_df,
            staging.stage(stars_df.groupBy("node").agg(F.min("other").alias("own"))),
        )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], links_per_task: int
) -> Iterator[pa.RecordBatch]:
    for edges in _rebatch(batches, links_per_task):
        sets = DisjointSets(
            np.concatenate([column.to_numpy() for column in edges.columns])
        )
        sets.join(*np.arange(2 * len(edges)).reshape(2, -1))
        yield sets.links()


def _rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles_df = stars_df.selectExpr(
        "stack(2, node, 1, 0, other, 0, 1) AS (id, is_child, is_parent)"
    )
    role_counts_df = roles_df.groupBy("id").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("ties")
    )
    return role_counts_df.filter("ties > 1").isEmpty()


def _jump_pointers(stars_df: DataFrame, min_parents_df: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and connect its other parents to its smallest parent."""
    grandparents_df = min_parents_df.toDF("other", "up")
    joined_df = stars_df.join(min_parents_df, "node").join(
        grandparents_df, "other", "left"
    )
    edges_df = joined_df.select(
        F.when(F.col("other") == F.col("own"), F.col("node"))
        .otherwise(F.col("own"))
        .alias("node"),
        F.coalesce("up", "other").alias("other"),
    )
    return edges_df.filter("node != other").distinct()
