"""Helpers shared by both vector searches: vector validation, query batching and top-k merging."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.frames import union_by_name
from ordertide.llm.arrays import flatten_lists

QUERY_BLOCK_ROWS = 1024


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` (doubles), dropping null ids and null, zero or non-finite vectors."""
    df = vectors.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>)"
    )
    # Spark orders NaN above infinity.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    return df.filter(
        F.col("vec_id").isNotNull()
        & (F.size(F.array_compact("embedding")) == F.size("embedding"))
        & (min_value > float("-inf"))
        & (max_value < float("inf"))
        & ((min_value != 0) | (max_value != 0))
    )


def most_common_length(df: DataFrame, length: Column) -> tuple[int, int]:
    """Return the most common length (largest on ties) and its row count, or zeros if empty."""
    counts = df.groupBy(length.alias("length")).count()
    return tuple(counts.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return flatten_lists(lists)[0].reshape(len(lists), width)


def colocate_cells_and_probes(
    cells: DataFrame, probes: DataFrame, num_partitions: int
) -> DataFrame:
    """Partition by ``cell`` id, sorting each index cell's single row ahead of its probes.

    A join would duplicate megabytes of cell data for every query block. This way each cell is sent
    to Python once, and any number of query blocks can be streamed against it.
    """
    combined = union_by_name(cells, probes.withColumn("is_visit", F.lit(True)))
    partitioned = combined.repartitionById(
        num_partitions, F.col("cell") % num_partitions
    )
    return partitioned.sortWithinPartitions("cell", F.asc_nulls_first("is_visit"))


def top_k_per_query(matches: DataFrame, nearest_first: Column, k: int) -> DataFrame:
    """Return the top ``k`` matches per ``query_id`` with their ``rank``; smaller ids win ties.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per query.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(nearest_first, "vec_id")
    )
    other_cols = [name for name in matches.columns if name != "query_id"]
    return matches.select("query_id", rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= k
    )
