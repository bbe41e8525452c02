"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Codes are split into ``m`` segments, each with its own hash table. Step ``r`` of a search probes
table ``r mod m`` for keys that differ from the query's in exactly ``r div m`` bits. Any code not
found by then differs in more than ``r`` bits, so a query terminates as soon as its k-th verified
distance is at most ``r``.

Codes are hash-partitioned by id into shards of bounded size, which avoids skew even if one code
dominates. Each query block is searched against the shards in waves of increasing size. A query's
k-th distance from earlier waves is an upper bound for later ones, so in most shards the search
radius is close to what a search of the whole table would need.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    slices_by_weight,
    build_string_array,
    flatten_lists,
)
from ordertide.llm.neighbours import (
    QUERY_BLOCK_ROWS,
    top_k_per_query,
    most_common_length,
    colocate_cells_and_probes,
    filter_valid_vectors,
)
from ordertide.llm.tables import StagingTables

SHARD_ROWS = 1 << 18
# Shards may shrink to this size to use cores that would otherwise be idle.
_MIN_SHARD_ROWS = 1 << 12
# Growth factor for the total number of shards searched after each wave.
_WAVE_GROWTH = 8

# Number of bucket lookups, or 64-bit words of candidate codes, held in memory at a time.
_STEP = 1 << 20

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, distance int"


class MultiIndex:
    """Per-segment hash tables for one shard, supporting searches for up to ``k`` neighbours.

    Each code is a row of bytes. Ids must be unique.
    """

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        words = _as_uint64_words(codes)
        order = np.lexsort((ids, *words.T))
        # Keep at most k + 1 rows per code: ties go to smaller ids and a query excludes only itself.
        rows = order[positions_in_runs(*words[order].T) <= k]
        rows = rows[np.argsort(ids[rows])]
        self._k = k
        self._ids = ids[rows]
        self._words = words[rows]
        self._bits = 8 * codes.shape[1]
        segment_count = -(-self._bits // max(len(rows).bit_length(), 4))
        self._segments = np.array_split(np.arange(self._bits), segment_count)
        self._tables = [
            (
                np.argsort(keys),
                lengths_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
            )
            for keys, segment in zip(self._keys(codes[rows]), self._segments)
        ]

    def search(
        self,
        ids: np.ndarray,
        codes: np.ndarray,
        max_distances: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, neighbour ids and distances for each query's ``k`` nearest neighbours.

        A query never matches its own id. ``max_distances`` caps each query's search radius.
        """
        words = _as_uint64_words(codes)
        keys = self._keys(codes)
        # Encode each match as a single integer that sorts by query, then distance, then id.
        shape = (len(ids), self._bits + 1, len(self._ids))
        top_k = np.zeros(0, int)
        kth_distances = np.full(len(ids), self._bits)
        if max_distances is not None:
            kth_distances = np.minimum(kth_distances, max_distances)
        for step in range(self._bits + 1):
            active_queries = np.flatnonzero(kth_distances >= step)
            if not len(active_queries):
                break
            radius, segment = divmod(step, len(self._segments))
            for query, row in self._candidates(
                segment, radius, keys[segment], active_queries
            ):
                distances = np.bitwise_count(words[query] ^ self._words[row]).sum(
                    axis=1, dtype=int
                )
                is_match = (distances <= kth_distances[query]) & (
                    ids[query] != self._ids[row]
                )
                match_coords = (query[is_match], distances[is_match], row[is_match])
                matches = np.ravel_multi_index(match_coords, shape)
                top_k = np.unique(np.append(top_k, matches))
                query, distances, _ = np.unravel_index(top_k, shape)
                ranks = positions_in_runs(query)
                kth_distances[query[ranks == self._k - 1]] = distances[
                    ranks == self._k - 1
                ]
                top_k = top_k[ranks < self._k]
        query, distances, row = np.unravel_index(top_k, shape)
        return ids[query], self._ids[row], distances.astype(np.int32)

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes, axis=1)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for segment in self._segments
        ]

    def _candidates(
        self, segment: int, radius: int, keys: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, row) index pairs whose segment keys differ in exactly ``radius`` bits."""
        rows, offsets = self._tables[segment]
        masks = np.flatnonzero(np.bitwise_count(np.arange(len(offsets) - 1)) == radius)
        for batch in np.array_split(queries, len(queries) * len(masks) // _STEP + 1):
            buckets = (keys[batch, None] ^ masks).ravel()
            query_idx = batch.repeat(len(masks))
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - offsets[buckets]
            for part in slices_by_weight(sizes, _STEP // self._words.shape[1]):
                yield query_idx[part].repeat(sizes[part]), rows[
                    concat_ranges(starts[part], sizes[part])
                ]


def sign_codes(vectors: DataFrame) -> DataFrame:
    """Quantise valid vectors to ``vec_id, code``, with one bit per component, set if positive."""

    def pack_sign_bits(embeddings: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(embeddings)
        byte_offsets = lengths_to_offsets(-(-np.diff(offsets) // 8))
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))] = values > 0
        return build_string_array(np.packbits(bits), byte_offsets).cast(pa.binary())

    code = F.arrow_udf(pack_sign_bits, "binary")("embedding")
    return filter_valid_vectors(vectors).select("vec_id", code.alias("code"))


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours by Hamming distance.

    Both inputs need ``vec_id`` and a binary ``code``; other columns are ignored. The result has
    ``query_id, rank, vec_id, distance``. A query never matches its own id, and matches all other
    ids if there are fewer than ``k``. Ties go to the smaller id.

    Rows are dropped if the id is null, or if the code is null, empty or not of the most common
    length in ``codes``. Duplicate ids keep the greatest code. An empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cores = codes.sparkSession.sparkContext.defaultParallelism
    with StagingTables(codes.sparkSession) as staging:
        stored = staging.stage(_deduplicate_by_id(codes))
        code_length, row_count = most_common_length(stored, F.length("code"))
        has_valid_length = F.length("code") == code_length
        num_shards = max(
            row_count // shard_rows + 1, min(cores, row_count // _MIN_SHARD_ROWS)
        )
        stored = stored.filter(has_valid_length).withColumn(
            "cell", _hash_bucket(num_shards)
        )
        valid_queries = staging.stage(
            _deduplicate_by_id(queries).filter(has_valid_length)
        )
        search = partial(
            _search_shards, stored, k, valid_queries.count() // QUERY_BLOCK_ROWS + 1
        )
        max_distance, num_searched = F.lit(8 * code_length), min(num_shards, cores)
        matches = search(
            valid_queries.withColumn("ceiling", max_distance), range(num_searched)
        )
        while num_searched < num_shards:
            top_k = staging.stage(top_k_per_query(matches, F.col("distance"), k))
            kth = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "distance"
            )
            upper_bound = F.coalesce("distance", max_distance)
            bounded = valid_queries.join(kth, "vec_id", "left").withColumn(
                "ceiling", upper_bound
            )
            wave = range(num_searched, min(num_searched * _WAVE_GROWTH, num_shards))
            matches, num_searched = (
                top_k.drop("rank").union(search(bounded, wave)),
                wave.stop,
            )
        return staging.keep(top_k_per_query(matches, F.col("distance"), k))


def _search_shards(
    stored: DataFrame, k: int, blocks: int, queries: DataFrame, wave: range
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours within ``ceiling``, per shard in ``wave``."""
    first, last = F.lit(wave[0]), F.lit(wave[-1])
    code_list = F.collect_list(F.struct("vec_id", "code")).alias("codes")
    shards = (
        stored.filter(F.col("cell").between(first, last)).groupBy("cell").agg(code_list)
    )
    query_list = F.collect_list(F.struct("vec_id", "code", "ceiling")).alias("queries")
    query_blocks = queries.groupBy(_hash_bucket(blocks)).agg(query_list)
    probes = query_blocks.select(
        F.explode(F.sequence(first, last)).alias("cell"), "queries"
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_shard, index = None, None
        for batch in batches:
            for shard, codes, block in zip(
                batch["cell"], batch["codes"], batch["queries"]
            ):
                if codes.is_valid:
                    indexed_shard = shard
                    index = MultiIndex(*_unpack_codes(codes), k)
                elif shard == indexed_shard:
                    matches = index.search(*_unpack_codes(block))
                    yield pa.record_batch(
                        list(matches), ["query_id", "vec_id", "distance"]
                    )

    return colocate_cells_and_probes(shards, probes, len(wave)).mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def _deduplicate_by_id(codes: DataFrame) -> DataFrame:
    valid_codes = codes.filter(F.col("vec_id").isNotNull() & (F.length("code") > 0))
    by_id = valid_codes.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max("code").alias("code"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _unpack_codes(packed: pa.ListScalar) -> tuple[np.ndarray, ...]:
    ids, codes, *extra_fields = packed.values.flatten()
    rows = flatten_strings(codes)[0].reshape(len(ids), -1)
    return ids.to_numpy(), rows, *(field.to_numpy() for field in extra_fields)


def _as_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
