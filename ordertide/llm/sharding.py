"""Reshard a stored corpus to new capacities with minimal data movement.

A minimum-cost flow over the shard sizes determines how many bytes move between shards. Shards with
outgoing data are hash-partitioned into small blocks, which are assigned to those transfers. Only
their files are rewritten; the files of all other shards are left unchanged.
"""

import heapq
import json
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.llm.tables import StagingTables, unique_column_name
from ordertide.llm.transfers import Transfer, plan_transfers
from ordertide.sources import files

MANIFEST = "_shards.json"
ROW_OVERHEAD_BYTES = 16
FILE_BYTES = 256 << 20

# Block size is roughly the smaller of the old and new shard sizes divided by this value.
BLOCKS_PER_SHARD = 512
# Per-block tables are broadcast up to this many blocks, and shuffled above it.
MAX_BROADCAST_BLOCKS = 200_000
# Broadcast threshold in bytes for the per-file table: about half a million files.
MAX_BROADCAST_LISTING_BYTES = 64 << 20

_ROUTE_SCHEMA = "old int, block bigint, lanes array<struct<shard: int, file_no: int>>"


class ShardFile(NamedTuple):
    shard: int
    uri: str
    rows: int
    size: int


def row_size() -> Column:
    """Return a document's size: its text length in UTF-8 bytes (0 if null) plus row overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )


@dataclass(frozen=True)
class Layout:
    """The Parquet files that make up each shard of a corpus, in order."""

    spark: SparkSession
    schema: StructType
    parts: tuple[ShardFile, ...]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Layout":
        """Treat each non-empty file of an unpartitioned Parquet table as a shard, in name order."""
        files.require_path(spark, path, "the corpus")
        df = spark.read.parquet(path)
        parts = (
            ShardFile(shard, *stats)
            for shard, stats in enumerate(_collect_file_stats(df))
        )
        return cls(spark, df.schema, tuple(parts))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Layout":
        """Load the layout written to ``folder`` by a completed ``reshard`` run."""
        files.require_path(spark, files.join(folder, MANIFEST), "a finished layout")
        manifest = json.loads(files.read_text(spark, files.join(folder, MANIFEST)))
        parts = tuple(ShardFile(*part) for part in manifest["parts"])
        return cls(spark, StructType.fromJson(manifest["schema"]), parts)

    def sizes(self) -> Counter[int]:
        """Return the size in bytes of each non-empty shard."""
        sizes = Counter()
        for part in self.parts:
            sizes[part.shard] += part.size
        return sizes

    def equal_capacities(self, num_shards: int) -> list[int]:
        """Return capacities that sum to the corpus size and differ by at most one byte."""
        base_size, remainder = divmod(self.sizes().total(), num_shards)
        return [base_size + (shard < remainder) for shard in range(num_shards)]

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing ``shard`` and a consecutive per-shard ``slot``."""
        if not self.parts:
            empty_df = self.spark.createDataFrame([], self.schema)
            return empty_df.withColumns(
                {"shard": F.lit(0), "slot": F.lit(0).cast("bigint")}
            )
        row_counts, first_slots = Counter(), []
        for part in self.parts:
            first_slots.append(row_counts[part.shard])
            row_counts[part.shard] += part.rows
        shards = pa.array([part.shard for part in self.parts], pa.int32())
        df, file_col = _with_file_metadata(self, shard=shards, first_slot=first_slots)
        slot = F.col(file_col)["first_slot"] + F.col(file_col)["row_index"]
        return df.withColumns({"shard": F.col(file_col)["shard"], "slot": slot}).drop(
            file_col
        )


def reshard(
    layout: Layout,
    capacities: Sequence[int],
    output: str,
    zones: Mapping[int, str] | None = None,
    file_bytes: int = FILE_BYTES,
) -> Layout:
    """Reshard a corpus to the given capacities, writing changes to the new ``output`` directory.

    Existing files are never modified and the manifest is written last, so an interrupted run leaves
    the old layout valid. Rows are not split, so a shard can miss its capacity by about one block or
    document. Duplicate texts in an old shard stay colocated unless no transfer can fit them all;
    those that also share a ``doc_id`` always do. All rows are preserved unchanged, including nulls,
    duplicates and extra columns. An empty corpus produces a layout with no files.
    """
    spark = layout.spark
    transfers = plan_transfers(layout.sizes(), capacities, zones)
    source_shards = {old for old, new, _ in transfers if old != new}
    parts = [part for part in layout.parts if part.shard not in source_shards]
    if source_shards:
        affected = replace(
            layout, parts=tuple(p for p in layout.parts if p.shard in source_shards)
        )
        assigner = _BlockAssigner(
            [t for t in transfers if t.old in source_shards], file_bytes
        )
        parts += _rewrite(
            affected, assigner, layout.sizes().total() / len(capacities), output
        )
    manifest = {"schema": layout.schema.jsonValue(), "parts": parts}
    files.create_text_atomically(
        spark, files.join(output, MANIFEST), json.dumps(manifest)
    )
    return replace(layout, parts=tuple(parts))


class _BlockAssigner:
    """Assigns an old shard's blocks to its transfers and to output files in the new shards."""

    def __init__(self, transfers: Sequence[Transfer], file_bytes: int):
        self._rooms = defaultdict(list)
        incoming = Counter()
        for old, new, size in transfers:
            self._rooms[old].append((-size, new))
            incoming[new] += size
        file_counts = [-(-size // file_bytes) for size in incoming.values()]
        ends = list(accumulate(file_counts))
        self._files = {
            new: range(end - n, end) for new, n, end in zip(incoming, file_counts, ends)
        }
        self.file_count = ends[-1]

    def deal(self, bucket_sizes: pa.Table) -> pa.Table:
        """Assign blocks, largest first, to the transfer with the most remaining capacity.

        A block that does not fit is assigned one salt bucket (``lane``) at a time.
        """
        old = bucket_sizes["old"][0].as_py()
        blocks = defaultdict(list)
        routes = []
        for bucket in bucket_sizes.sort_by(
            [("size", "descending"), ("lane", "ascending")]
        ).to_pylist():
            blocks[bucket["block"]].append(bucket)
        capacity_heap = sorted(self._rooms[old])
        sizes = {
            block: sum(bucket["size"] for bucket in buckets)
            for block, buckets in blocks.items()
        }
        for block in sorted(blocks, key=lambda block: (-sizes[block], block)):
            buckets = blocks[block]
            targets = [None] * buckets[0]["lane_count"]
            for group in (
                [buckets]
                if sizes[block] <= -capacity_heap[0][0]
                else [[bucket] for bucket in buckets]
            ):
                neg_capacity, new = capacity_heap[0]
                heapq.heapreplace(
                    capacity_heap,
                    (neg_capacity + sum(bucket["size"] for bucket in group), new),
                )
                for bucket in group:
                    file_idx = hash((old, block, bucket["lane"])) % len(
                        self._files[new]
                    )
                    targets[bucket["lane"]] = (new, self._files[new][file_idx])
            routes.append({"old": old, "block": block, "lanes": targets})
        target_type = pa.struct({"shard": pa.int32(), "file_no": pa.int32()})
        schema = pa.schema(
            {"old": pa.int32(), "block": pa.int64(), "lanes": pa.list_(target_type)}
        )
        return pa.Table.from_pylist(routes, schema)


def _rewrite(
    layout: Layout, assigner: _BlockAssigner, new_size: float, output: str
) -> list[ShardFile]:
    """Rewrite ``layout``, shuffling each row once, directly to the task that writes its new file."""
    sizes = layout.sizes()
    block_counts = {
        old: int(BLOCKS_PER_SHARD * max(size / new_size, 1))
        for old, size in sizes.items()
    }
    old_shards = [part.shard for part in layout.parts]
    df, file_col = _with_file_metadata(
        layout,
        old=pa.array(old_shards, pa.int32()),
        blocks=[block_counts[old] for old in old_shards],
        block_size=[sizes[old] / block_counts[old] for old in old_shards],
    )
    maybe_broadcast = (
        F.broadcast
        if sum(block_counts.values()) <= MAX_BROADCAST_BLOCKS
        else lambda frame: frame
    )
    old = F.col(file_col)["old"]
    block = F.pmod(F.xxhash64("text"), F.col(file_col)["blocks"])
    route_col = unique_column_name(df, "route")
    shard_col = unique_column_name(df, "shard")
    with StagingTables(layout.spark) as staging:
        doc_sizes = df.select(
            old, block, F.col(file_col)["block_size"], "doc_id", row_size()
        )
        doc_sizes = staging.stage(
            doc_sizes.toDF("old", "block", "block_size", "doc_id", "size")
        )
        bucket_sizes = _salt_bucket_sizes(
            doc_sizes, maybe_broadcast(staging.stage(_oversized_blocks(doc_sizes)))
        )
        routes = staging.stage(
            bucket_sizes.groupBy("old").applyInArrow(
                lambda t: assigner.deal(t), _ROUTE_SCHEMA
            )
        )
        route_structs = maybe_broadcast(routes.select(F.struct("*").alias(route_col)))
        targets_col = f"{route_col}.lanes"
        join_condition = (old == F.col(route_col)["old"]) & (
            block == F.col(route_col)["block"]
        )
        routed = df.join(route_structs, join_condition).withColumn(
            route_col, F.get(targets_col, _salt_bucket(F.size(targets_col)))
        )
        partitioned = routed.drop(file_col).repartitionById(
            assigner.file_count, F.col(route_col)["file_no"]
        )
        sharded = partitioned.withColumn(shard_col, F.col(route_col)["shard"]).drop(
            route_col
        )
        sharded.sortWithinPartitions(shard_col, "doc_id").write.partitionBy(
            shard_col
        ).parquet(output)
    file_stats = _collect_file_stats(
        layout.spark.read.schema(layout.schema).parquet(output)
    )
    return [
        ShardFile(int(re.findall(r"=(\d+)/", uri)[-1]), uri, *stats)
        for uri, *stats in file_stats
    ]


def _oversized_blocks(doc_sizes: DataFrame) -> DataFrame:
    """Find blocks skewed by duplicates or a long text, and the salt bucket count for each."""
    num_buckets = F.ceil(F.sum("size") / F.max("block_size")).alias("lane_count")
    return doc_sizes.groupBy("old", "block").agg(num_buckets).filter("lane_count > 4")


def _salt_bucket_sizes(doc_sizes: DataFrame, oversized: DataFrame) -> DataFrame:
    joined = doc_sizes.join(oversized, ["old", "block"], "left").fillna(
        {"lane_count": 1}
    )
    by_bucket = joined.groupBy(
        "old", "block", "lane_count", _salt_bucket(F.col("lane_count")).alias("lane")
    )
    return by_bucket.agg(F.sum("size").alias("size"))


def _salt_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_buckets).cast("int")


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Collect the URI, row count and size of each non-empty file, sorted by URI."""
    by_file = df.groupBy(df.metadataColumn("_metadata")["file_path"])
    return sorted(map(tuple, by_file.agg(F.count("*"), F.sum(row_size())).collect()))


def _with_file_metadata(
    layout: Layout, **file_fields: Sequence
) -> tuple[DataFrame, str]:
    """Return all rows with an added struct of ``file_fields`` and ``row_index``, and its name."""
    spark = layout.spark
    uris = [part.uri for part in layout.parts]
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    df = spark.read.schema(layout.schema).parquet(*escaped_paths)
    file_col = unique_column_name(df, "file")
    position_col = unique_column_name(df, "place")
    metadata = df.metadataColumn("_metadata")
    per_file = pa.table({"uri": uris, **file_fields})
    strategy = (
        "broadcast"
        if per_file.nbytes <= MAX_BROADCAST_LISTING_BYTES
        else "shuffle_hash"
    )
    file_lookup = (
        spark.createDataFrame(per_file)
        .select(F.struct("*").alias(file_col))
        .hint(strategy)
    )
    position = F.struct(
        *[metadata[field].alias(field) for field in ("file_path", "row_index")]
    )
    with_position = df.withColumn(position_col, position)
    joined = with_position.join(
        file_lookup, F.col(position_col)["file_path"] == F.col(file_col)["uri"]
    )
    file_struct = F.col(file_col).withField(
        "row_index", F.col(position_col)["row_index"]
    )
    return joined.withColumn(file_col, file_struct).drop(position_col), file_col
