"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Shingles are hashed into groups, turning each distinct set into a vector of group counts (a
   point). Documents with identical sets are deduplicated here and added back at the end.
2. Points are blocked by signature; every similar pair shares at least one block. An R-tree over
   each block prunes pairs, using the sum of coordinate-wise minima as an upper bound on overlap.
3. The connected components of the candidate pairs are called families. Texts are not shuffled
   until this step, and then once each.
4. A finer-grained R-tree over each family generates candidate pairs, which are verified exactly.

No step enumerates all pairs in a group. A family too large for one task is hash-partitioned into
chunks arranged in a ring, and adjacent chunks are verified first. Most documents left outside the
main component can be pruned because they have too many shingles that no other member has. Only the
rest are compared with all chunks, which is the only cost that can grow superlinearly.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.frames import latest_per_key
from ordertide.llm.batches import make_text_batch_mapper
from ordertide.llm.components import EDGE_SCHEMA, connected_components
from ordertide.llm.count_tree import meets_jaccard_threshold
from ordertide.llm.jaccard_tasks import (
    DOC_STATS_SCHEMA,
    EITHER_SIDE,
    DOC_FREQUENCY_SCHEMA,
    PAIR_SCHEMA,
    POINT_SCHEMA,
    Similarity,
)
from ordertide.llm.tables import StagingTables
from ordertide.operators.skew import broadcast_if_small


@dataclass(frozen=True)
class JoinLimits:
    """Per-task size limits. They affect the execution plan but never the result."""

    # Larger blocks skip pruning and go straight into a family, which is searched chunk by chunk.
    block_points: int = 2048
    block_coordinates: int = 1 << 23
    chunk_documents: int = 1024
    chunk_bytes: int = 2 << 20
    # Common shingles are collected and sent to every task to keep boilerplate out of signatures.
    common_shingles: int = 1 << 17


def similarity_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest id in the document's connected component. Two documents are
    linked if their Jaccard similarity is at least ``threshold``. Shingles are the distinct
    ``width``-word n-grams of the full text, with A to Z lower-cased; a shorter text is one shingle.

    A null or wordless text has no shingles and matches nothing. A row with a null id also matches
    nothing and has a null component. Rows with the same id share one component. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    with StagingTables(docs.sparkSession) as staging:
        join = _SelfJoin(docs, width, threshold, limits, staging)
        labelled = join.census.join(
            join.components(), F.col("doc_id") == F.col("node"), "left"
        )
        component = F.coalesce("component", "doc_id").alias("component_id")
        return staging.keep(labelled.select("doc_id", "n_shingles", component))


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Return the edges behind ``similarity_components`` as ``doc_id, other_id, jaccard``.

    Each pair has ``doc_id < other_id``. Documents with identical shingle sets are represented by
    their smallest id, and the duplicates are paired only with that representative.
    """
    with StagingTables(docs.sparkSession) as staging:
        return staging.keep(_SelfJoin(docs, width, threshold, limits, staging).pairs())


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    If several rows have that id, the one with the greatest text is kept. Rows with a null id are
    always kept.
    """
    components = similarity_components(docs, width, threshold)
    duplicates = broadcast_if_small(
        components.filter("doc_id != component_id").select("doc_id")
    )
    deduped = docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")
    repeated_ids = (
        components.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if repeated_ids.isEmpty():
        return deduped
    has_id = F.col("doc_id").isNotNull()
    return docs.filter(~has_id).unionByName(
        latest_per_key(deduped.filter(has_id), ["doc_id"], "text")
    )


class _SelfJoin:
    """Builds and stages candidate families, then verifies them to produce components or pairs."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        limits: JoinLimits,
        staging: StagingTables,
    ):
        ratio = Fraction(threshold).limit_denominator(10_000)
        if width < 1 or not 0 < ratio <= 1:
            raise ValueError(
                "a shingle needs a word, and a threshold lies above 0 and up to 1"
            )
        self._similarity = Similarity(width, ratio)
        self._limits = limits
        self._stages = staging
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        self.census = staging.stage(
            texts.mapInArrow(
                make_text_batch_mapper(self._similarity.census), DOC_STATS_SCHEMA
            )
        )
        self._sets = self.census.filter("doc_id IS NOT NULL AND n_shingles > 0")
        texts = texts.filter("doc_id IS NOT NULL")
        self._members = staging.stage(self._families(self._points(texts)))
        nodes = broadcast_if_small(self._members.select("node"))
        member_texts = texts.toDF("node", "text").join(nodes, "node", "semi")
        self._texts = staging.stage(member_texts.distinct())

    def components(self) -> DataFrame:
        """Map each non-root ``node`` to its ``component``, the smallest id it is connected to."""
        staging = self._stages
        verify = self._similarity.spanning_links
        sizes = staging.stage(
            self._members.groupBy("family").agg(_chunk_count(F.sum("weight")))
        )
        members = self._members.join(sizes, "family")
        edges = self._with_texts(_ring_cells(members)).mapInArrow(verify, EDGE_SCHEMA)
        components = connected_components(edges.union(self._copies()), staging)
        if sizes.filter("chunks > 2").isEmpty():
            return components
        ring_members = members.filter("chunks > 2").join(components, "node", "left")
        labelled = staging.stage(
            ring_members.withColumn("label", F.coalesce("component", "node"))
        )
        cells = self._stray_cells(staging.stage(self._still_linkable(labelled)))
        edges = self._with_texts(cells).mapInArrow(verify, EDGE_SCHEMA)
        return connected_components(edges.union(components), staging)

    def pairs(self) -> DataFrame:
        """Return similar pairs of distinct sets, and pair duplicates with their representative."""
        cells = self._stray_cells(self._members.withColumn("label", F.col("node")))
        pairs = self._with_texts(cells).mapInArrow(
            self._similarity.all_links, PAIR_SCHEMA
        )
        return pairs.union(
            self._copies().select("other", "node", F.lit(1.0))
        ).distinct()

    def _copies(self) -> DataFrame:
        id_ranges = self._sets.groupBy("digest").agg(
            F.min("doc_id").alias("other"), F.max("doc_id").alias("last")
        )
        duplicates = self._sets.join(
            self._stages.stage(id_ranges.filter("other < last")), "digest"
        )
        return duplicates.filter("doc_id != other").select(
            F.col("doc_id").alias("node"), "other"
        )

    def _points(self, texts: DataFrame) -> DataFrame:
        """Compute count vectors and signatures for each distinct set, keyed by its smallest id."""
        doc_freqs = (
            self.census.select(F.inline("common")).groupBy("slot").sum("holders")
        )
        common = doc_freqs.orderBy(doc_freqs[1].desc(), "slot").limit(
            self._limits.common_shingles
        )
        encode = partial(
            self._similarity.points, common_slots=common.toArrow()["slot"].to_numpy()
        )
        points = texts.mapInArrow(encode, POINT_SCHEMA).withColumn(
            "seniority", F.bitwise_not("node")
        )
        return self._stages.stage(
            latest_per_key(points, ["digest", "groups"], "seniority")
        )

    def _families(self, points: DataFrame) -> DataFrame:
        """Assign each ``node`` in a candidate pair a ``family`` and a ``weight`` in chunks."""
        limits = self._limits
        components = connected_components(self._candidate_links(points), self._stages)
        roots = components.select("component", "component").distinct()
        min_weight = F.lit(1 / limits.chunk_documents)
        weight = F.greatest(F.max("n_bytes") / limits.chunk_bytes, min_weight)
        return (
            components.union(roots)
            .toDF("node", "family")
            .join(self._sets, F.col("node") == F.col("doc_id"))
            .groupBy("node", "family")
            .agg(
                F.least(weight, F.lit(1.0)).alias("weight"),
                F.min("n_shingles").alias("size"),
                F.count("*").alias("rows"),
            )
        )

    def _candidate_links(self, points: DataFrame) -> DataFrame:
        staging, limits = self._stages, self._limits
        tagged = points.select(
            "node", "groups", F.xxhash64("digest").alias("tag"), "signatures"
        )
        entries = tagged.withColumn("signature", F.explode("signatures"))
        blocks = entries.groupBy("signature").agg(
            F.count("*").alias("points"),
            F.min("node").alias("other"),
            F.bit_xor("tag").alias("tag"),
        )
        # Deduplicate blocks by membership: similar sets share many signatures, so most repeat.
        by_members = blocks.filter("points > 1").groupBy("points", "other", "tag")
        blocks = staging.stage(
            by_members.agg(F.min("signature").alias("signature")).drop("tag")
        )
        entries = entries.select("node", "groups", "signature")
        members = staging.stage(entries.join(broadcast_if_small(blocks), "signature"))
        within_limits = (F.col("points") <= limits.block_points) & (
            F.col("points") * F.col("groups") <= limits.block_coordinates
        )
        candidates = (
            members.filter(within_limits)
            .join(points, ["node", "groups"])
            .select("signature", "node", "groups", "size", "counts")
            .repartition("signature")
            .sortWithinPartitions("signature")
            .mapInArrow(self._similarity.candidate_links, EDGE_SCHEMA)
        )
        return candidates.union(
            members.filter(~within_limits).select("node", "other")
        ).distinct()

    def _still_linkable(self, members: DataFrame) -> DataFrame:
        """Keep members of multi-component families, pruning those with too many unique shingles."""
        families = members.groupBy("family").agg(
            F.min("size").alias("smallest"),
            F.expr("min(label) < max(label) AS is_divided"),
        )
        members = members.join(
            self._stages.stage(families.filter("is_divided")), "family"
        )
        unique_counts = (
            self._texts.join(members, "node", "semi")
            .mapInArrow(
                make_text_batch_mapper(self._similarity.holders), DOC_FREQUENCY_SCHEMA
            )
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .count()
        )
        max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
        size_sum = F.col("size") + F.greatest("smallest", max_overlap)
        can_match = meets_jaccard_threshold(
            max_overlap, size_sum, self._similarity.threshold
        ) | (F.col("rows") > 1)
        return members.join(unique_counts, "node", "left").filter(can_match)

    def _stray_cells(self, members: DataFrame) -> DataFrame:
        """Assign cells that pair each chunk outside the main component with every chunk.

        A family's main component is the label with the greatest total weight.
        """
        label_weights = members.groupBy("family", "label").agg(
            F.sum("weight").alias("weight")
        )
        families = label_weights.groupBy("family").agg(
            F.max(F.struct("weight", "label"))["label"].alias("main"),
            F.count("*").alias("labels"),
            _chunk_count(F.max("weight"), "main_chunks"),
            _chunk_count(F.sum("weight") - F.max("weight"), "stray_chunks"),
        )
        is_main = F.col("label") == F.col("main")
        num_minor_chunks = F.col("stray_chunks")
        num_chunks = num_minor_chunks + F.col("main_chunks")
        main_chunk = num_minor_chunks + _chunk_id("main_chunks")
        minor_chunk = _chunk_id("stray_chunks")
        chunk = F.when(is_main, main_chunk).otherwise(minor_chunk)
        cells = F.transform(
            F.sequence(
                F.lit(0), F.when(is_main, num_minor_chunks).otherwise(num_chunks) - 1
            ),
            lambda other_chunk: _cell_assignment(
                F.least(chunk, other_chunk) * num_chunks
                + F.greatest(chunk, other_chunk),
                F.when(chunk == other_chunk, EITHER_SIDE).otherwise(chunk),
            ),
        )
        unresolved = members.join(
            self._stages.stage(families.filter("labels > 1")), "family"
        )
        return unresolved.select("node", "family", "label", cells.alias("seats"))

    def _with_texts(self, cells: DataFrame) -> DataFrame:
        """Join texts, explode the cell assignments, and partition and sort by family and cell."""
        with_text = cells.join(self._texts, "node")
        exploded = with_text.select("family", "label", "text", F.inline("seats"))
        return exploded.repartition("family", "cell").sortWithinPartitions(
            "family", "cell"
        )


def _ring_cells(members: DataFrame) -> DataFrame:
    """Assign one cell per pair of adjacent chunks, or one cell to a family of up to two chunks."""
    chunk = _chunk_id("chunks")
    cells = F.when(F.col("chunks") > 2, F.array(chunk, (chunk + 1) % F.col("chunks")))
    assignments = F.transform(
        cells.otherwise(F.lit([0])),
        lambda cell: _cell_assignment(cell, F.lit(EITHER_SIDE)),
    )
    return members.select(
        "node", "family", F.col("node").alias("label"), assignments.alias("seats")
    )


def _cell_assignment(cell: Column, side: Column) -> Column:
    return F.struct(cell.alias("cell"), side.alias("side"))


def _chunk_count(weight: Column, name: str = "chunks") -> Column:
    return F.ceil(weight).alias(name)


def _chunk_id(chunk_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(chunk_count_col))
