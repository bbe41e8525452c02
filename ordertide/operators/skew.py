"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
MAX_BROADCAST_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed or staged table if its measured size allows.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, which need skew handling.

    ``table`` holds the key columns, a ``slot`` index and the number of salt buckets (``salts``)
    per key; it is ``None`` if there are no hot keys. It never exceeds ``MAX_HOT_KEYS`` rows, so it
    is safe to broadcast. An unlisted key is either within the threshold or accounts for less than
    ``1 / MAX_HOT_KEYS`` of the rows. Keys must not be null.
    """

    keys: list[str]
    table: DataFrame | None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], above: int = HOT_KEY_ROWS
    ) -> "HotKeys":
        """Find the keys with more than ``above`` rows in ``df``."""
        return cls.among(df.groupBy(*keys).count(), keys, above)

    @classmethod
    def among(
        cls, counts: DataFrame, keys: Sequence[str], above: int = HOT_KEY_ROWS
    ) -> "HotKeys":
        """Find hot keys from a precomputed ``count`` per key."""
        counts = counts.filter(F.col("count") > above)
        num_salts = F.least(F.ceil(F.col("count") / above), F.lit(MAX_SALTS)).alias(
            "salts"
        )
        top_keys = (
            counts.orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .select(*keys, num_salts)
            .toArrow()
        )
        if not top_keys.num_rows:
            return cls(list(keys), None)
        indexed_keys = top_keys.append_column("slot", [list(range(top_keys.num_rows))])
        return cls(list(keys), counts.sparkSession.createDataFrame(indexed_keys))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: Sequence[str]
    ) -> DataFrame:
        """Inner-join ``df`` to a lookup table with one row per key. Either side can be large.

        Hot key rows are salted with a hash of ``spread_by``, which is deterministic across task
        retries. Lookup rows are replicated only for hot keys.
        """
        if self.table is None:
            return df.join(lookup_df, self.keys)
        hot_keys_df = F.broadcast(self.table.drop("slot"))
        num_salts = F.coalesce("salts", F.lit(1))
        salted_df = df.join(hot_keys_df, self.keys, "left").select(
            *df.columns, F.pmod(F.xxhash64(*spread_by), num_salts).alias("salt")
        )
        replicated_df = lookup_df.join(hot_keys_df, self.keys, "left").select(
            *lookup_df.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
        )
        return salted_df.join(replicated_df, [*self.keys, "salt"]).drop("salt")
