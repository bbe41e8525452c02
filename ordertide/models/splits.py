"""Deterministic sampling and splits, independent of row order, partitioning and task retries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.dates import month_number_of

TRAIN, TEST = "train", "test"
SEED = 42
TEST_PERCENT = 20


def with_sampling_hash(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw``, a seeded hash of ``line_id``, or of the whole row if the id is missing."""
    sampling_hash = F.xxhash64(F.lit(seed), *df.columns)
    if "line_id" in df.columns:
        id_hash = F.xxhash64(F.lit(seed), "line_id")
        sampling_hash = F.when(F.col("line_id").isNotNull(), id_hash).otherwise(
            sampling_hash
        )
    return df.withColumn("draw", sampling_hash)


def hash_bucket(salt: str, num_buckets: int) -> Column:
    """Hash ``draw`` into ``[0, num_buckets)``. Different salts give independent assignments."""
    return F.pmod(F.xxhash64("draw", F.lit(salt)), F.lit(num_buckets))


def split_where(df: DataFrame, is_test: Column, seed: int = SEED) -> DataFrame:
    """Add ``draw`` and a ``split`` that holds out the rows for which ``is_test`` is true."""
    return with_sampling_hash(df, seed).withColumn(
        "split", F.when(is_test, TEST).otherwise(TRAIN)
    )


def split_at_random(
    df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``draw`` and a ``split`` that holds out about ``test_percent`` of the rows."""
    return split_where(df, hash_bucket("split", 100) < test_percent, seed)


def in_latest_months(df: DataFrame, num_months: int = 6) -> Column:
    """Return a predicate that matches the latest ``num_months`` months present in ``df``.

    It is a plain comparison on ``order_date``, so it and its negation allow Parquet data skipping.
    """
    months_df = df.select(month_number_of("order_date").alias("month")).distinct()
    latest_months = months_df.orderBy(F.desc("month")).take(num_months)
    if not latest_months:
        return F.lit(False)
    year, month = divmod(latest_months[-1].month, 12)
    return F.expr(
        f"order_date >= CAST(make_date({year}, {month + 1}, 1) AS timestamp_ntz)"
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort ``row_count`` rows deterministically. Rows must be unique on ``keys``.

    MLlib samples rows by position, so a seed reproduces a model only if the layout is the same.
    """
    num_partitions = math.ceil(math.sqrt(row_count / 1000))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
