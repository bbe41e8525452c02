"""Helpers for reading, sampling, extending and staging the tables used by corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.frames import with_column_no_pushdown
from ordertide.llm.batches import BATCH_BYTES
from ordertide.session import unless_configured
from ordertide.sources import files
from ordertide.sources.feeds import feed_path
from ordertide.sources.scratch import Scratch, checkpoint_frame

# By default Spark sends 64 MB Arrow batches to Python, which both processes hold off-heap.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES * 7 // 8)
}
_STAGING_CONF = {
    **_SMALL_BATCH_CONF,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    path = feed_path(data_dir, table)
    files.require_path(spark, path, table)
    return spark.read.parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table that has multiple input partitions but fewer than one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 1 < df.rdd.getNumPartitions() < cores else df


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to one text batch, unless a size is already configured."""
    for key, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = with_column_no_pushdown(df, temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based uniform value in (0, 1), deterministic across reruns and task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / (
        1 << 52
    )


def bounded_sample(df: DataFrame, max_rows: int, key: str, row_count: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``row_count`` rows, taking the smallest ``key`` hashes.

    An oversampling pre-filter limits the number of rows sent to the task that merges the sample.
    """
    draw = uniform_draw(0, key)
    fraction = (1.2 * max_rows + 100) / max(row_count, 1)
    return df.filter(draw < fraction).orderBy(draw, *df.columns).limit(max_rows)


class StagingTables(Scratch):
    """Intermediate tables on shared storage, with shuffle files cleaned up after each write."""

    def stage(self, df: DataFrame) -> DataFrame:
        with unless_configured(df.sparkSession, _STAGING_CONF):
            return super().stage(df)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a result so that it outlives the staging tables it was derived from."""
        with unless_configured(df.sparkSession, _STAGING_CONF):
            # A query plan captures the config when it is created, so build a new one.
            return checkpoint_frame(df.select("*"))
