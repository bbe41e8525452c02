"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources import files
from ordertide.sources.store import PARQUET


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave it unset, and then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ordertide-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint, fixing its rows and partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_totals(totals_df: DataFrame) -> DataFrame:
    """Checkpoint aggregates that downstream steps only roll up further.

    If adaptive execution produced a single partition, ``coalesce(1)`` exposes that to the planner,
    so it can group, sort and join without another shuffle. Larger results keep their partitions.
    """
    checkpointed_df = checkpoint_frame(totals_df)
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.rdd.getNumPartitions() == 1
        else checkpointed_df
    )


class Scratch:
    """A private staging directory for wide intermediate tables that benefit from column pruning.

    When used as a context manager, it deletes the directory on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back."""
        path = files.join(self._folder, uuid.uuid4().hex)
        df.write.options(**PARQUET.write_options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, jvm_path = files.hadoop_path(self._spark, self._folder)
        fs.delete(jvm_path, True)
