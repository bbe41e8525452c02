"""Shared streaming utilities: triggers, checkpointing, append writes and deduplication.

No stream uses a watermark, because late rows must never be dropped. On restart, Spark replays any
interrupted micro-batch. Every sink here is idempotent: a replayed batch overwrites its first
attempt, so no row is lost or duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.frames import union_by_name
from ordertide.session import unless_configured
from ordertide.sources import files
from ordertide.sources.store import Table

# Update-mode streams keep one state key per distinct row. Because this state is large, store it
# off-heap in RocksDB and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Appended to a part's label on each compaction, so the marker count is its compaction level.
_COMPACTION_MARKER = "+"


@dataclass(frozen=True)
class Pace:
    """Micro-batch settings for a stream. Each batch reads about ``batch_bytes`` of input files.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the stream processes the
    available files and stops. Output files are compacted every ``parts_per_fold`` appended batches.
    """

    every: str | None = None
    batch_bytes: int = 256 << 30
    parts_per_fold: int = 50


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    name: str,
    config: Pace,
) -> None:
    """Call ``write_batch`` on each micro-batch, with a label that is stable across replays.

    The stream is checkpointed under ``name`` in ``output_dir``, and the next run resumes from there.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = files.join(output_dir, "checkpoints", name)
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
    )
    with unless_configured(
        spark, STATE_STORE_SETTINGS if output_mode == "update" else {}
    ):
        query = writer.start()
    query.awaitTermination()
    if not files.list_child_names(spark, files.join(checkpoint_dir, "commits")):
        # No input files yet. Write an empty placeholder, which the first real batch overwrites.
        write_batch(spark.createDataFrame([], stream_df.schema), "batch-0")


def make_append_writer(table: Table, config: Pace) -> Callable[[DataFrame, str], None]:
    """Return a ``write_batch`` callback that appends to ``table`` and compacts its parts.

    Compaction is tiered: once a level has enough parts, they are merged into one part at the next
    level. This keeps the part count low while rewriting each row only a few times.
    """

    def compact(level: int) -> None:
        level_labels = [
            label
            for label in table.labels()
            if label.count(_COMPACTION_MARKER) == level
        ]
        if len(level_labels) >= max(config.parts_per_fold, 2):
            table.append(
                table.read(level_labels),
                level_labels[-1] + _COMPACTION_MARKER,
                replacing=level_labels,
            )
            compact(level + 1)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Skip compaction on replay: the batch must remain a separate part until it is overwritten.
        if label not in table.labels():
            compact(0)
        table.append(batch_df, label)
        table.discard_own_superseded()

    return write_batch


def run_deduplicated_stream(
    stream_df: DataFrame,
    key: Column,
    write_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    name: str,
    config: Pace,
) -> None:
    """Run a stream deduplicated by ``key``, emitting one row in the batch where a key first appears.

    Only keys are kept in state, regardless of row width. A streaming ``dropDuplicates`` would send
    all duplicates of a row to one task, whereas partial aggregation combines them before each
    shuffle. A key is new if all of its occurrences arrived in the same batch.
    """
    keyed_df = stream_df.select(key.alias("key"), F.struct("*").alias("row"))
    timestamped_df = keyed_df.select("key", F.current_timestamp().alias("batch_time"))
    key_status_df = timestamped_df.groupBy("key").agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )

    def write_new_rows(batch_df: DataFrame, label: str) -> None:
        any_row = F.any_value("row", ignoreNulls=True).alias("row")
        deduped_df = batch_df.groupBy("key").agg(
            any_row, F.bool_or("is_new").alias("is_new")
        )
        write_batch(deduped_df.filter("is_new").select("row.*"), label)

    run_stream(
        union_by_name(keyed_df, key_status_df),
        "update",
        write_new_rows,
        output_dir,
        name,
        config,
    )
