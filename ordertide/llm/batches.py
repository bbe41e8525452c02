"""Running NumPy and Arrow code in tasks, on batches whose size in bytes is bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.llm.arrays import run_offsets, slices_by_weight

Batch = TypeVar("Batch")

# Working arrays take about thirty times the bytes of their texts.
BATCH_BYTES = 2 << 20


def slices_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Slices of about equally many bytes, at most ``batch_bytes`` unless one text has more."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes
    )


def release_memory_after(batches: Iterable[Batch]) -> Iterator[Batch]:
    """A task's batches, after which the worker hands back the memory that it has freed.

    Workers outlive their tasks, and would otherwise each stay as large as they have ever been.
    """
    yield from batches
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def batched_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that hands texts to ``compute`` in batches balanced by bytes."""

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in release_memory_after(batches):
            for part in slices_by_bytes(texts, batch_bytes):
                yield compute(texts[part])

    return F.arrow_udf(over_batches, return_type)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """A task's rows, recut by the bytes of their ``text``."""
    for batch in release_memory_after(batches):
        yield from (batch[part] for part in slices_by_bytes(batch["text"]))


def make_text_batch_mapper(
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Callable:
    """A ``mapInArrow`` function that hands rows to ``compute`` by the bytes of their ``text``."""
    return lambda batches: map(compute, rebatch_by_text_bytes(batches))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut rows that are sorted by ``keys`` so that no group straddles two batches.

    Each batch comes with the offsets of its groups, whose size the caller must have bounded.
    """
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, release_memory_after(batches)):
        batch = pa.concat_batches([*unfinished, batch])
        offsets = run_offsets(*[batch[key].to_numpy() for key in keys])
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        unfinished = [batch[offsets[-2] :]]
    for batch in unfinished:
        yield batch, np.array([0, len(batch)])


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """The struct array with these fields."""
    return pa.record_batch(fields).to_struct_array()
