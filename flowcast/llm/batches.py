"""Utilities for processing Arrow batches within a task using bounded memory."""

import ctypes
import platform
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES` for the rest of the session.

    By default, text batches reach tens of megabytes. The JVM builds them in off-heap buffers that
    double as they fill, and the process retains much of that memory afterwards.
    """
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and each row where any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split `values` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly by the byte size of `column`.

    Each slice contains at most `max_bytes`, plus the one value that crosses the limit.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        num_slices = offsets[-1] // max_bytes + 1
        starts = find_run_starts(offsets[:-1] * num_slices // (offsets[-1] + 1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        release_memory()


def coalesce_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches while the combined size of `column` stays below `max_bytes`."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        merged = pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
        buffer.clear()
        release_memory()
        return merged

    for batch in filter(len, batches):
        batch_bytes = pc.sum(pc.binary_length(batch[column])).as_py()
        if buffer and buffered_bytes + batch_bytes >= max_bytes:
            yield flush()
        buffered_bytes = buffered_bytes + batch_bytes if buffer else batch_bytes
        buffer.append(batch)
        if buffered_bytes >= max_bytes:
            yield flush()
    if buffer:
        yield flush()


def align_batches_to_groups(
    batches: Batches, find_group_starts: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group of consecutive rows spans two batches.

    `find_group_starts` returns the indices of rows known to start a group. Callers must ensure
    that group sizes are bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = find_group_starts(batch)
        if len(starts) and starts[-1] > 0:
            yield pa.concat_batches([*pending, batch.slice(0, starts[-1])])
            pending = [batch.slice(starts[-1])]
        elif len(batch):
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def buffer_batches(batches: Batches, flush_bytes: int) -> Iterator[pa.RecordBatch]:
    """Buffer batches until they total `flush_bytes`, then yield them unchanged.

    Spark does not read results while it can still send input. Without buffering, a fast task with
    large output repeatedly blocks its socket in both directions and can stall.
    """
    release_memory()
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_bytes:
            yield from _drain_buffer(buffer)
            buffered_bytes = 0
    yield from _drain_buffer(buffer)


def release_memory() -> None:
    """Return freed memory to the OS so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _drain_buffer(buffer: deque[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffer:
        yield buffer.popleft()
    release_memory()
