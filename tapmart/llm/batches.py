"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import tapmart
from tapmart.llm.expressions import empty_if_null

# Per-character arrays use about 50 times as much memory as the text, so texts are processed in slices.
SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batch = TypeVar("Batch")


def configure_workers() -> None:
    """Add this package's location on the driver to the workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Several copies of each batch are held off-heap, and Spark's default of 64 MB has no benefit over
    a few slices. A limit already set on the session is preserved.
    """
    spark = SparkSession.active()
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(tapmart.__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def map_arrow_arrays(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, one array at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, batches)

    configure_workers()
    return F.arrow_udf(apply, return_type)(column)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in slices of about ``SLICE_BYTES``, without splitting individual texts.

    Nulls are replaced with empty strings and invalid UTF-8 with U+FFFD before ``func`` is called.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield func(texts[row_slice].cast(pa.string()))

    configure_workers()
    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(empty_if_null(text)))


def iter_with_memory_release(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield each batch, then release unused Arrow memory that the worker would otherwise retain indefinitely."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is below ``limit``."""
    starts = np.flatnonzero(np.diff(to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, plus the final end offset. Null lists count as empty."""
    return to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array without nulls. Inverse of ``to_binary_array``."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
