"""Helpers for processing Arrow and NumPy arrays in Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from accesslens.session import apply_defaults

BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to BATCH_BYTES, unless the session already sets a limit.

    Each task holds several off-heap copies of its batch, so the 64 MB default is expensive.
    """
    apply_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose total size, excluding the first row, is at most `max_size`."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_size)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice `texts` by byte length to bound a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting `data` at `offsets`."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, word indices and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
