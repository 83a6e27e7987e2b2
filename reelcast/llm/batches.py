"""Executor-side conversion between Arrow batches and NumPy arrays, in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``target_bytes``. Oversized values are never split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def make_batched_udf(
    initializer: Callable[[], Callable[..., pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes each batch in slices. Its first column must be string or binary.

    ``initializer`` runs once per task and returns a function that maps one Arrow array per column to a result array.
    """

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = initializer()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0]):
                yield process_slice(*(column[row_slice] for column in columns))

    return lambda *columns: process_batches(struct(*columns))


def struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def as_bytes(values: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string or binary array to a list of bytes, treating nulls as empty."""
    return [value or b"" for value in values.cast(pa.large_binary()).to_pylist()]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack a numeric array into binary values split at ``starts``, so Spark transfers each segment as one value."""
    offsets = np.append(starts, values.size).astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> np.ndarray:
    """Unpack binary values into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(as_bytes(packed)), dtype)
