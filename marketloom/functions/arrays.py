"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_binary_array(rows: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive runs of rows into one binary value per run, without a Python loop."""
    data = np.ascontiguousarray(rows).reshape(-1).view(np.uint8)
    offsets = pa.array(
        np.r_[0, np.cumsum(sizes)] * (len(data) // max(len(rows), 1)), pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def from_binary_array(binary_array: pa.BinaryArray, dtype: np.dtype) -> np.ndarray:
    """Read the concatenated binary values as a flat NumPy array of ``dtype``."""
    if len(binary_array) == 0:
        return np.empty(0, dtype)
    _, offsets, data = binary_array.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [binary_array.offset, binary_array.offset + len(binary_array)]
    ]
    return np.frombuffer(data[start:end], dtype)


def to_bytes(table: pa.Table) -> bytes:
    """Serialise a table in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_py()).read_all()


def get_run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes."""
    return np.cumsum(sizes) - sizes


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` into one array."""
    indices = np.repeat(starts - get_run_offsets(sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 finaliser.

    Random draws are derived by hashing their inputs, so task retries are deterministic.
    """
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to uniform floats in [0, 1)."""
    return (hashes.astype(np.uint64) >> np.uint64(11)) * 2.0**-53
