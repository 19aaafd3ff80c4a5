"""Plumbing for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

_SLICE_BYTES = 8 << 20


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and the positions between its values. Null counts as empty."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    values = values.cast(pa.binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """A binary column over the memory of ``data``, cut at the byte positions ``bounds``."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(data).reshape(-1))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def to_values_and_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, and the positions between the lists. Null counts as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.r_[0, np.cumsum(sizes)]


def segmented_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows between each two neighbouring ``bounds``, which cover ``values``. An empty run gives 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of a column, each of a few megabytes or a single value, to bound a task's working memory."""
    parts = round(values.nbytes / _SLICE_BYTES)
    if parts <= 1 or len(values) == 1:
        yield values
        return
    step = math.ceil(len(values) / parts)
    for start in range(0, len(values), step):
        yield from iter_slices(values.slice(start, step))


class WorkerSingleton:
    """A helper that each Python worker builds once from broadcast arguments and keeps from task to task.

    The arguments are vocabularies and models, whose size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, build: Callable, *arguments):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        held = self._shared.value
        if "helper" not in held:
            held["helper"] = self._build(*held["arguments"])
        return held["helper"]

    def column(
        self, method: Callable, argument: Column | str, return_type: str
    ) -> Column:
        """The column that ``method(helper, values)`` computes from bounded slices of ``argument``."""

        def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for part in iter_slices(batch):
                    yield method(self.get(), part)
            pa.default_memory_pool().release_unused()

        evaluate.__name__ = method.__name__
        return arrow_udf(evaluate, return_type)(argument)
