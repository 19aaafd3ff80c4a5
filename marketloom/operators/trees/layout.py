"""Compact feature arrays in which a categorical feature takes one entry, regardless of its cardinality."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketloom.functions.arrays import to_matrix

NO_FLAG = -1


class FeatureLayout(NamedTuple):
    """Layout of a feature vector: ``numbers`` numeric features followed by ``flags`` binary features.

    A row's array stores the numeric values and then ``codes`` entries, each the index of a set flag or ``NO_FLAG``.
    """

    numbers: int
    codes: int = 0
    flags: int = 0

    @property
    def width(self) -> int:
        return self.numbers + self.flags

    @property
    def entries(self) -> int:
        return self.numbers + self.codes

    def read(self, arrays: pa.Array | pa.ChunkedArray) -> FeatureBatch:
        """Decode equal-length arrays into a feature batch. Rows used only for scoring may have extra codes."""
        matrix = to_matrix(arrays, len(arrays[0]) if len(arrays) else self.entries)
        return FeatureBatch(
            matrix[:, : self.numbers],
            matrix[:, self.numbers :].astype(np.intp),
            self.width,
        )

    def codes_in(self, array: str) -> str:
        """Return SQL that extracts the category codes from an array."""
        return f"CAST(slice({array}, {self.numbers + 1}, {self.codes}) AS array<int>)"

    def value_in(self, array: str, position: str) -> str:
        """Return SQL for the value of the feature at ``position``."""
        is_set = f"array_contains({self.codes_in(array)}, {position})"
        return f"IF({position} < {self.numbers}, get({array}, {position}), double({is_set}))"

    def changed(self, array: str, position: str, value: str) -> str:
        """Return SQL for the array with one feature set to ``value``. A code is appended so any flag can be set."""
        entry = f"IF(i < {self.numbers}, IF(i = {position}, {value}, held), IF(held = {position}, {NO_FLAG}, held))"
        extra_code = (
            f"IF({position} >= {self.numbers} AND {value} = 1, {position}, {NO_FLAG})"
        )
        return f"concat(transform({array}, (held, i) -> {entry}), array(double({extra_code})))"


@dataclass(frozen=True)
class FeatureBatch:
    """Numeric features and category codes for a batch of rows within a task."""

    numbers: np.ndarray
    codes: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, rows: slice | np.ndarray) -> FeatureBatch:
        return FeatureBatch(self.numbers[rows], self.codes[rows], self.width)

    def changed(
        self, rows: np.ndarray, positions: np.ndarray, values: np.ndarray
    ) -> FeatureBatch:
        """Copy ``rows``, setting each row's feature at ``positions`` to ``values``. Negative positions are ignored."""
        numbers = self.numbers[rows]
        codes = self.codes[rows]
        is_flag = positions >= self.numbers.shape[1]
        numeric_rows = np.flatnonzero(~is_flag & (positions >= 0))
        numbers[numeric_rows, positions[numeric_rows]] = values[numeric_rows]
        codes[codes == positions[:, None]] = NO_FLAG
        return FeatureBatch(
            numbers,
            np.c_[codes, np.where(is_flag & (values == 1), positions, NO_FLAG)],
            self.width,
        )

    def dense(self) -> np.ndarray:
        """Return a dense matrix with one column per feature. The caller must limit the number of rows."""
        if self.numbers.shape[1] == self.width:
            return self.numbers
        matrix = np.zeros((len(self), self.width), self.numbers.dtype)
        matrix[:, : self.numbers.shape[1]] = self.numbers
        row, entry = np.nonzero(self.codes != NO_FLAG)
        matrix[row, self.codes[row, entry]] = 1
        return matrix
