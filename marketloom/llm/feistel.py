"""A keyed pseudo-random permutation of ``0 .. size - 1`` that needs no lookup table, so any task can evaluate it."""

from __future__ import annotations

import hashlib

import numpy as np

from marketloom.functions.arrays import splitmix64


class FeistelPermutation:
    """An eight-round balanced Feistel network with cycle-walking (Black and Rogaway, 2002).

    The block width is the smallest even number of bits that covers ``size``. Out-of-range outputs are fed back through
    the network until they are in range, which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The output halves are swapped, so reversing the round keys gives the inverse."""
        mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        return right << self._half_bits | left
