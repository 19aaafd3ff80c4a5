"""Word splitting for SQL and Arrow batches, and a cache that runs expensive computations once per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marketloom.llm.batches import to_bytes_and_offsets, from_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_MAX_CACHE_BYTES = 96 << 20
# Per-entry overhead (offsets, usage count and hash table), excluding the word and its result.
_CACHE_ENTRY_BYTES = 64


def split_words(text: str) -> str:
    """Build a SQL expression that splits text on ASCII whitespace. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD_PATTERN}', 0)"


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the ``offsets`` of UTF-8 texts plus every position within them where ASCII whitespace follows a word.

    For a tokenizer that splits on whitespace first, no token spans such a boundary, and text after it cannot affect
    the tokens before it. Whitespace is attached to the following word.
    """
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Applies a per-word function to whole texts, calling it only on cache misses.

    ``compute`` takes an array of up to ``batch_size`` words, each with its leading whitespace, and returns a binary
    result for each. When the cache is full, the least frequently used words are evicted. Caching affects only
    performance, never the results.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        batch_size: int = 2_048,
        max_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._step = batch_size
        self._max_bytes = max_bytes
        self._words = self._results = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._words)

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated per-word results as bytes, and the offsets that delimit each text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        boundaries = find_word_boundaries(data, text_offsets)
        indices = self._enter(from_bytes(data, boundaries))
        results, result_offsets = to_bytes_and_offsets(self._results.take(indices))
        self._make_room()
        return results, result_offsets[np.searchsorted(boundaries, text_offsets)]

    def _enter(self, words: pa.BinaryArray) -> pa.Array:
        """Cache new words and return each word's index. Dictionary encoding indexes new words after cached ones."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, indices = encoded.dictionary, encoded.indices[num_cached:]
        new_batches = (
            self._words.slice(start, self._step)
            for start in range(num_cached, len(self._words), self._step)
        )
        self._results = pa.concat_arrays(
            [self._results, *map(self._compute, new_batches)]
        )
        usage_counts = np.bincount(indices.to_numpy(), minlength=len(self._words))
        usage_counts[:num_cached] += self._uses
        self._uses = usage_counts
        return indices

    def _make_room(self) -> None:
        if (
            self._words.nbytes + self._results.nbytes + _CACHE_ENTRY_BYTES * len(self)
            <= self._max_bytes
        ):
            return
        sizes = (
            np.diff(to_bytes_and_offsets(self._words)[1])
            + np.diff(to_bytes_and_offsets(self._results)[1])
            + _CACHE_ENTRY_BYTES
        )
        most_used = np.argsort(
            -np.minimum(self._uses, 100).astype(np.int8), kind="stable"
        )
        retained = most_used[np.cumsum(sizes[most_used]) <= self._max_bytes * 0.7]
        self._words, self._results, self._uses = (
            self._words.take(retained),
            self._results.take(retained),
            self._uses[retained],
        )
