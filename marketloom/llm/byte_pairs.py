"""Byte-level BPE using dynamic programming over prefixes. Produces the same token ids as rank-based merging.

A token sequence is the BPE encoding of its bytes if and only if no adjacent tokens would merge across their boundary.
So exactly one of the tokens that end a prefix is compatible with the last token of the bytes before it. Storing that
token for every prefix lets the encoding be recovered by backtracking, and entries stay valid when later bytes are
appended or changed.
"""

from __future__ import annotations

import base64
import math
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from marketloom.llm.batches import (
    WorkerSingleton,
    to_bytes_and_offsets,
    to_values_and_offsets,
    from_bytes,
)
from marketloom.llm.words import WordCache, find_word_boundaries

# Pre-tokenization pattern: contractions, then runs of letters, digits or symbols with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NUM_BYTE_TOKENS = 256
_BOUNDARY_CACHE_SIZE = 1 << 17
_SORT_BATCH_SIZE = 1 << 15


def read_ranks(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file in rank order. The single-byte tokens must come first."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens_by_rank = {
        int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
    }
    tokens = [tokens_by_rank.get(rank, b"") for rank in range(len(tokens_by_rank))]
    if not all(tokens) or sorted(tokens[:_NUM_BYTE_TOKENS]) != [
        bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)
    ]:
        raise ValueError(
            f"the ranks in {path} must have no gaps and begin with the {_NUM_BYTE_TOKENS} single bytes"
        )
    return tokens


class PrefixTable:
    """Stores the last token of every prefix of a byte string, and updates incrementally when the string changes."""

    def __init__(self, tokens: list[bytes]):
        self._lengths = [len(token) for token in tokens]
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank in range(_NUM_BYTE_TOKENS, len(tokens)):
            self._halves[rank] = self._last_merge(tokens[rank], rank)
            self._merged[self._halves[rank]] = rank
        self._can_follow = lru_cache(_BOUNDARY_CACHE_SIZE)(self._stay_apart)
        self._data, self._last = b"", [-1]

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_at in range(1, len(token)):
            pair = self._ranks.get(token[:split_at], rank), self._ranks.get(
                token[split_at:], rank
            )
            if max(pair) < rank and self._stay_apart(*pair):
                return pair
        raise ValueError(f"token {rank} is not a merge of two earlier tokens")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that two tokens' bytes re-encode to the same pair by undoing their boundary merges, latest first."""
        rank_limit = math.inf
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank apply left to right, so a merge across the boundary also wins a tie.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def rewrite(self, data: bytes) -> int:
        """Replace the string with ``data``, reusing the entries for the common prefix. Return that prefix's length."""
        prefix_len = min(len(data), len(self._data))
        prefix_len -= (
            (
                int.from_bytes(data[:prefix_len])
                ^ int.from_bytes(self._data[:prefix_len])
            ).bit_length()
            + 7
        ) // 8
        last_tokens = self._last
        get_rank = self._ranks.get
        can_follow = self._can_follow
        del last_tokens[prefix_len + 1 :]
        for end in range(prefix_len + 1, len(data) + 1):
            start = end - 1
            while (token := get_rank(data[start:end])) is None or (
                start and not can_follow(last_tokens[start], token)
            ):
                start -= 1
            last_tokens.append(token)
        self._data = data
        return prefix_len

    def ids(self) -> array:
        ids = array("i")
        last_tokens = self._last
        lengths = self._lengths
        end = len(self._data)
        while end:
            ids.append(token := last_tokens[end])
            end -= lengths[token]
        ids.reverse()
        return ids


class _BytePairEncoder:
    def __init__(self, tokens: list[bytes]):
        self._tokens = pa.array(tokens, pa.binary())
        self._table = PrefixTable(tokens)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_each, _SORT_BATCH_SIZE)

    def _encode_each(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each word. Pieces are sorted so that shared prefixes let most of the prefix table be reused."""
        word_pieces = [
            self._split(word.decode("utf-8", "surrogateescape"))
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids_by_piece = {}
        for piece in sorted(set().union(*word_pieces)):
            self._table.rewrite(piece.encode("utf-8", "surrogateescape"))
            ids_by_piece[piece] = self._table.ids().tobytes()
        return pa.array(
            [b"".join(map(ids_by_piece.get, pieces)) for pieces in word_pieces],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = self._cache.apply(texts)
        return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        values, offsets = to_values_and_offsets(ids)
        data, token_offsets = to_bytes_and_offsets(self._tokens.take(values))
        return from_bytes(data, token_offsets[offsets])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def splice(
        self,
        ids: np.ndarray,
        start: int | None,
        stop: int | None,
        replacement: str | None,
    ) -> np.ndarray:
        data, token_offsets = to_bytes_and_offsets(self._tokens.take(ids))
        char_offsets = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
        edit_start, edit_end, _ = slice(
            len(data) if start is None else start, stop
        ).indices(len(char_offsets) - 1)
        edit_start, edit_end = char_offsets[[edit_start, max(edit_start, edit_end)]]
        # A word boundary depends on the next byte and the previous two, so those must lie outside the edit.
        boundaries = find_word_boundaries(data, np.array([0, len(data)]))
        left = boundaries[boundaries < edit_start].max(initial=0)
        right = boundaries[boundaries >= edit_end + 2].min(initial=len(data))
        edited = (
            data[left:edit_start].tobytes()
            + (replacement or "").encode()
            + data[edit_end:right].tobytes()
        )
        token_start, token_end = np.searchsorted(token_offsets, [left, right])
        return np.r_[
            ids[:token_start],
            self.encode(pa.array([edited])).values.to_numpy(),
            ids[token_end:],
        ]


class BytePairCodec:
    """BPE column functions for the vocabulary in a ``.tiktoken`` file. None of them triggers a shuffle.

    Null and empty texts encode to an empty array, which decodes to empty bytes. Texts and words of any length are
    encoded in linear time without truncation. There are no special tokens. Rows are processed independently, and other
    columns are unaffected.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._coder = WorkerSingleton(spark, _BytePairEncoder, read_ranks(ranks_path))

    def encode(self, text: Column | str) -> Column:
        return self._coder.column(_BytePairEncoder.encode, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""
        return self._coder.column(_BytePairEncoder.decode, ids, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token ``ids`` and their ``decoded`` bytes, for auditing in a single pass."""
        return self._coder.column(
            _BytePairEncoder.round_trip, text, "ids array<int>, decoded binary"
        )

    def splice(
        self,
        ids: Column | str,
        start: Column | str,
        stop: Column | str,
        replacement: Column | str,
    ) -> Column:
        """Replace characters ``[start:stop]`` of an encoded text and return the new token ids.

        A null position means the end of the text. Only the words affected by the edit are re-encoded.
        """
        encoder = self._coder

        def splice(
            ids: pa.Array, start: pa.Array, stop: pa.Array, replacement: pa.Array
        ) -> pa.Array:
            values, offsets = to_values_and_offsets(ids)
            edits = zip(
                np.split(values, offsets[1:-1]),
                start.to_pylist(),
                stop.to_pylist(),
                replacement.to_pylist(),
            )
            return pa.array(
                [encoder.get().splice(*edit) for edit in edits], pa.list_(pa.int32())
            )

        return arrow_udf(splice, "array<int>")(ids, start, stop, replacement)

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Append ``text`` to an encoded text. The resulting ids are identical to encoding the concatenation."""
        end = lit(None).cast("int")
        return self.splice(ids, end, end, text)
