"""Count greedy WordPiece tokens in linear time, without materializing them.

Longest-match-first tokenization restarts after every piece, which is quadratic in the length of a word. A trie with
failure links reads each byte once instead (Song et al., "Fast WordPiece Tokenization", 2021). The paper stores the
pieces emitted by each failure link ("failure pops"); this implementation stores only their count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from marketloom.functions.expressions import quoted
from marketloom.llm.batches import WorkerSingleton, from_bytes, segmented_sum
from marketloom.llm.frames import unwrap_row, wrap_row
from marketloom.llm.words import WordCache

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_ROOT, _NOWHERE = 0, -1


def read_vocabulary(path: str) -> list[bytes]:
    """Read a SentencePiece ``.model``, or a text file with one piece per line and ``##`` marking continuation pieces.

    Word-initial pieces are returned with a leading space. Byte-fallback pieces are returned as single bytes.
    """
    if not path.endswith(".model"):
        lines = Path(path).read_bytes().split()
        return [
            line[2:] if line.startswith(b"##") and len(line) > 2 else b" " + line
            for line in lines
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_ids = (
        piece_id
        for piece_id in range(len(model))
        if not (model.is_control(piece_id) or model.is_unknown(piece_id))
    )
    entries = (
        (model.id_to_piece(piece_id), model.is_byte(piece_id)) for piece_id in piece_ids
    )
    return [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in entries
    ]


class LongestMatchTrie:
    """A vocabulary trie. Each node has a failure link and the number of pieces emitted by following it."""

    def __init__(self, pieces: Iterable[bytes]):
        self._edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._links, self._popped = [_NOWHERE] * len(self._edges), [0] * len(
            self._edges
        )
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                self._links[node], self._popped[node] = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                queue.append(node)
        self._cache = WordCache(self._count_each)

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links from ``node`` until ``byte`` matches; return the next node and emitted piece count."""
        pop_count = 0
        while True:
            node, pop_count = self._links[node], pop_count + self._popped[node]
            if node == _NOWHERE:
                return _NOWHERE, 0
            if byte in self._edges[node]:
                return self._edges[node][byte], pop_count

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize all of it."""
        edges = self._edges
        failure_links = self._links
        pop_counts = self._popped
        node, total = _ROOT, 0
        for byte in b" " + word:
            while (child := edges[node].get(byte)) is None:
                node, total = failure_links[node], total + pop_counts[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _ROOT:
            node, total = failure_links[node], total + pop_counts[node]
        return total if node == _ROOT else 0

    def _count_each(self, spans: pa.BinaryArray) -> pa.BinaryArray:
        words_by_span = [span.split() for span in spans.to_numpy(zero_copy_only=False)]
        piece_counts = np.array(
            [self.pieces_in(word) for words in words_by_span for word in words],
            np.int32,
        )
        counts = np.column_stack(
            [np.ones_like(piece_counts), np.maximum(piece_counts, 1), piece_counts == 0]
        )
        sums = segmented_sum(
            counts, np.r_[0, np.cumsum([len(words) for words in words_by_span])]
        )
        return from_bytes(sums, np.arange(len(sums) + 1) * sums[0].nbytes)

    def count(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = self._cache.apply(texts)
        sums = segmented_sum(
            data.view(np.int32).reshape(-1, len(_COUNT_COLUMNS)),
            offsets // (4 * len(_COUNT_COLUMNS)),
        )
        return pa.StructArray.from_arrays(
            [column.astype(np.int64) for column in sums.T], _COUNT_COLUMNS
        )


def count_tokens(
    docs: DataFrame, pieces: Iterable[bytes], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, in one pass without a shuffle.

    Words are separated by ASCII whitespace and have no length limit. A word that greedy matching cannot tokenize counts
    as one unknown token. Null and empty texts count as 0, and duplicate rows are counted independently. Existing
    columns with these three names are overwritten; all others pass through.
    """
    trie = WorkerSingleton(docs.sparkSession, LongestMatchTrie, list(pieces))
    counts = trie.column(
        LongestMatchTrie.count,
        "text",
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )
    counts_df = wrap_row(docs, text=quoted(text_col)).withColumn("counts", counts)
    return unwrap_row(counts_df.select("_row", "counts.*"), *_COUNT_COLUMNS)
