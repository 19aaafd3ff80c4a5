"""Pack documents into training sequences by solving a cutting-stock problem.

A document is split only if it is longer than a sequence. A linear programme over the histogram of piece lengths selects
the cutting patterns, and the n-th piece of each size class is assigned to the n-th slot for that class. Token ids are
persisted once; only narrow rows are ranked and shuffled to compute the layout.

A null or empty text becomes a document containing only the end id, and a very long text fills whole sequences. Every
row is packed, even if its id is null or duplicated. Ties are broken by id and position. Other columns are ignored, and
empty input produces no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from marketloom.functions.expressions import to_columns, quoted
from marketloom.llm import cutting_stock
from marketloom.llm.files import stored
from marketloom.llm.token_ids import encode_packed_ids
from marketloom.operators.ranking import add_range_partitioned_totals
from marketloom.runtime import SizedDataFrame, collect_at_most, literal_table

_ID_BYTES = 4


@dataclass(frozen=True)
class PackingResult:
    """Document ``pieces`` and their ``layout``, with ``piece_id`` as the join key.

    A piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). The
    layout gives its ``sequence_id`` and its ``offset`` within that sequence; both start at 0 and leave no gaps.
    """

    pieces: DataFrame
    layout: DataFrame
    capacity: int

    def placed(self, *columns: str) -> DataFrame:
        """Select SQL expressions from the pieces and join the layout. Token ids are shuffled only if selected."""
        return (
            self.pieces.selectExpr("piece_id", *columns)
            .join(self.layout, "piece_id")
            .drop("piece_id")
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with ``ids`` padded to capacity, ``n_tokens``, ``doc_ids`` and ``offsets``."""
        pad_hex = np.array(pad_id, "<u4").tobytes().hex()
        concat_ids_sql = (
            "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids))"
        )
        return (
            self.placed("doc_id", "length", "ids")
            .groupBy("sequence_id")
            .agg(
                *to_columns(
                    "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
                    "sum(length) AS n_tokens",
                )
            )
            .selectExpr(
                "sequence_id",
                f"rpad({concat_ids_sql}, {self.capacity * _ID_BYTES}, X'{pad_hex}') AS ids",
                "n_tokens",
                "pieces.doc_id AS doc_ids",
                "pieces.offset AS offsets",
            )
        )


def pack_sequences(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2_048,
    max_sizes: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PackingResult:
    """Tokenize whole documents, append ``end_id`` to each, and pack them into sequences of ``capacity`` tokens.

    For planning, lengths are rounded up to at most ``max_sizes`` size classes. More classes reduce padding but take
    longer to solve.
    """
    token_ids = encode_packed_ids(
        docs_df.sparkSession, quoted(text_col), tokenizer_path, end_id
    )
    pieces_df = stored(
        docs_df.select(col(quoted(id_col)).alias("doc_id"), token_ids.alias("ids"))
        .selectExpr("*", f"length(ids) div {_ID_BYTES} AS doc_tokens")
        .selectExpr("*", f"explode(sequence(0L, doc_tokens - 1, {capacity})) AS start")
        .selectExpr(
            "monotonically_increasing_id() AS piece_id",
            "doc_id",
            "start",
            f"least(doc_tokens - start, {capacity}) AS length",
            "doc_tokens",
            f"substr(ids, int(start * {_ID_BYTES} + 1), {capacity * _ID_BYTES}) AS ids",
        )
    )
    return PackingResult(
        pieces_df, compute_layout(pieces_df, capacity, max_sizes), capacity
    )


def compute_layout(
    pieces_df: DataFrame, capacity: int, max_sizes: int = 256
) -> DataFrame:
    """Assign each ``piece_id`` a ``sequence_id`` and ``offset`` based on its ``length``, ``doc_id`` and ``start``.

    ``pieces_df`` is scanned several times, so it should be persisted. No piece may be empty or longer than ``capacity``.
    """
    spark = pieces_df.sparkSession
    histogram = sorted(
        collect_at_most(
            pieces_df.groupBy("length").count(), capacity, "different lengths"
        )
    )
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    sizes = cutting_stock.select_size_classes(lengths, counts, max_sizes)
    size_classes = np.searchsorted(sizes, lengths)
    patterns = cutting_stock.plan(
        sizes, np.bincount(size_classes, counts, len(sizes)).astype(np.int64), capacity
    )

    # Both lookup tables are safe to broadcast: they are bounded by the capacity and the number of size classes.
    size_lookup_df = literal_table(
        spark, zip(lengths.tolist(), size_classes.tolist()), "length bigint, size int"
    )
    placements_df = literal_table(
        spark,
        _iter_placements(patterns),
        "size int, after bigint, upto bigint, share int, opening bigint",
    )
    classified_df = pieces_df.select("piece_id", "doc_id", "start", "length").join(
        broadcast(size_lookup_df), "length"
    )
    num_pieces = int(counts.sum())
    return (
        add_range_partitioned_totals(
            SizedDataFrame(classified_df, num_pieces, 56 * num_pieces),
            ["size"],
            ["doc_id", "start", "length", "piece_id"],
            rank="1",
        )
        .join(broadcast(placements_df), "size")
        .filter("rank > after AND rank <= upto")
        .selectExpr(
            "piece_id",
            "length",
            "rank",
            "opening + (rank - after - 1) div share AS sequence_id",
        )
        .selectExpr(
            "piece_id",
            "sequence_id",
            "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, rank) - length AS offset",
        )
    )


def _iter_placements(patterns: list[cutting_stock.CuttingPattern]) -> Iterator[tuple]:
    """Yield each size class of each pattern with its rank range, pieces per sequence and first sequence id."""
    assigned_counts, first_sequence_id = {}, 0
    for piece_counts, repeats in patterns:
        for size_class in np.flatnonzero(piece_counts).tolist():
            rank_offset = assigned_counts.get(size_class, 0)
            pieces_per_sequence = int(piece_counts[size_class])
            assigned_counts[size_class] = rank_offset + pieces_per_sequence * repeats
            yield size_class, rank_offset, assigned_counts[
                size_class
            ], pieces_per_sequence, first_sequence_id
        first_sequence_id += repeats
