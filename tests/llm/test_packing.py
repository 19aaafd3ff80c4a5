import itertools
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketloom.llm import cutting_stock, queries
from marketloom.llm.packing import pack_sequences
from marketloom.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
)

TOKENIZER = "word_bpe_49k.json"


def validated_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting contiguous sequence IDs and offsets and no capacity overflow."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_query_packs_every_token_once_with_low_padding(spark, larger_tables):
    docs = pq.read_table(f"{larger_tables}/documents.parquet").to_pydict()
    tokens_by_doc = {
        doc_id: [*token_ids, 1]
        for doc_id, token_ids in zip(
            docs["doc_id"], reference_token_ids(TOKENIZER, docs["text"])
        )
    }
    pieces = queries.packed_pieces(spark, larger_tables).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(validated_sequence_lengths(pieces, 2_048)) > 0.99 * 2_048


def test_packs_edge_case_long_and_duplicate_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 5_000)),
        (None, "x " * 63),
        *[(50, generate_text(2, 5))] * 300,
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS ids", "2 AS start", "3 AS length"
    )
    unpacked = Counter()
    for sequence in (
        pack_sequences(
            docs, resolve_tokenizer_path(TOKENIZER), 1, capacity=64, max_sizes=6
        )
        .sequences(pad_id=7)
        .collect()
    ):
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == 64 and (ids[sequence.n_tokens :] == 7).all()
        unpacked.update(
            zip(
                sequence.doc_ids,
                map(tuple, np.split(ids[: sequence.n_tokens], sequence.offsets[1:])),
            )
        )
    tokenized_docs = [
        (row[0], [*token_ids, 1])
        for row, token_ids in zip(
            rows, reference_token_ids(TOKENIZER, [text for _, text in rows])
        )
    ]
    assert unpacked == Counter(
        (doc_id, tuple(token_ids[start : start + 64]))
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 64)
    )


def test_empty_input(spark):
    assert queries.pack_documents(documents(spark, [])).placed("doc_id").collect() == []


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 4, 7, 9, 16])
    patterns = np.array(
        list(itertools.product(*(range(20 // size + 1) for size in sizes)))
    )
    for prices in rng.normal(0.5, 1, (200, 5)) * sizes:
        best_pattern = cutting_stock.solve_knapsack(sizes, prices, 20)
        assert best_pattern @ sizes <= 20
        assert best_pattern @ prices == pytest.approx(
            (patterns[patterns @ sizes <= 20] @ prices).max()
        )


def test_column_generation_improves_on_greedy_basis_and_is_near_optimal():
    rng, n_improved = np.random.default_rng(2), 0
    for _ in range(100):
        sizes, demand = np.sort(
            rng.choice(np.arange(15, 70), 6, replace=False)
        ), rng.integers(100, 900, 6)
        patterns, repeats = cutting_stock.solve_lp_relaxation(sizes, demand, 100)
        assert (
            repeats @ patterns == pytest.approx(demand, abs=1e-3)
            and repeats.min() > -1e-6
        )
        # Scaling the dual prices so that no feasible pattern's value exceeds 1 gives a valid lower bound.
        all_patterns = np.array(
            list(itertools.product(*(range(100 // size + 1) for size in sizes)))
        )
        prices = np.linalg.solve(patterns, np.ones(6))
        lower_bound = max(
            prices
            @ demand
            / (all_patterns[all_patterns @ sizes <= 100] @ prices).max(),
            sizes @ demand / 100,
        )
        assert repeats.sum() <= 1.01 * lower_bound
        n_improved += (
            repeats.sum()
            < cutting_stock.build_greedy_basis(sizes, demand, 100)[1].sum() - 1
        )
    assert n_improved >= 10


def test_plan_beats_first_fit_decreasing_on_its_worst_case():
    # First-fit decreasing needs 11,000 sequences here.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6_000, 6_000, 6_000])
    plan = cutting_stock.plan(sizes, demand, 100)
    assert sum(pattern.repeats for pattern in plan) == 9_000
    assert (sum(pattern.repeats * pattern.pieces for pattern in plan) == demand).all()


def test_inverts_matrix_with_zero_diagonal():
    matrix = np.random.default_rng(4).integers(0, 5, (40, 40)) * (
        1 - np.eye(40, dtype=int)
    )
    assert cutting_stock.invert_matrix(matrix) @ matrix == pytest.approx(
        np.eye(40), abs=1e-9
    )


def test_plan_does_not_hang_after_fork():
    script = """
import subprocess, numpy
from marketloom.llm.cutting_stock import plan
subprocess.run(["true"], preexec_fn=lambda: None)
plan(numpy.arange(1, 257) * 8, numpy.full(256, 5), 2048)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )
