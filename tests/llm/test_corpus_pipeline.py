from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from marketloom.llm.tables import SCHEMAS
from marketloom.runtime import literal_table, materialize
from tests.llm.corpus import reference_token_ids, generate_text

# Synthetic test corpus with two languages, duplicates and low-quality documents.
CLEAN_DOCS = [(seed, generate_text(seed, 90), "aa") for seed in range(30)] + [
    (30, generate_text(30, 20_000), None)
]
CLEAN_DOCS += [
    (seed, generate_text(seed, 90, "sch ür ein ach ung ke zu pf"), "bb")
    for seed in range(31, 60)
]
CLEAN_DOCS += [(None, generate_text(99, 90), "aa")]
LOW_QUALITY_DOCS = [
    (100, None, None),
    (101, "", "aa"),
    (102, "too short", "aa"),
    (103, generate_text(103, 90).replace(" ", " | "), "aa"),
]
FOREIGN_LANGUAGE_DOCS = [(110, generate_text(110, 90, "да не по ст ов ра жи лю"), None)]
DUPLICATE_DOCS = [
    (120, CLEAN_DOCS[3][1], "aa"),
    (121, CLEAN_DOCS[30][1] + " More.", "aa"),
    CLEAN_DOCS[5],
]
ROWS = [
    (*row, None, None)
    for row in CLEAN_DOCS + LOW_QUALITY_DOCS + FOREIGN_LANGUAGE_DOCS + DUPLICATE_DOCS
]


def test_each_stage_filters_expected_documents_and_remainder_is_packed(spark):
    docs = literal_table(spark, ROWS, SCHEMAS["documents"]).selectExpr(
        "*", "1 AS rejected", "2 AS words", "3 AS id"
    )
    columns = docs.columns
    for (_, stage), expected_rows in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS + FOREIGN_LANGUAGE_DOCS + DUPLICATE_DOCS,
            CLEAN_DOCS + DUPLICATE_DOCS,
            CLEAN_DOCS,
        ],
    ):
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == columns
        assert Counter(map(tuple, docs.collect())) == Counter(
            (*row, None, None, 1, 2, 3) for row in expected_rows
        )

    packed_token_counts = Counter()
    for piece in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        packed_token_counts[piece.doc_id] += len(piece.ids) // 4
    expected_ids = reference_token_ids(
        "word_bpe_49k.json", [row[1] for row in CLEAN_DOCS]
    )
    assert packed_token_counts == {
        row[0]: len(token_ids) + 1 for row, token_ids in zip(CLEAN_DOCS, expected_ids)
    }


def test_run_returns_empty_output_when_all_documents_are_filtered_out(spark, tmp_path):
    low_quality_table = pa.table(
        dict(zip(["doc_id", "text", "lang"], zip(*LOW_QUALITY_DOCS)))
    )
    pq.write_table(low_quality_table, tmp_path / "documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert pieces.collect() == []
