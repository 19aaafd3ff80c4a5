"""Queries that run each corpus operator over a full table, given a SparkSession and a directory of tables."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm import quality, training_order, warc
from marketloom.llm.byte_pairs import BytePairCodec
from marketloom.llm.language import LanguageTrainer
from marketloom.llm.nearest import ProjectedKnnSearch
from marketloom.llm.packing import PackingResult, pack_sequences
from marketloom.llm.simhash import SimHash
from marketloom.llm.tables import read_corpus_table, resolve_tokenizer_path
from marketloom.llm.token_counts import count_tokens, read_vocabulary
from marketloom.runtime import new_scratch_path, materialize

NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=2)
PIECE_REPORT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "crc32(ids) AS ids_crc32",
    "doc_tokens",
)

_QUALITY_REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_END_OF_TEXT_ID = 50_256


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five quality metrics per document, whether it is too short or repetitive, and whether it passes all rules."""
    docs_df = _texts(spark, data_dir)
    return (
        quality.RuleCascade()
        .fit(docs_df)
        .assess(docs_df, _QUALITY_REPORT_COLUMNS)
        .selectExpr(
            "doc_id",
            *_QUALITY_REPORT_COLUMNS,
            f"{quality.TOO_SHORT.rejects} OR {quality.REPEATED_PHRASES.rejects} AS base_failed",
            "rejected_by IS NULL AS kept",
        )
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards as shuffled 2,048-token sequences, then read back one row per sequence."""
    output_path = new_scratch_path(spark, "shards")
    layout = training_order.ShardLayout(_END_OF_TEXT_ID)
    training_order.write_shards(
        _texts(spark, data_dir),
        output_path,
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
        layout,
    )
    return training_order.read_sequences(spark, output_path).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document, for budgeting a training run."""
    return count_tokens(
        _texts(spark, data_dir),
        read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model")),
    ).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = NEAR_DUPLICATE_SIMHASH.groups(_texts(spark, data_dir))
    return clusters_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return (
        _texts(spark, data_dir)
        .select("doc_id", codec.round_trip("text").alias("trip"))
        .selectExpr(
            "doc_id",
            "bigint(size(trip.ids)) AS n_tokens",
            "sha2(array_join(CAST(trip.ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(trip.decoded, 256) AS decoded_sha256",
        )
    )


def pack_documents(docs_df: DataFrame) -> PackingResult:
    """Pack documents into sequences of 2,048 word-level BPE tokens, terminating each document with token id 1."""
    return pack_sequences(
        docs_df, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=2_048
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in the packed sequences."""
    return pack_documents(_texts(spark, data_dir)).placed(*PIECE_REPORT_COLUMNS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in 16 KiB segments, read them back, and return each payload's size, digest and record type."""
    output_path = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        output_path,
        warc.Archiver(segment_bytes=16 << 10),
    )
    records_df = warc.read_records(spark, output_path).selectExpr(
        "* EXCEPT (archive, url, payload)",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS digest",
    )
    return warc.resolve_revisits(
        materialize(records_df), ["payload_bytes", "digest"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        f"{_hex_to_base32('digest')} AS payload_digest",
        "record_type",
        "refers_to",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return ProjectedKnnSearch(k=10).neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the third marked ``held_out`` from training."""
    held_out_sql = "(crc32(string(doc_id)) % 3 = 1) IS TRUE AS held_out"
    docs_df = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", held_out_sql, "text", "lang"
    )
    return (
        LanguageTrainer()
        .fit(docs_df.filter("NOT held_out"))
        .identify(docs_df.drop("lang"))
        .drop("text")
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _hex_to_base32(digest_col: str) -> str:
    """Build a SQL expression that converts a 40-digit hex digest to RFC 4648 base32, 40 bits at a time."""
    chunk_exprs = (
        f"lpad(conv(substr({digest_col}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    return f"translate(concat({', '.join(chunk_exprs)}), '{conv_alphabet}', '{string.ascii_uppercase}234567')"
