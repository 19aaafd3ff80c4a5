"""Build packed training sequences from raw documents: quality filtering, language ID, near-deduplication, packing.

Each stage takes a SparkSession, the full output of the previous stage, and the source table directory. The three
filter stages pass retained rows through unchanged, including any extra columns. Null and empty texts are dropped in the
first stage and duplicate rows in the third. Texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm.files import stored
from marketloom.llm.language import LanguageTrainer
from marketloom.llm.quality import RuleCascade
from marketloom.llm.queries import (
    NEAR_DUPLICATE_SIMHASH,
    PIECE_REPORT_COLUMNS,
    pack_documents,
)
from marketloom.llm.tables import read_corpus_table
from marketloom.settings import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return RuleCascade().fit(docs).keep(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and drop texts it cannot confidently classify."""
    return LanguageTrainer().fit(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return NEAR_DUPLICATE_SIMHASH.keep(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2,048-token sequence."""
    packed_df = pack_documents(docs).placed(*PIECE_REPORT_COLUMNS, "ids")
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
