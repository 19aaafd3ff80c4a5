"""Sample texts and DataFrame helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marketloom.llm.tables import resolve_tokenizer_path
from marketloom.runtime import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  words",
    "It's   they'll\n\n 'S 123 4,5\t\x0b\x0c end \n",
    "no  break  　\n\x85 x\x1c y",
    "ÉCOLE Straße ΟΔΟΣ İstanbul é ́ café  à",
    "日本語のテキスト 😀😀 \U0001d518",
    "nul\0byte <|endoftext|> <|startoftext|>",
    "a" * 5_000 + " " * 300 + "=" * 700,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sa vor ne li da pe gu"
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_document_texts(folder: str) -> list[str]:
    return pq.read_table(f"{folder}/documents.parquet")["text"].to_pylist()


def documents(spark: SparkSession, rows) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string")


def reference_token_ids(file_name: str, texts: list[str | None]) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
