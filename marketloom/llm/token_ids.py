"""Encode texts as packed little-endian token ids, using a ``tokenizers`` JSON or a ``.tiktoken`` file."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from marketloom.llm.batches import WorkerSingleton, to_values_and_offsets, from_bytes
from marketloom.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from marketloom.llm.words import WordCache

# Covers each kind of word/whitespace boundary. Encoding it whole and word by word must produce the same ids.
_BOUNDARY_PROBE_TEXT = "One two,  three.\n\nFour\tfive 66 it's\n"


def _build_huggingface_encoder(
    tokenizer_json: str,
) -> Callable[[list[str]], list[list[int]]]:
    # Disable tokenizer threading, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _build_tiktoken_encoder(
    tokens: list[bytes],
) -> Callable[[list[str]], list[list[int]]]:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: list(map(encoding.encode_ordinary, texts))


class _TokenEncoder:
    def __init__(self, vocabulary: str | list[bytes], dtype: str):
        self._ids_of = (
            _build_huggingface_encoder(vocabulary)
            if isinstance(vocabulary, str)
            else _build_tiktoken_encoder(vocabulary)
        )
        self._dtype = np.dtype(dtype)
        self._cache = WordCache(self.encode_each)

    def encode_each(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        decoded = [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        ids, offsets = to_values_and_offsets(
            pa.array(self._ids_of(decoded), pa.list_(pa.uint32()))
        )
        if ids.max(initial=0) > np.iinfo(self._dtype).max:
            raise ValueError(f"the tokenizer's ids do not fit in {self._dtype}")
        return from_bytes(ids.astype(self._dtype), offsets * self._dtype.itemsize)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return from_bytes(*self._cache.apply(texts))


def encode_packed_ids(
    spark: SparkSession,
    text_col: Column | str,
    tokenizer_path: str,
    end_id: int,
    dtype: str = "<u4",
) -> Column:
    """Return a binary column of the full text's token ids followed by ``end_id``. Null or empty text gives ``end_id``.

    Special-token strings in the input are encoded as ordinary text. The tokenizer must split on whitespace before
    merging, as byte-level and word-level BPE do, so that each distinct word can be encoded once and cached.
    """
    is_tiktoken = tokenizer_path.endswith(".tiktoken")
    vocabulary = (
        read_ranks(tokenizer_path)
        if is_tiktoken
        else Path(tokenizer_path).read_text(encoding="utf-8")
    )
    encoder = _TokenEncoder(vocabulary, dtype)
    probe_texts = pa.array([_BOUNDARY_PROBE_TEXT], pa.binary())
    if not encoder.encode(probe_texts).equals(encoder.encode_each(probe_texts)):
        raise ValueError(f"{tokenizer_path} forms tokens across white space")
    ids = WorkerSingleton(spark, _TokenEncoder, vocabulary, dtype).column(
        _TokenEncoder.encode, text_col, "binary"
    )
    return concat(ids, lit(np.array(end_id, dtype).tobytes()))
