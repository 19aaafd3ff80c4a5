import hashlib
import random

import pytest
import tiktoken

from marketloom.llm import queries
from marketloom.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    PrefixTable,
    read_ranks,
)
from marketloom.llm.tables import resolve_tokenizer_path
from marketloom.runtime import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
)

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "1",
    "é",
    " ",
    " ",
    "語",
    "😀",
    ".",
    "=",
]


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


def build_reference_encoding(
    ranks_path: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(read_ranks(ranks_path))}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def random_text(rng: random.Random, max_fragments: int = 25) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def test_round_trip_query_matches_tiktoken(spark, tables, ranks_path):
    encode = build_reference_encoding(ranks_path).encode_ordinary
    expected = []
    for text in read_document_texts(tables):
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, encode(text))), text)
        )
        expected.append((len(encode(text)), *digests))
    assert sorted(
        row[1:] for row in queries.byte_pair_round_trip(spark, tables).collect()
    ) == sorted(expected)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks_path):
    rng = random.Random(1)
    codec = BytePairCodec(spark, ranks_path)
    encode = build_reference_encoding(ranks_path).encode_ordinary
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *(random_text(rng) for _ in range(2_000)),
    ]
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", codec.encode("text")
    )
    actual = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert (row.ids, row.decoded.decode()) == (
            encode(row.text or ""),
            row.text or "",
        )
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_prefix_table_reuses_entries_for_unchanged_prefix(ranks_path):
    rng = random.Random(2)
    table = PrefixTable(read_ranks(ranks_path))
    encode_unsplit = build_reference_encoding(ranks_path, r"[\s\S]+").encode_ordinary
    text = ""
    for _ in range(500):
        prefix = text[: rng.randint(0, len(text))]
        text = prefix + random_text(rng)
        assert table.rewrite(text.encode()) >= len(prefix.encode())
        assert list(table.ids()) == encode_unsplit(text)


def test_append_and_splice_match_full_reencoding(spark, ranks_path):
    rng = random.Random(3)
    codec = BytePairCodec(spark, ranks_path)
    encode = build_reference_encoding(ranks_path).encode_ordinary
    rows = [("", None, 0, 5, None)]
    for text in (random_text(rng, 40) for _ in range(600)):
        rows.append(
            (
                text,
                encode(text),
                *sorted(rng.choices(range(len(text) + 2), k=2)),
                random_text(rng, 3),
            )
        )
    edits_df = literal_table(
        spark, rows, "text string, ids array<int>, start int, stop int, new string"
    )
    edits_df = edits_df.withColumn(
        "edited", codec.splice("ids", "start", "stop", "new")
    )
    for row in edits_df.withColumn("longer", codec.append("ids", "new")).collect():
        assert row.edited == encode(
            row.text[: row.start] + (row.new or "") + row.text[row.stop :]
        )
        assert row.longer == encode(row.text + (row.new or ""))


def test_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        PrefixTable([bytes([byte]) for byte in range(256)] + [b"abc"])
