import shutil
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketloom.llm import queries
from marketloom.llm.feistel import FeistelPermutation
from marketloom.llm.tables import resolve_tokenizer_path
from marketloom.llm.training_order import (
    ShardLayout,
    iter_sequences_from,
    read_sequences,
    shard_name,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    read_document_texts,
)

TOKENIZER = "byte_bpe_50k.json"
END = 50_256
LAYOUT = ShardLayout(END, sequence_length=32, shard_sequences=50)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(1, 3_000)),
    *[(50, generate_text(2, 7))] * 20,
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    docs = documents(spark, ROWS).selectExpr("*", "1 AS ids", "2 AS start")
    return shard_dir, write_shards(
        docs, shard_dir, resolve_tokenizer_path(TOKENIZER), LAYOUT
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_007])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.backward(slots).tolist()


def test_different_keys_give_uncorrelated_permutations():
    first, second = (
        FeistelPermutation(10_000, key).forward(np.arange(10_000))
        for key in ("epoch 0", "epoch 1")
    )
    assert (
        np.abs(
            np.corrcoef([first, second, np.roll(first, 1), np.arange(10_000)])
            - np.eye(4)
        ).max()
        < 0.04
    )


def test_shards_contain_every_document(written):
    shard_dir, layout = written
    sequences_by_slot = np.array(list(iter_sequences_from(str(shard_dir))))
    token_stream = sequences_by_slot[
        layout.order.forward(np.arange(layout.n_sequences))
    ].ravel()
    doc_index = pq.read_table(shard_dir / "documents").sort_by("start").to_pylist()
    actual = Counter(
        (doc["doc_id"], tuple(token_stream[doc["start"] :][: doc["n_tokens"]]))
        for doc in doc_index
    )
    expected_ids = reference_token_ids(TOKENIZER, [text for _, text in ROWS])
    assert actual == Counter(
        (row[0], (*token_ids, END)) for row, token_ids in zip(ROWS, expected_ids)
    )
    assert np.diff(
        [*(doc["start"] for doc in doc_index), layout.n_tokens]
    ).tolist() == [doc["n_tokens"] for doc in doc_index]
    assert (token_stream[layout.n_tokens :] == END).all() and layout.n_shards > 4


def test_reading_resumes_at_any_slot(spark, written):
    shard_dir, layout = written
    sequences = sorted(read_sequences(spark, shard_dir).collect())
    assert [row.slot for row in sequences] == sorted(
        row.sequence_id for row in sequences
    )
    for slot in (0, 1, 50, 149, layout.n_sequences - 1, layout.n_sequences):
        assert [ids.tobytes() for ids in iter_sequences_from(str(shard_dir), slot)] == [
            row.ids for row in sequences[slot:]
        ]


def test_shard_files_do_not_depend_on_partitioning(spark, written, tmp_path):
    shard_dir, layout = written
    equivalent_tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    write_shards(
        documents(spark, ROWS[::-1]).repartition(3),
        tmp_path,
        equivalent_tokenizer_path,
        LAYOUT,
        waves=1,
    )
    for name in map(shard_name, range(layout.n_shards)):
        assert (tmp_path / name).read_bytes() == (shard_dir / name).read_bytes()


# Simulate corruption by overwriting or removing the first two bytes of a shard.
@pytest.mark.parametrize("opening", [b"xx", b""], ids=["changed", "shortened"])
def test_both_readers_raise_on_corrupt_shard(spark, written, tmp_path, opening):
    corrupt_dir = shutil.copytree(
        written[0], tmp_path / "damaged", ignore=shutil.ignore_patterns("*.crc")
    )
    (corrupt_dir / shard_name(0)).write_bytes(
        opening + (corrupt_dir / shard_name(0)).read_bytes()[2:]
    )
    with pytest.raises(Exception, match="is damaged"):
        read_sequences(spark, corrupt_dir).collect()
    with pytest.raises(ValueError, match="is damaged"):
        list(iter_sequences_from(str(corrupt_dir)))


def test_both_readers_raise_on_missing_shard(spark, written, tmp_path):
    incomplete_dir = shutil.copytree(
        written[0], tmp_path / "partial", ignore=shutil.ignore_patterns(shard_name(2))
    )
    with pytest.raises(ValueError, match="shards instead of"):
        read_sequences(spark, incomplete_dir)
    with pytest.raises(FileNotFoundError):
        list(iter_sequences_from(str(incomplete_dir)))


def test_write_rejects_existing_output_and_too_narrow_dtype(spark, written, tmp_path):
    with pytest.raises(FileExistsError):
        write_shards(
            documents(spark, ROWS),
            written[0],
            resolve_tokenizer_path(TOKENIZER),
            LAYOUT,
        )
    with pytest.raises(ValueError, match="do not fit"):
        write_shards(
            documents(spark, ROWS),
            tmp_path,
            resolve_tokenizer_path(TOKENIZER),
            ShardLayout(0, dtype="u1"),
        )


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(
            documents(spark, []), tmp_path, resolve_tokenizer_path(TOKENIZER), LAYOUT
        ).n_shards
        == 0
    )
    assert (
        read_sequences(spark, tmp_path).collect()
        == list(iter_sequences_from(str(tmp_path)))
        == []
    )


def test_query_token_total_matches_reference(spark, tables):
    expected_total = sum(
        len(ids) + 1
        for ids in reference_token_ids(TOKENIZER, read_document_texts(tables))
    )
    assert (
        sum(row.n_tokens for row in queries.training_shards(spark, tables).collect())
        == expected_total
    )
