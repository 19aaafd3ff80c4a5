"""Write and read shards of token ids in training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each sequence a slot in
the epoch, and each range of slots is one shard: a raw matrix of little-endian ids followed by its CRC-32 in eight
bytes. A trainer reads the shards sequentially and can resume at any slot with a single seek. The output depends only on
the documents and the settings, not on the cluster or the input partitioning.

A null or empty text is encoded as just the end id, and a long text can span many sequences. Every row is written, even
if its id is null or duplicated. Other columns are ignored. Empty input produces a directory with no shards.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketloom.functions.arrays import concat_ranges
from marketloom.functions.expressions import quoted
from marketloom.llm.batches import to_bytes_and_offsets, from_bytes
from marketloom.llm.feistel import FeistelPermutation
from marketloom.llm.files import BinaryFileStore, stored
from marketloom.llm.token_ids import encode_packed_ids
from marketloom.operators.joins import lookup_join
from marketloom.operators.ranking import add_running_totals

_LAYOUT_FILENAME = "layout.json"
_CHECKSUM_BYTES = 8
# Documents are sorted by hash, and token counts are summed per hash prefix (stratum) of this many bits. Each stratum
# is about a gigabyte of a 100 TB corpus.
_STRATUM_BITS = 16
_SEQUENCE_SCHEMA = "slot bigint, sequence_id bigint, shard int, byte_offset bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. The last sequence is padded with ``end_id``; the writer sets ``n_tokens``."""

    end_id: int
    key: str = "epoch 0"
    sequence_length: int = 2_048
    shard_sequences: int = 4_096
    dtype: str = "<u2"
    n_tokens: int = 0

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps sequence ids to slots."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots_of(self, shard: int) -> range:
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.n_sequences),
        )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    layout: ShardLayout,
    waves: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ShardLayout:
    """Write a ``documents`` table of token offsets, the shards and finally ``layout.json`` to a new directory.

    Shards are written in up to ``waves`` passes, so only one pass's shuffle data is on executor disks at a time.
    """
    spark = docs.sparkSession
    store = BinaryFileStore(spark, path).create()
    ids = encode_packed_ids(
        spark, quoted(text_col), tokenizer_path, layout.end_id, layout.dtype
    )
    tokenized_df = _assign_token_offsets(
        docs.select(col(quoted(id_col)).alias("doc_id"), ids.alias("ids")),
        layout.id_bytes,
    )
    tokenized_df.select("doc_id", "start", "n_tokens").write.parquet(
        f"{store.path}/documents"
    )
    layout = replace(
        layout, n_tokens=tokenized_df.agg(F.sum("n_tokens")).first()[0] or 0
    )

    shards_per_wave = max(
        -(-layout.n_shards // waves), spark.sparkContext.defaultParallelism
    )
    for first_shard in range(0, layout.n_shards, shards_per_wave):
        wave = range(first_shard, min(first_shard + shards_per_wave, layout.n_shards))
        store.add(
            tokenized_df.select("start", "ids")
            .mapInArrow(
                partial(_split_into_fragments, layout, wave),
                "shard int, position bigint, ids binary",
            )
            .repartitionById(len(wave), "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda fragments: _assemble_shard(layout, fragments),
                "name string, content binary",
            )
        )
    store.write_note(_LAYOUT_FILENAME, json.dumps(asdict(layout)))
    return layout


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Return each sequence's slot, sequence id, shard, byte offset, ``n_tokens`` before padding, and ``ids``.

    Raises an error if a shard is missing or has the wrong size or checksum.
    """
    store = BinaryFileStore(spark, path)
    layout = ShardLayout(**json.loads(store.read_note(_LAYOUT_FILENAME)))
    shards_df = store.read("shard-*.bin")
    if (shard_count := shards_df.count()) != layout.n_shards:
        raise ValueError(
            f"{store.path} holds {shard_count} shards instead of {layout.n_shards}"
        )
    return shards_df.mapInArrow(partial(_parse_shards, layout), _SEQUENCE_SCHEMA)


def iter_sequences_from(uri: str, slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order starting at ``slot``, without requiring a Spark session.

    Each shard's size is validated on open. Its checksum is verified at the end, but only if it was read from the start.
    """
    filesystem, root = FileSystem.from_uri(uri)
    with filesystem.open_input_stream(f"{root}/{_LAYOUT_FILENAME}") as layout_file:
        layout = ShardLayout(**json.loads(layout_file.read()))
    for shard in range(slot // layout.shard_sequences, layout.n_shards):
        slots = layout.slots_of(shard)
        num_skipped = min(max(slot - slots.start, 0), len(slots))
        path, checksum = f"{root}/{shard_name(shard)}", 0
        with filesystem.open_input_file(path) as file:
            if file.size() != len(slots) * layout.stride + _CHECKSUM_BYTES:
                raise ValueError(f"{path} is damaged")
            file.seek(num_skipped * layout.stride)
            for _ in slots[num_skipped:]:
                ids = np.frombuffer(
                    file.read(layout.stride), layout.dtype, layout.sequence_length
                )
                checksum = zlib.crc32(ids, checksum)
                yield ids
            if not num_skipped and file.read(_CHECKSUM_BYTES) != checksum.to_bytes(
                _CHECKSUM_BYTES, "little"
            ):
                raise ValueError(f"{path} is damaged")


def _assign_token_offsets(encoded_df: DataFrame, id_bytes: int) -> DataFrame:
    """Materialize the documents in content-hash order and assign each its global token offset."""
    running_total_expr = "sum(n_tokens) OVER (PARTITION BY stratum ORDER BY place, doc_id ROWS UNBOUNDED PRECEDING)"
    ordered_df = stored(
        encoded_df.selectExpr(
            "*",
            f"length(ids) div {id_bytes} AS n_tokens",
            "xxhash64(doc_id, ids) AS place",
        )
        .selectExpr("*", f"shiftright(place, {64 - _STRATUM_BITS}) AS stratum")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "stratum",
            f"{running_total_expr} - n_tokens AS within",
            "ids",
        )
    )
    stratum_totals_df = ordered_df.groupBy("stratum").agg(
        F.sum("n_tokens").alias("tokens")
    )
    stratum_offsets_df = add_running_totals(
        stratum_totals_df, [], ["stratum"], upto="tokens"
    ).selectExpr("stratum", "upto - tokens AS lift")
    return lookup_join(ordered_df, stratum_offsets_df, ["stratum"]).selectExpr(
        "doc_id", "lift + within AS start", "n_tokens", "ids"
    )


def _split_into_fragments(
    layout: ShardLayout, wave: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the fragments in ``wave`` with their shard and position."""
    sequence_length = layout.sequence_length
    for batch in batches:
        data, offsets = to_bytes_and_offsets(batch["ids"])
        doc_starts = batch["start"].to_numpy()
        fragment_counts = (
            (doc_starts + np.diff(offsets) // layout.id_bytes - 1) // sequence_length
            - doc_starts // sequence_length
            + 1
        )
        doc_indices = np.repeat(np.arange(len(doc_starts)), fragment_counts)
        sequence_ids = concat_ranges(doc_starts // sequence_length, fragment_counts)
        fragment_starts = np.maximum(
            sequence_ids * sequence_length, doc_starts[doc_indices]
        )
        fragment_offsets = np.r_[
            offsets[doc_indices]
            + (fragment_starts - doc_starts[doc_indices]) * layout.id_bytes,
            len(data),
        ]
        shards, row_indices = np.divmod(
            layout.order.forward(sequence_ids), layout.shard_sequences
        )
        columns = {
            "shard": shards.astype(np.int32),
            "position": row_indices * sequence_length
            + fragment_starts % sequence_length,
        }
        in_wave = (shards >= wave.start) & (shards < wave.stop)
        yield pa.record_batch(
            columns | {"ids": from_bytes(data, fragment_offsets)}
        ).filter(in_wave)


def _assemble_shard(layout: ShardLayout, fragments: pa.Table) -> pa.Table:
    shard = fragments["shard"][0].as_py()
    content = np.empty(
        len(layout.slots_of(shard)) * layout.stride + _CHECKSUM_BYTES, np.uint8
    )
    matrix = content[:-_CHECKSUM_BYTES]
    matrix.view(layout.dtype)[:] = layout.end_id
    for batch in fragments.to_batches():
        data, offsets = to_bytes_and_offsets(batch["ids"])
        for target_offset, start, end in zip(
            batch["position"].to_numpy() * layout.id_bytes, offsets, offsets[1:]
        ):
            matrix[target_offset : target_offset + end - start] = data[start:end]
    content[-_CHECKSUM_BYTES:] = list(
        zlib.crc32(matrix).to_bytes(_CHECKSUM_BYTES, "little")
    )
    return pa.table(
        {
            "name": [shard_name(shard)],
            "content": from_bytes(content, np.array([0, len(content)])),
        }
    )


def _parse_shards(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, file_offsets = to_bytes_and_offsets(batch["content"])
        for path, content in zip(
            batch["path"].to_pylist(), np.split(data, file_offsets[1:-1])
        ):
            shard = int(re.search(r"(\d+)\.bin$", path)[1])
            slots = np.array(layout.slots_of(shard))
            matrix, checksum = np.split(content, [len(slots) * layout.stride])
            if checksum.tobytes() != zlib.crc32(matrix).to_bytes(
                _CHECKSUM_BYTES, "little"
            ):
                raise ValueError(f"{path} is damaged")
            sequence_ids = layout.order.backward(slots)
            offsets = np.arange(len(slots) + 1) * layout.stride
            remaining_tokens = layout.n_tokens - sequence_ids * layout.sequence_length
            yield pa.record_batch(
                {
                    "slot": slots,
                    "sequence_id": sequence_ids,
                    "shard": np.full(len(slots), shard, np.int32),
                    "byte_offset": offsets[:-1],
                    "n_tokens": np.minimum(remaining_tokens, layout.sequence_length),
                    "ids": from_bytes(matrix, offsets),
                }
            )
