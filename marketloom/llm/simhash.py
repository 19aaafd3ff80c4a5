"""Near-duplicate clustering with SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document. Two
fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit blocks. Fingerprints that
match on a block form a bucket, so each query only searches its own buckets. A bucket is split into shards with one
BK-tree each, and each tree is broadcast to the bucket's other shards. A bucket that would need too many shards is split
recursively on blocks of its remaining bits. No match is missed, and tree size and work per fingerprint are bounded.

A null text or one without words has fingerprint 0 and is matched like any other. A text with fewer words than the
shingle size is a single shingle. Texts are never truncated. Rows are grouped by text only, even if their ids are null
or duplicated. Empty input produces an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr, to_json, xxhash64

from marketloom.functions.expressions import to_columns, quoted
from marketloom.llm import bk_trees
from marketloom.llm.batches import to_values_and_offsets, segmented_sum
from marketloom.llm.components import connected_components, stars
from marketloom.llm.frames import with_column_evaluated_once, unwrap_row, wrap_row
from marketloom.llm.words import split_words
from marketloom.operators.joins import lookup_join, union_all
from marketloom.operators.ranking import top_k
from marketloom.runtime import materialize, measure

_ALL_BITS_MASK = -1
_TEXT_BATCH_SIZE = 64
_ROW_KEY = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class SimHash:
    """Match texts whose word-shingle fingerprints differ in at most ``max_distance`` bits.

    ``shard_rows`` is the target tree size and ``max_shards`` caps the trees per bucket; neither affects the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    shard_rows: int = 1_024
    max_shards: int = 32
    key: str = "doc_id"
    text: str = "text"

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``id``, ``text_hash`` and ``fingerprint`` for each row.

        The fingerprint is the bitwise majority of the shingles' XXH64 hashes, computed after ASCII lowercasing.
        """
        lowercase_expr = (
            f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        )
        shingle_args = ", ".join(
            [
                "word",
                *(
                    f"get(words, i + {offset})"
                    for offset in range(1, self.shingle_words)
                ),
            ]
        )
        start_words_expr = (
            f"slice(words, 1, greatest(size(words) - {self.shingle_words - 1}, 1))"
        )
        df = docs.selectExpr(
            f"{quoted(self.key)} AS id", f"{quoted(self.text)} AS text"
        )
        df = with_column_evaluated_once(
            df.selectExpr("*", "xxhash64(text) AS text_hash"),
            "words",
            split_words(lowercase_expr),
        )
        df = with_column_evaluated_once(
            df,
            "hashes",
            f"transform({start_words_expr}, (word, i) -> xxhash64(concat_ws(' ', {shingle_args})))",
        )
        return df.select(
            "id",
            "text_hash",
            arrow_udf(majority_bits, "bigint")("hashes").alias("fingerprint"),
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component."""
        return self._grouped(docs).selectExpr(
            f"id AS {quoted(self.key)}", "fingerprint", "leader.id AS component_id"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per group, keeping the row with the smallest id and its original columns."""
        duplicate_keys = measure(
            self._grouped(docs)
            .filter("is_grouped")
            .groupBy(xxhash64("id").alias("id_hash"), "text_hash")
            .agg(
                *to_columns(
                    "any(leader.id <=> id AND leader.text_hash = text_hash) AS leads",
                    "count(*) AS copies",
                )
            )
            .filter("NOT leads OR copies > 1"),
            repeated="count_if(leads)",
        )
        keyed_df = wrap_row(
            docs,
            id_hash=f"xxhash64({quoted(self.key)})",
            text_hash=f"xxhash64({quoted(self.text)})",
        )
        deduplicated_df = lookup_join(keyed_df, duplicate_keys, _ROW_KEY, "left_anti")
        if duplicate_keys.observed["repeated"]:
            tied_leaders_df = lookup_join(
                keyed_df,
                duplicate_keys.bounding(duplicate_keys.df.filter("leads")),
                _ROW_KEY,
                "left_semi",
            )
            deduplicated_df = deduplicated_df.unionByName(
                top_k(tied_leaders_df, _ROW_KEY, [xxhash64(to_json("_row"))], 1).drop(
                    "rank"
                )
            )
        return unwrap_row(deduplicated_df)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges between distinct fingerprints that give the same connected components as all matching pairs."""
        members_df, has_split_buckets = self._bucketed(fingerprints)
        trees_df = (
            members_df.groupBy(
                "bucket", "shards", expr("pmod(xxhash64(fingerprint), shards) AS shard")
            )
            .agg(collect_list("fingerprint").alias("nodes"))
            .filter("size(nodes) > 1 OR shards > 1")
            .withColumn("parents", arrow_udf(bk_trees.grow, "array<int>")("nodes"))
        )
        trees_df = materialize(trees_df)
        searches_df = trees_df.selectExpr("nodes", "parents", "nodes AS probes")
        if has_split_buckets:
            sharded_trees = measure(trees_df.filter("shards > 1"))
            probes_df = sharded_trees.df.selectExpr(
                "bucket",
                "explode(sequence(0L, shard)) AS other",
                "shard",
                "nodes AS probes",
            )
            probes_df = probes_df.filter("other < shard").selectExpr(
                "bucket", "other AS shard", "probes"
            )
            searches_df = searches_df.union(
                lookup_join(probes_df, sharded_trees, ["bucket", "shard"]).select(
                    *searches_df.columns
                )
            )
        return searches_df.mapInArrow(
            partial(_search_trees, self.max_distance), "one bigint, other bigint"
        )

    def _bucketed(self, fingerprints: DataFrame) -> tuple[DataFrame, bool]:
        """Return one row per fingerprint and bucket, with its shard count, and whether any bucket exceeds one shard."""
        # A bucket with at most max_distance free bits cannot be split, but it also cannot exceed 2**max_distance rows.
        max_bucket_rows = max(self.shard_rows * self.max_shards, 2**self.max_distance)
        members_df = fingerprints.selectExpr(
            "fingerprint", "0L AS bucket", f"{_ALL_BITS_MASK}L AS free"
        )
        assigned_dfs = []
        masks = [_ALL_BITS_MASK]
        has_split_buckets = False
        while masks:
            members_df = self._divided(members_df, masks)
            large_buckets = measure(
                members_df.groupBy("bucket", "free")
                .count()
                .filter(f"count > {self.shard_rows}"),
                masks=f"collect_set(IF(count > {max_bucket_rows}, free, NULL))",
            )
            members_df = lookup_join(
                members_df, large_buckets, ["bucket", "free"], "left"
            ).fillna({"count": 1})
            shard_count_expr = f"ceil(count / {self.shard_rows}) AS shards"
            assigned_dfs.append(
                members_df.filter(f"count <= {max_bucket_rows}").selectExpr(
                    "fingerprint", "bucket", shard_count_expr
                )
            )
            members_df = members_df.filter(f"count > {max_bucket_rows}")
            masks = list(large_buckets.observed["masks"])
            has_split_buckets |= large_buckets.rows > 0
        return union_all(assigned_dfs), has_split_buckets

    def _divided(self, members_df: DataFrame, masks: list[int]) -> DataFrame:
        """Assign each fingerprint to one sub-bucket per block of its bucket's unused (``free``) bits."""
        blocks_by_mask = {
            mask: ", ".join(
                f"{block}L" for block in _split_bit_mask(mask, self.max_distance + 1)
            )
            for mask in masks
        }
        block_map_expr = f"map({', '.join(f'{mask}L, array({blocks})' for mask, blocks in blocks_by_mask.items())})"
        return members_df.selectExpr(
            "*", f"explode({block_map_expr}[free]) AS block"
        ).selectExpr(
            "fingerprint",
            "xxhash64(bucket, block, fingerprint & block) AS bucket",
            "free & ~block AS free",
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return the fingerprinted rows with their group's ``leader`` and ``is_grouped``, false for singletons."""
        fingerprints_df = materialize(self.fingerprints(docs))
        sort_key_expr = (
            "named_struct('lacks_id', id IS NULL, 'id', id, 'text_hash', text_hash)"
        )
        aggregations = to_columns(
            f"min({sort_key_expr}) AS leader", "count(*) AS copies"
        )
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(*aggregations)
        )
        components_df = connected_components(self.links(distinct_df)).toDF(
            "fingerprint", "component"
        )
        members_df = materialize(
            distinct_df.join(components_df, "fingerprint", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint", "coalesce(component, fingerprint) AS component", "leader"
            )
        )
        leaders_df = members_df.groupBy("component").agg(
            F.min("leader").alias("leader")
        )
        leader_lookup_df = lookup_join(
            members_df.drop("leader"), leaders_df, ["component"]
        ).drop("component")
        return lookup_join(
            fingerprints_df, leader_lookup_df, ["fingerprint"], "left"
        ).selectExpr(
            *fingerprints_df.columns,
            f"coalesce(leader, {sort_key_expr}) AS leader",
            "leader IS NOT NULL AS is_grouped",
        )


def majority_bits(hashes: pa.Array) -> pa.Array:
    """Return, for each list of 64-bit hashes, the bits that are set in more than half of them."""
    result = np.zeros(len(hashes), np.uint64)
    for start in range(0, len(hashes), _TEXT_BATCH_SIZE):
        values, offsets = to_values_and_offsets(hashes.slice(start, _TEXT_BATCH_SIZE))
        # Count bits b and b + 32 in one pass, using the low and high halves of a 64-bit sum.
        packed_counts = np.array(
            [segmented_sum(values >> bit & 0x1_0000_0001, offsets) for bit in range(32)]
        )
        is_set = 2 * np.r_[packed_counts & 0xFFFF_FFFF, packed_counts >> 32] > np.diff(
            offsets
        )
        result[start : start + _TEXT_BATCH_SIZE] = (
            np.uint64(1) << np.arange(64, dtype=np.uint64)
        ) @ is_set
    return pa.array(result.view(np.int64))


def _split_bit_mask(mask: int, num_blocks: int) -> list[int]:
    """Distribute the set bits of a signed 64-bit mask round-robin across ``num_blocks`` masks."""
    bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if mask >> bit & 1
    ]
    return [sum(bits[start::num_blocks]) for start in range(num_blocks)]


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Query each BK-tree with its probes and reduce the matching pairs to at most one edge per fingerprint."""
    for batch in batches:
        for pairs in bk_trees.BKForest(batch["nodes"], batch["parents"]).search(
            batch["probes"], radius
        ):
            nodes, roots, _ = stars(pairs)
            yield pa.record_batch(
                {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
            )
