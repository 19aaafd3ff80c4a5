"""Distributed connected components by iterative contraction, for graphs too large for a single machine.

In each round, every node merges into the node with the lowest random priority that it is known to be connected to. This
removes a constant fraction of the nodes in expectation, so the number of rounds is logarithmic (Lacki et al.,
"Connected Components at Scale via Local Contractions", 2018). Edges of high-degree nodes are aggregated before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from marketloom.functions.arrays import splitmix64
from marketloom.operators.joins import lookup_join
from marketloom.runtime import SizedDataFrame, measure, task_count


def stars(
    pairs: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node in ``pairs``, the lowest-priority node in its local component, and that node's priority."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    priorities = splitmix64(splitmix64(nodes) + np.uint64(seed)).view(np.int64)
    order = np.argsort(priorities)
    nodes = nodes[order]
    priorities = priorities[order]
    edges = np.argsort(order)[edges.reshape(-1, 2)]
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, np.maximum(*edges.T), np.minimum(*edges.T))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    return nodes, nodes[roots], priorities[roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of ``edges``, which has two bigint columns.

    Each component is identified by one of its nodes.
    """
    edges = measure(edges.toDF("one", "other"))
    mappings: list[SizedDataFrame] = []
    while edges.rows:
        coalesced_df = edges.df.coalesce(task_count(edges.df.sparkSession, edges.rows))
        proposals_df = coalesced_df.mapInArrow(
            partial(_propose_merges, len(mappings)),
            "node bigint, centre bigint, priority bigint",
        )
        mappings.append(
            measure(
                proposals_df.groupBy("node").agg(
                    min_by("centre", "priority").alias("component")
                )
            )
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(coalesced_df, "one", mappings[-1]), "other", mappings[-1]
        ).filter("one != other")
        edges = measure(
            contracted_df.selectExpr(
                "least(one, other) AS one", "greatest(one, other) AS other"
            ).distinct()
        )
    if not mappings:
        return edges.df.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = measure(_relabel_nodes(mapping.df, "component", components))
    return components.df


def _propose_merges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = np.column_stack([column.to_numpy() for column in batch.columns])
        yield pa.record_batch(list(stars(pairs, seed)), ["node", "centre", "priority"])


def _relabel_nodes(df: DataFrame, column: str, mapping: SizedDataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into. Unmapped nodes are unchanged."""
    joined_df = lookup_join(
        df, mapping.bounding(mapping.df.toDF(column, "merged")), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("merged", column)).select(*df.columns)
