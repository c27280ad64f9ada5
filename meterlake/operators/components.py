"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from meterlake.sources.scratch import materialise, materialise_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in an edge list of longs (``node``, ``other``).

    Each iteration labels a node with the lowest-hash node reachable within one batch of edges,
    then merges nodes with the same label. Every neighbour is reachable this way, so rehashing on
    each iteration shrinks the graph by a constant factor however the edges are partitioned, and
    even a long chain converges in a logarithmic number of iterations. Each task holds only one
    batch in memory at a time, so high-degree nodes are safe.
    """
    label_history = []
    for iteration in count():
        label_history.append(materialise(_label_by_min_neighbor(edges, iteration)))
        edges, edge_count = materialise_and_count(
            _contract_edges(edges, label_history[-1])
        )
        if not edge_count:
            break

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        final_labels = labels.toDF("component", "final")
        labels = previous_labels.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets of each (``src``, ``dst``) pair under their lowest member and return roots."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_by_min_neighbor(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = [col(name).cast("bigint") for name in ("node", "other")]
    # The first iteration ranks by raw id, which resolves cliques and stars in one pass.
    ranks = [
        xxhash64(node, lit(iteration)) if iteration else node for node in endpoints
    ]
    ranked = edges.select(*endpoints, *ranks).toDF(
        "node", "other", "node_rank", "other_rank"
    )
    candidates = ranked.mapInArrow(
        _merge_within_batches, "node bigint, lowest bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("lowest", "rank").alias("component"))


def _merge_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it within each batch."""
    for batch in batches:
        node_ids, ranks = np.array(
            [column.to_numpy() for column in batch.columns]
        ).reshape(2, -1)
        # XXH64 is a bijection on longs, so each rank identifies a single node.
        ranks, first_idx, inverse = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = node_ids[first_idx]
        roots = union_sets(np.arange(len(ranks)), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "lowest": nodes[roots], "rank": ranks[roots]}
        )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges.join(labels.toDF("node", "one"), "node").join(
        labels.toDF("other", "two"), "other"
    )
    return (
        relabelled.filter(col("one") != col("two"))
        .select(
            least("one", "two").alias("node"), greatest("one", "two").alias("other")
        )
        .distinct()
    )
