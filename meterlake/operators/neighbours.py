"""Approximate nearest neighbour search using a locality-sensitive hashing (LSH) forest.

Each tree hashes a vector to one bit per hyperplane (Bawa, Condie and Ganesan, WWW 2005).
Sorting by that hash code clusters similar vectors, and splitting the sorted list into fixed-size
leaves keeps every task small, even if most vectors are identical. Each leaf is searched exactly,
and the nearest candidates across all trees are kept. Reported distances are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from meterlake.operators.ordered import with_row_number
from meterlake.session import shuffle_partitions
from meterlake.sources.scratch import materialise, materialise_and_count

LEAF_SIZE = 192
NUM_TREES = 32
_CODE_BITS = 62


def nearest_neighbours(
    points: DataFrame, k: int, leaf_size: int = LEAF_SIZE, num_trees: int = NUM_TREES
) -> DataFrame:
    """Find ``k`` neighbours (``rank``, ``neighbour``, ``distance``) per point (``id``, ``vector``).

    With fewer than ``k`` other points, all of them are returned. ``leaf_size`` must exceed ``k``.
    """
    points, num_points = materialise_and_count(points.select("id", "vector"))
    forest = _build_forest(
        points, num_points, max(1, num_points // leaf_size), num_trees
    )
    candidates = forest.groupBy("tree", "leaf").applyInArrow(
        lambda leaf: _search_leaf(leaf, k), "id long, neighbour long, distance double"
    )
    top_k = F.slice(sort_array(collect_set(struct("distance", "neighbour"))), 1, k)
    ranked = (
        candidates.groupBy("id")
        .agg(top_k.alias("best"))
        .select("id", posexplode("best"))
    )
    return ranked.select(
        "id", (col("pos") + 1).alias("rank"), "col.neighbour", "col.distance"
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_forest(
    points: DataFrame, num_points: int, num_leaves: int, num_trees: int
) -> DataFrame:
    """Return one row per point and ``tree``, with the point's assigned ``leaf``."""
    # Each hyperplane lies halfway between two sampled points, so it adapts to the data distribution.
    sample = points.orderBy(xxhash64("id"), "id").limit(2 * _CODE_BITS).collect()
    pivots = np.array([row.vector for row in sample] or [[0.0]])
    permutations = np.array(
        [
            np.random.default_rng(tree).permutation(2 * _CODE_BITS)
            for tree in range(num_trees)
        ]
    )
    left_pivots, right_pivots = pivots[permutations.reshape(-1, 2).T % len(pivots)]
    normals = left_pivots - right_pivots
    offsets = (normals * (left_pivots + right_pivots) / 2).sum(axis=1)
    bit_values = 1 << np.arange(_CODE_BITS)

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        hash_bits = (_to_matrix(vectors) @ normals.T > offsets).reshape(-1, _CODE_BITS)
        list_offsets = np.arange(len(vectors) + 1, dtype=np.int32) * num_trees
        return pa.ListArray.from_arrays(list_offsets, hash_bits @ bit_values)

    hashed = materialise(points.withColumn("codes", hash_vectors("vector"))).select(
        "id", "vector", posexplode("codes").alias("tree", "code")
    )
    # Break ties by vector hash so identical vectors stay adjacent when many share an LSH code.
    hashed = hashed.withColumn("likeness", xxhash64("tree", "vector"))
    ranked = with_row_number(
        hashed, ["tree"], ["code", "likeness", "id"], "position", num_points * num_trees
    )
    leaf = floor((col("position") - 1) / max(num_points, 1) * num_leaves).alias("leaf")
    num_partitions = shuffle_partitions(points.sparkSession)
    return ranked.select("id", "vector", "tree", leaf).repartition(
        num_partitions, "tree", "leaf"
    )


def _search_leaf(leaf: pa.Table, k: int) -> pa.Table:
    ids = leaf["id"].to_numpy()
    vectors = _to_matrix(leaf["vector"].combine_chunks())
    k = min(k, len(ids) - 1)
    centred = vectors - np.median(vectors, axis=0)
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    nearest = np.argpartition(distance_scores, k, axis=1)[:, :k]
    distances = np.linalg.norm(vectors[:, None, :] - vectors[nearest], axis=2)
    return pa.table(
        {
            "id": np.repeat(ids, k),
            "neighbour": ids[nearest].ravel(),
            "distance": distances.ravel(),
        }
    )
