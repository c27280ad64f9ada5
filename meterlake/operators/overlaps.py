"""Exact grouping of owners with many items in common, without enumerating owner pairs.

A self-join on item produces k * k rows for an item with k owners, and duplicates make k very
large. Three steps avoid this:

* Owners with identical sets of shared items (``twins``) are deduplicated into a single node.
* Nodes are numbered and split into tiles, and only tiles are joined. A task counts the overlaps
  between two tiles by matrix multiplication, and returns only a link count per node and a
  spanning forest.
* Prefix filtering: each owner's few most frequent items cannot form a link on their own, so they
  are counted only for candidate tile pairs generated by other items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from meterlake.operators.components import connected_components
from meterlake.operators.joins import lookup_join
from meterlake.operators.ordered import with_row_number
from meterlake.session import shuffle_partitions
from meterlake.sources.scratch import materialise, materialise_and_count

TILE_SIZE = 512
# Items in at most this many tiles generate so few tile pairs that they skip prefix filtering.
_FEW_TILES = 3
_GROUP_COLUMNS = ("group_id", "group_size", "direct_links")
_LINKS_SCHEMA = pa.schema(
    [("node", pa.int64()), ("other", pa.int64()), ("links", pa.int64())]
)


def find_overlap_groups(
    owner_items: DataFrame, min_shared: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find connected groups of owners, linking those that share at least ``min_shared`` items.

    ``owner_items`` has an ``owner`` column; its other columns form the item key. The result
    has one row per linked ``owner``, with ``group_id`` (the group's minimum owner), ``group_size``
    and ``direct_links``.
    """
    shared = materialise(_get_shared_holdings(owner_items))
    owners = materialise(
        _compute_signatures(shared).filter(col("signature.items") >= min_shared)
    )

    # Sorting by the minimum co-owner colocates overlapping owners in the same tile.
    deduplicated, num_nodes = materialise_and_count(
        owners.groupBy("signature", "anchor").agg(
            F.min("owner").alias("owner"), count("*").alias("twins")
        )
    )
    nodes = materialise(
        with_row_number(deduplicated, [], ["anchor", "owner"], "node", num_nodes)
    )
    node_items = shared.join(nodes.select("owner", "node", "twins"), "owner")
    tiles = materialise(_build_tiles(node_items, tile_size, harmless=min_shared - 1))
    links = materialise(_link_tiles(_meetings(tiles), min_shared, tile_size))
    return owners.join(_compute_group_metrics(nodes, links), "signature").select(
        "owner", *_GROUP_COLUMNS
    )


def _compute_group_metrics(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the metrics shared by all owners of each linked node, keyed by ``signature``."""
    components = connected_components(links.filter(col("node") != col("other")))
    linked = (
        nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .withColumn("direct_links", col("links") - 1)
        .filter(col("direct_links") > 0)
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = linked.groupBy("component").agg(
        F.min("owner").alias("group_id"), F.sum("twins").alias("group_size")
    )
    return lookup_join(linked, groups, "component").select("signature", *_GROUP_COLUMNS)


def _get_shared_holdings(owner_items: DataFrame) -> DataFrame:
    """Return distinct (item, owner) pairs for shared items, with each item's minimum owner."""
    item_columns = [name for name in owner_items.columns if name != "owner"]
    owner_ranges = owner_items.groupBy(*item_columns).agg(
        F.min("owner").alias("anchor"), F.max("owner").alias("top")
    )
    shared = lookup_join(
        owner_items, owner_ranges.filter(col("anchor") != col("top")), item_columns
    )
    return shared.select(
        struct(*item_columns).alias("item"), "owner", "anchor"
    ).distinct()


def _compute_signatures(shared: DataFrame) -> DataFrame:
    """Compute each owner's item count and a 128-bit hash of its item set."""
    hashes = [
        bit_xor(xxhash64(lit(salt), "item")).alias(salt) for salt in ("left", "right")
    ]
    signature = struct(count("*").alias("items"), *hashes).alias("signature")
    return shared.groupBy("owner").agg(signature, F.min("anchor").alias("anchor"))


def _build_tiles(node_items: DataFrame, tile_size: int, harmless: int) -> DataFrame:
    """Collect ``members`` per item and ``tile``; ``attracts`` flags rows that generate candidates.

    Each owner excludes its ``harmless`` most frequent items. Two owners that share more than that
    many cannot have excluded their rarest shared item, so their tiles remain a candidate pair.
    """
    node_items = node_items.withColumn(
        "tile", call_function("div", "node", lit(tile_size))
    )
    tile_counts = node_items.groupBy("item").agg(count_distinct("tile").alias("reach"))
    frequency_window = Window.partitionBy("node").orderBy(desc("reach"), "item")
    excluded_counts = (
        lookup_join(node_items, tile_counts.filter(col("reach") > _FEW_TILES), "item")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= harmless)
        .groupBy("item", "tile")
        .count()
    )
    member = struct((col("node") % tile_size).alias("slot"), "twins")
    tiles = node_items.groupBy("item", "tile").agg(
        sort_array(collect_list(member)).alias("members")
    )
    in_prefix = size("members") > coalesce("count", lit(0))
    joined = tiles.join(excluded_counts, ["item", "tile"], "left")
    return joined.select("item", "tile", "members", in_prefix.alias("attracts"))


def _meetings(tiles: DataFrame) -> DataFrame:
    """Return one row per candidate tile pair and item present in both tiles."""

    def as_right_side(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"tile": "far_tile", "members": "far_members"})

    prefix, suffix = (
        tiles.filter(condition).drop("attracts")
        for condition in ("attracts", "NOT attracts")
    )
    prefix_matches = prefix.join(as_right_side(prefix), "item").filter(
        col("tile") <= col("far_tile")
    )
    candidate_pairs = prefix_matches.select("tile", "far_tile").distinct()
    left_suffix_matches = candidate_pairs.join(suffix, "tile").join(
        as_right_side(tiles.drop("attracts")), ["far_tile", "item"]
    )
    right_suffix_matches = candidate_pairs.join(as_right_side(suffix), "far_tile").join(
        prefix, ["tile", "item"]
    )
    return prefix_matches.unionByName(left_suffix_matches).unionByName(
        right_suffix_matches
    )


def _link_tiles(tile_pairs: DataFrame, min_shared: int, tile_size: int) -> DataFrame:
    """Per tile pair and ``node``, return its linked-owner count ``links`` and a connected ``other``.

    A node counts as linked to every owner it represents, including itself.
    """
    patterns = tile_pairs.groupBy("tile", "far_tile", "members", "far_members").agg(
        count("*").alias("items")
    )

    def link_tile_pair(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        left_start, right_start = (tile.as_py() * tile_size for tile in key)
        overlap, left_owner_counts, right_owner_counts = _count_overlaps(
            batches, tile_size
        )
        adjacency = overlap >= min_shared
        left_slots = np.flatnonzero(adjacency.any(axis=1))
        right_slots = np.flatnonzero(adjacency.any(axis=0))
        if len(left_slots):
            adjacency = adjacency[np.ix_(left_slots, right_slots)]
            left_roots, right_roots = (
                left_start + left_slots[rows]
                for rows in _find_component_roots(adjacency)
            )
            yield pa.record_batch(
                [
                    left_start + left_slots,
                    left_roots,
                    adjacency @ right_owner_counts[right_slots],
                ],
                _LINKS_SCHEMA,
            )
            if left_start != right_start:
                yield pa.record_batch(
                    [
                        right_start + right_slots,
                        right_roots,
                        left_owner_counts[left_slots] @ adjacency,
                    ],
                    _LINKS_SCHEMA,
                )

    # Matrix multiplication dominates the cost, so keep full parallelism even for small inputs.
    repartitioned = patterns.repartition(
        shuffle_partitions(tile_pairs.sparkSession), "tile", "far_tile"
    )
    return repartitioned.groupBy("tile", "far_tile").applyInArrow(
        link_tile_pair, "node long, other long, links long"
    )


def _count_overlaps(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> tuple[np.ndarray, ...]:
    """Count the shared items for each pair of slots in two tiles, and the owners per slot."""
    overlap = np.zeros((tile_size, tile_size))
    left_owner_counts, right_owner_counts = np.zeros((2, tile_size), dtype=np.int64)
    for batch in batches:
        left_slots, left_matrix = _build_incidence_matrix(
            batch["members"], left_owner_counts
        )
        right_slots, right_matrix = _build_incidence_matrix(
            batch["far_members"], right_owner_counts
        )
        overlap[np.ix_(left_slots, right_slots)] += (
            left_matrix.T * batch["items"].to_numpy()
        ) @ right_matrix
    return overlap, left_owner_counts, right_owner_counts


def _build_incidence_matrix(
    members: pa.ListArray, owner_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the used slots and a 0/1 row-by-slot matrix. Updates ``owner_counts`` in place."""
    entries = pc.list_flatten(members)
    slots = entries.field("slot").to_numpy()
    owner_counts[slots] = entries.field("twins").to_numpy()
    used_slots, columns = np.unique(slots, return_inverse=True)
    matrix = np.zeros((len(members), len(used_slots)))
    matrix[pc.list_parent_indices(members).to_numpy(), columns] = 1
    return used_slots, matrix


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of ``adjacency`` with the lowest row index in its component."""
    row_labels = np.arange(len(adjacency))
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], len(adjacency)).min(
            axis=0
        )
        new_labels = np.where(adjacency, column_labels, len(adjacency)).min(axis=1)
        if np.array_equal(new_labels, row_labels):
            return row_labels, column_labels
        row_labels = new_labels[new_labels]
