"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and a positional byte index.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An
inverted index from (position, byte) to fingerprints therefore finds every near-duplicate pair:
count the posting lists each pair shares, keep pairs with at least 8 - d, and verify their distance.

A single posting list holds 1/256 of the corpus, far too much for pairwise comparison. However, at
least half of a pair's matching bytes lie in the same half of the fingerprint. The index is sharded
by every such set of "anchor" bytes, and each shard counts matches at the remaining positions.
Hot shards, caused by large clusters of near-duplicates, are split on additional bytes. A shard that
is still dense gets a local index, with the bits that vary among its members interleaved across all
eight bytes. None of these steps introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from meterlake.errors import InvalidArgument
from meterlake.llm.batches import map_texts, concat_ranges
from meterlake.llm.corpus import unique_column_name
from meterlake.operators.components import connected_components, union_sets
from meterlake.operators.joins import lookup_join
from meterlake.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HOT_SHARD_THRESHOLD = 512

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20
_DENSE_SHARD = 256


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Duplicate shingles all count. A text
    shorter than ``shingle_words`` forms one shingle, and a null or blank text returns 0.
    """

    def simhash_text(raw: bytes) -> bytes:
        words = raw.lower().split()
        ngrams = zip(
            *[
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            ]
        )
        shingles = map(b" ".join, ngrams)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def simhash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(simhash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text, simhash_batch, "bigint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each input row; see ``group_fingerprints``.

    Null and empty texts have fingerprint 0 and are grouped like any other. A bit set in exactly
    half of the hashes is 0. Duplicate rows are preserved, other columns are dropped, and empty
    input gives empty output.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialise(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest ``doc_id``, nulls last.

    Grouping uses only the text, so dissimilar texts are kept even if their ids are equal or null.
    Ties are broken by text hash, then row hash. Null and empty texts form one group, and empty
    input gives empty output. Only the keys of rows with duplicates are joined back to ``docs``.
    """
    key = unique_column_name(docs, "key")
    keyed = docs.withColumn(key, _row_key())
    hashed = keyed.select(key, fingerprint("text", shingle_words)).toDF(
        "doc_id", "fingerprint"
    )
    groups = group_fingerprints(materialise(hashed), max_distance)
    by_key = groups.selectExpr("doc_id", "doc_id = component_id AS leads").groupBy(
        "doc_id", "leads"
    )
    duplicates = materialise(by_key.count().filter("NOT leads OR count > 1"))
    tied_keys = materialise(duplicates.filter("leads").select("doc_id").toDF(key))

    unique_rows = keyed.join(duplicates.select("doc_id").toDF(key), key, "left_anti")
    tied_rows = keyed.join(tied_keys, key, "left_semi")
    return unique_rows.unionByName(_deduplicate_by(key, tied_rows)).drop(key)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    crowded_shard: int = HOT_SHARD_THRESHOLD,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to (doc_id, fingerprint).

    Fingerprints within Hamming distance ``max_distance`` share an edge. Identical fingerprints are
    deduplicated before the search, so a large group of copies costs no more than one document. Null
    ids are ignored when taking the minimum. ``crowded_shard`` affects performance only.
    """
    if not 0 <= max_distance <= 6:
        raise InvalidArgument("the index can find links of 0 to 6 differing bits")
    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id")).toDF("node", "id")
    )
    shards = _assign_candidate_shards(
        nodes.select("node"), 8 - max_distance, crowded_shard
    )
    edges = (
        shards.repartition("shard")
        .sortWithinPartitions("shard", "node")
        .mapInArrow(
            lambda batches: _find_edges(batches, max_distance),
            "node bigint, other bigint",
        )
    )
    components = connected_components(materialise(edges.distinct())).join(nodes, "node")
    min_ids = components.groupBy("component").agg(F.min("id").alias("lowest"))
    node_min_ids = lookup_join(components, min_ids, "component").select(
        "node", "lowest"
    )
    labels = nodes.join(node_min_ids, "node", "left").select(
        col("node").alias("fingerprint"), coalesce("lowest", "id").alias("component_id")
    )
    labelled = lookup_join(
        fingerprints.select("doc_id", "fingerprint"), labels, "fingerprint"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def _row_key() -> Column:
    """Build a composite key from the id and text hash that sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("text")
    )


def _deduplicate_by(key: str, rows: DataFrame) -> DataFrame:
    """Keep one row per key. Spark applies the limit before the shuffle, so hot keys don't skew."""
    rank = unique_column_name(rows, "place")
    hashed = rows.withColumn(rank, xxhash64(to_json(struct("*"))))
    ranked = hashed.withColumn(
        rank, row_number().over(Window.partitionBy(key).orderBy(rank))
    )
    return ranked.filter(col(rank) == 1).drop(rank)


def _assign_candidate_shards(
    nodes: DataFrame, shared: int, crowded_shard: int
) -> DataFrame:
    """Return (shard, anchor, node) rows that co-locate any pair with ``shared`` matching bytes."""

    def mask_lit(positions: Iterable[int]) -> Column:
        return lit(_byte_mask(positions)).cast("bigint")

    def with_splits(anchor: tuple[int, ...]) -> Column:
        extensions = combinations(
            [i for i in range(8) if i not in anchor], shared - len(anchor)
        )
        splits = array(*[mask_lit([*anchor, *extension]) for extension in extensions])
        return struct(mask_lit(anchor).alias("anchor"), splits.alias("splits"))

    def shard_key(mask: str) -> Column:
        return xxhash64("anchor", mask, col("node").bitwiseAND(col(mask))).alias(
            "shard"
        )

    entries = nodes.select(
        "node", inline(array(*map(with_splits, _choose_anchors(shared))))
    )
    entries = entries.select("*", shard_key("anchor"))
    hot_shards = materialise(
        entries.groupBy("shard").count().filter(col("count") > crowded_shard)
    )
    masks = when(col("count").isNull(), array("anchor")).otherwise(col("splits"))
    exploded = entries.join(hot_shards, "shard", "left").withColumn(
        "mask", explode(masks)
    )
    return exploded.select(shard_key("mask"), "anchor", "node")


def _choose_anchors(shared: int) -> list[tuple[int, ...]]:
    """Return byte position sets such that any ``shared`` positions contain at least one set."""
    halves = range(4), range(4, 8)
    return [
        anchor for half in halves for anchor in combinations(half, (shared + 1) // 2)
    ]


def _byte_mask(positions: Iterable[int]) -> int:
    """Return a signed 64-bit mask with 0xFF at the given byte positions."""
    return int(np.uint64(sum(0xFF << 8 * pos for pos in positions)).view(np.int64))


def _find_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges per shard. A batch's last shard is buffered, as it may continue in the next."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_edges(*complete, max_distance)
    yield _build_spanning_edges(*buffered, max_distance)


def _build_spanning_edges(
    shards: np.ndarray, anchors: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of each shard's components, emitting at most one edge per node."""
    roots = _find_roots(shards, anchors, nodes, max_distance)
    non_root = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[non_root], "other": nodes[roots[non_root]]})


def _find_roots(
    shards: np.ndarray, anchors: np.ndarray, nodes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Map each row to the first row of its shard-local component. Rows must be sorted by shard."""
    roots = np.arange(len(nodes))
    pending = np.ones(len(nodes), bool)
    _, starts, sizes = np.unique(shards, return_index=True, return_counts=True)
    for start, size in zip(starts[sizes > _DENSE_SHARD], sizes[sizes > _DENSE_SHARD]):
        span = slice(start, start + size)
        if (
            local_roots := _find_roots_by_local_index(nodes[span], max_distance)
        ) is not None:
            roots[span], pending[span] = start + local_roots, False
    rest = np.flatnonzero(pending)
    roots[rest] = rest[
        _find_roots_by_match_count(
            shards[rest], anchors[rest], nodes[rest], max_distance
        )
    ]
    return roots


def _find_roots_by_local_index(
    nodes: np.ndarray, max_distance: int
) -> np.ndarray | None:
    """Return a dense shard's roots, or None if a local index wouldn't halve the candidate pairs."""
    permuted = _interleave_bits(nodes)
    masks = [_byte_mask(anchor) for anchor in _choose_anchors(8 - max_distance)]
    n_pairs = sum(
        np.square(np.unique_counts(permuted & mask).counts).sum() for mask in masks
    )
    if 2 * n_pairs > len(nodes) ** 2:
        return None
    roots = np.arange(len(nodes))
    for mask in masks:
        order = np.argsort(permuted & mask)
        local_roots = _find_roots(
            permuted[order] & mask,
            np.full_like(nodes, mask),
            permuted[order],
            max_distance,
        )
        roots = union_sets(roots, order, order[local_roots])
        if not roots.any():
            break
    return roots


def _interleave_bits(nodes: np.ndarray) -> np.ndarray:
    """Assign bits to bytes round-robin, highest variance first. Preserves Hamming distances."""
    bit_counts = np.array([np.count_nonzero(nodes >> bit & 1) for bit in range(64)])
    permuted = np.zeros_like(nodes)
    for rank, bit in enumerate(
        np.argsort(np.abs(2 * bit_counts - len(nodes)), kind="stable")
    ):
        permuted |= (nodes >> bit & 1) << (8 * (rank % 8) + rank // 8)
    return permuted


def _find_roots_by_match_count(
    shards: np.ndarray, anchors: np.ndarray, nodes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find roots by checking the Hamming distance of pairs that share enough posting lists."""
    min_matches = (8 - max_distance) // 2
    roots = np.arange(len(nodes))
    for left, right in _meetings(shards, anchors, nodes):
        disjoint = roots[left] != roots[right]
        pairs, counts = np.unique(
            left[disjoint] * len(nodes) + right[disjoint], return_counts=True
        )
        left, right = np.divmod(pairs[counts >= min_matches], len(nodes))
        is_near = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        roots = union_sets(roots, left[is_near], right[is_near])
    return roots


def _meetings(
    shards: np.ndarray, anchors: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs, once per shared posting list, in batches of bounded size.

    All occurrences of a pair are in the same batch.
    """
    shard_ids = np.unique(shards, return_inverse=True)[1]
    rows, positions = np.nonzero(_to_byte_matrix(anchors) == 0)
    posting_keys = (shard_ids[rows] * 8 + positions) * 256 + _to_byte_matrix(nodes)[
        rows, positions
    ]
    order = np.argsort(posting_keys, kind="stable")
    postings = rows[order]
    next_offsets = np.argsort(order) + 1
    pair_counts = (
        np.searchsorted(posting_keys[order], posting_keys, "right") - next_offsets
    )

    batch_ids = np.cumsum(np.bincount(rows, pair_counts))[rows] // _PAIRS_PER_BATCH
    for start, end in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(rows)]
    ):
        counts = pair_counts[start:end]
        yield np.repeat(rows[start:end], counts), postings[
            concat_ranges(next_offsets[start:end], counts)
        ]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)
