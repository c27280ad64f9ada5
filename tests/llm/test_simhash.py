from random import Random

import numpy as np
import pytest

from meterlake.llm import simhash
from meterlake.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from tests.building import collect_tuples
from tests.llm import plainly
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    assert_other_columns_preserved,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


def make_fingerprints(seed, max_distance):
    """Generate pairs at and just over max_distance, a chain, a dense cluster and ~1/3 duplicates."""
    rng = Random(seed)
    values = [rng.getrandbits(64) for _ in range(400)]
    values += [
        flip_random_bits(rng, value, max_distance + n % 2)
        for n, value in enumerate(values)
    ]
    for _ in range(30):
        values.append(flip_random_bits(rng, values[-1], max_distance))
    values += [
        flip_random_bits(rng, values[0], n % 7 + 1, range(0, 64, 3)) for n in range(700)
    ]
    values += [values[1]] * 750
    return dict(zip(rng.sample(range(-50, 10**6), len(values)), values))


@pytest.mark.parametrize(
    ("reach", "crowded"), [(3, 10**6), (3, 1), (0, 8), (2, 8), (6, 8)]
)
def test_groups_match_brute_force_comparison(spark, configure, reach, crowded):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    fingerprints = make_fingerprints(reach, reach)
    signed = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    df = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    actual = collect_tuples(
        group_fingerprints(df, reach, crowded), "doc_id", "component_id"
    )
    assert actual == sorted(plainly.connected_components(fingerprints, reach).items())


def test_skewed_shards_are_split(spark):
    rng = Random(5)
    nodes = spark.createDataFrame(
        [(rng.getrandbits(40),) for _ in range(3000)], "node long"
    )
    sizes = (
        simhash._assign_candidate_shards(nodes, shared=5, crowded_shard=100)
        .groupBy("shard")
        .count()
    )
    assert sizes.groupBy().max("count").first()[0] <= 100


def roots_in_one_shard(values, max_distance):
    """Return component roots. Values must share their lowest byte and all other anchor bytes."""
    nodes = np.array(values, np.uint64).view(np.int64)
    anchors = np.full_like(
        nodes, simhash._byte_mask(simhash._choose_anchors(8 - max_distance)[0])
    )
    return simhash._find_roots(
        np.zeros_like(nodes), anchors, nodes, max_distance
    ).tolist()


@pytest.mark.parametrize("dense", [4, 256])
@pytest.mark.parametrize(
    ("reach", "free_bits"), [(3, 22), (3, 11), (2, 18), (1, 14), (6, 32)]
)
def test_dense_shard_components_match_reference(monkeypatch, reach, free_bits, dense):
    monkeypatch.setattr(simhash, "_DENSE_SHARD", dense)
    values = [
        prefix << 64 - free_bits | 0x5A
        for prefix in Random(1).sample(range(1 << free_bits), 1200)
    ]
    expected = plainly.connected_components(dict(enumerate(values)), reach)
    assert roots_in_one_shard(values, reach) == [
        expected[i] for i in range(len(values))
    ]


def test_dense_shard_prunes_most_candidate_pairs(monkeypatch):
    generate_pairs = simhash._meetings
    pair_counts = []

    def spy_on_pairs(*args):
        for left, right in generate_pairs(*args):
            pair_counts.append(len(left))
            yield left, right

    monkeypatch.setattr(simhash, "_meetings", spy_on_pairs)
    values = [prefix << 40 for prefix in Random(2).sample(range(1 << 24), 20_000)]
    roots_in_one_shard(values, 3)
    assert sum(pair_counts) < len(values) ** 2 / 100


def test_edge_case_fingerprints_match_reference(spark):
    actual = group_near_duplicates(make_edge_case_documents(spark)).collect()
    expected = [(doc_id, plainly.simhash(text)) for doc_id, text, *_ in EDGE_CASE_DOCS]
    assert sorted(
        ((row.doc_id, row.fingerprint % 2**64) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert {row.component_id for row in actual if row.fingerprint == 0} == {-2}


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (4, f"{text} more"),
        (9, generate_text(2, 50)),
    ]
    docs = table(
        spark, "documents", [*rows, (7, None), (8, ""), (None, generate_text(3, 50))]
    )
    deduped_df = drop_near_duplicates(with_clashing_columns(docs))
    assert collect_tuples(deduped_df, "doc_id") == [(None,), (3,), (7,), (9,)]
    assert_other_columns_preserved(deduped_df)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_deduplication_handles_duplicate_and_null_ids(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    a, b, c, d, e = (generate_text(seed, 60) for seed in range(5))
    expected = [(1, a), (1, b), (2, c), (None, d), (None, e)]
    duplicates = [(1, a), (2, a), (None, b), (None, d), (3, c.upper())]
    docs = table(spark, "documents", duplicates + expected).repartition(3)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(collect_tuples(deduped_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
