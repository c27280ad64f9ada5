"""Validate copy groups, connected components and nearest neighbours against brute force."""

from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meterlake.analytics.peers import load_shapes, meter_copy_groups, similar_meters
from meterlake.operators.components import connected_components
from meterlake.operators.neighbours import LEAF_SIZE, nearest_neighbours
from meterlake.operators.overlaps import find_overlap_groups
from meterlake.plain_sql import load_statement
from meterlake.schemas import POWER, READINGS, TableSpec
from meterlake.sources.inputs import read_input
from tests.building import make_df, collect_tuples
from tests.comparing import run_sql

HOLDINGS = TableSpec("holdings", {"owner": "bigint", "item": "bigint"})
EDGES = TableSpec("edges", {"node": "bigint", "other": "bigint"})


def groups_by_brute_force(owner_items, min_shared):
    items_by_owner = defaultdict(set)
    for owner, *item in owner_items:
        items_by_owner[owner].add(tuple(item))
    adjacency = {
        node: {
            other
            for other in items_by_owner
            if other != node
            and len(items_by_owner[node] & items_by_owner[other]) >= min_shared
        }
        for node in items_by_owner
    }
    rows = []
    for owner in sorted(owner for owner in adjacency if adjacency[owner]):
        component, frontier = set(), {owner}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(adjacency[member] for member in frontier)) - component
            )
        rows.append((owner, min(component), len(component), len(adjacency[owner])))
    return rows


def test_overlaps_across_tiles_with_duplicate_sets_chains_and_hot_item(
    spark, as_if_large
):
    rng = Random(8)
    owner_items = []
    for owner in rng.sample(range(-20, 1000), 120):
        start = rng.choice((0, rng.randrange(600), rng.randrange(600)))
        items = [item for item in range(start, start + 12) if rng.random() < 0.95]
        owner_items += [(owner, item) for item in (*items, *items[:2], -1)]
    actual = find_overlap_groups(
        make_df(spark, HOLDINGS, owner_items), min_shared=5, tile_size=7
    )
    assert collect_tuples(actual) == groups_by_brute_force(owner_items, 5)


def test_copy_groups_match_brute_force_on_sample_data(spark, sample_dir):
    sql = f"SELECT meter_id, reading_ts, {POWER}, voltage FROM readings WHERE voltage <> 0"
    expected = groups_by_brute_force(
        zip(*run_sql(sql, sample_dir).to_pydict().values()), 10
    )
    assert expected and collect_tuples(meter_copy_groups(spark, sample_dir)) == expected


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(500, n) for n in range(501, 700)]
        + [(900, 800)]
    )
    members = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(make_df(spark, EDGES, edges))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(201)),
        list(range(500, 700)),
        [800, 900],
    ]


def check_neighbour_accuracy(neighbours_df, ids, vectors, k, slack):
    """Check ranks and distances; return the fraction of points within `slack` times the exact k-NN distances."""
    index_by_id = {id_: n for n, id_ in enumerate(ids)}
    rows = collect_tuples(neighbours_df)
    assert [row[:2] for row in rows] == [
        (id_, rank) for id_ in sorted(ids) for rank in range(1, k + 1)
    ]
    accurate_count = 0
    for start in range(0, len(rows), k):
        (id_, *_), _, neighbours, distances = zip(*rows[start : start + k])
        exact_distances = np.linalg.norm(vectors - vectors[index_by_id[id_]], axis=1)
        assert len({id_, *neighbours}) == k + 1 and list(distances) == sorted(distances)
        np.testing.assert_allclose(
            distances,
            exact_distances[[index_by_id[other] for other in neighbours]],
            atol=1e-9,
        )
        accurate_count += all(
            distances <= slack * np.sort(exact_distances)[1 : k + 1] + 1e-9
        )
    return accurate_count / len(ids)


def make_points(spark, vectors):
    return spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "vector": vectors.tolist()})
    )


def test_approximate_neighbours_are_accurate_with_many_duplicate_points(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(6, 24))[rng.integers(6, size=4000)]
    vectors += rng.normal(size=(4000, 24)) * rng.uniform(0.05, 0.4, size=24)
    vectors[::3] = vectors[0]
    neighbours_df = nearest_neighbours(make_points(spark, vectors), k=5, leaf_size=64)
    assert (
        check_neighbour_accuracy(neighbours_df, range(4000), vectors, 5, slack=1.25)
        >= 0.9
    )


@pytest.mark.parametrize("count", [1, 3])
def test_all_other_points_are_neighbours_when_k_exceeds_point_count(spark, count):
    assert nearest_neighbours(
        make_points(spark, np.eye(count)), k=5
    ).count() == count * (count - 1)


def test_load_shapes_and_peers_match_reference_on_sample_data(spark, sample_dir):
    expected = run_sql(load_statement("load_shapes"), sample_dir).to_pydict()
    ids = expected["meter_id"]
    vectors = np.array(expected["shape"])
    shapes = collect_tuples(
        load_shapes(read_input(spark, sample_dir, READINGS)), "meter_id", "shape"
    )
    np.testing.assert_allclose([shape for _, shape in shapes], vectors)
    peers = similar_meters(spark, sample_dir)
    assert check_neighbour_accuracy(peers, ids, vectors, 5, slack=1) == 1


def test_peers_are_accurate_when_meters_span_multiple_leaves(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    expected = run_sql(load_statement("load_shapes"), data_dir).to_pydict()
    ids = expected["meter_id"]
    vectors = np.array(expected["shape"])
    assert len(ids) >= 4 * LEAF_SIZE
    assert (
        check_neighbour_accuracy(similar_meters(spark, data_dir), ids, vectors, 5, 1.25)
        >= 0.9
    )
