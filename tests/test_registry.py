"""Test the registry jobs against a sequential replay of the request log."""

from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from meterlake.operators import name_claims
from meterlake.operators.registry import validate_meter_requests
from meterlake.plans import registry
from meterlake.schemas import METER_REQUESTS, METERS, READINGS
from meterlake.sources.inputs import read_input
from meterlake.sources.table import Table
from tests.building import (
    NEW_YEAR,
    make_df,
    make_readings_undeletable,
    make_reading,
    collect_tuples,
)


def apply_requests_sequentially(requests, meters):
    """Return each request's status and resulting meter name, and each meter's final name."""
    names = {meter_id: name for meter_id, name, *_ in meters}
    outcomes = {}
    for request_id, op, meter_id, name, *_ in sorted(requests):
        name = (name or "").strip()
        owner = ("new", request_id) if op == "register" else meter_id
        if op not in ("register", "rename", "delete"):
            continue
        if op != "register" and meter_id not in names:
            status = "not_found"
        elif op == "delete":
            status = "deleted"
            del names[owner]
        elif not 1 <= len(name) <= 100:
            status = "too_long" if name else "blank"
        elif name in names.values() and names.get(owner) != name:
            status = "duplicate"
        else:
            status = "created" if op == "register" else "updated"
            names[owner] = name
        outcomes[request_id] = (status, names.get(owner))
    return outcomes, names


def assert_statuses_match_reference(spark, requests, meters):
    validated_df = validate_meter_requests(
        make_df(spark, METER_REQUESTS, requests), make_df(spark, METERS, meters)
    )
    expected = [
        (request_id, status)
        for request_id, (status, _) in apply_requests_sequentially(requests, meters)[
            0
        ].items()
    ]
    assert collect_tuples(validated_df, "request_id", "status") == expected


def make_name_conflicts(seed, worlds, length):
    """Generate requests and meters for `worlds` small, independent groups with name conflicts."""
    rng = Random(seed)
    meters = [
        (10 * group + n, f"{group}-{n}") for group in range(worlds) for n in range(3)
    ]
    requests = []
    for request_id in range(worlds * length):
        group, op = rng.randrange(worlds), rng.choice(
            ["rename"] * 8 + ["register", "delete"]
        )
        meter_id = 10 * group + rng.randrange(4)
        name = f"{group}-{rng.randrange(5)}"
        requests.append((request_id, op, meter_id, name))
    return requests, meters


def test_long_conflict_sequences_match_reference(spark):
    assert_statuses_match_reference(
        spark, *make_name_conflicts(seed=6, worlds=60, length=40)
    )


def test_parallel_passes_alone_match_reference(spark, monkeypatch):
    monkeypatch.setattr(name_claims, "_PASSES", 20)
    monkeypatch.delattr(name_claims, "independent_groups")
    assert_statuses_match_reference(
        spark, *make_name_conflicts(seed=7, worlds=150, length=5)
    )


def test_hot_name_and_hot_meter_skip_sequential_fallback(
    spark, as_if_large, monkeypatch
):
    monkeypatch.delattr(name_claims, "independent_groups")
    meters = [(n, f"old-{n}") for n in range(300)]
    requests = [(3 * n, "rename", n + 1, "popular") for n in range(299)]
    requests += [(3 * n + 1, "rename", 0, f"mood-{n % 2}") for n in range(300)]
    requests += [(3 * n + 2, "register", None, "popular") for n in range(300)]
    assert_statuses_match_reference(spark, requests, meters)


def test_hot_name_released_by_rename_skips_sequential_fallback(
    spark, as_if_large, monkeypatch
):
    monkeypatch.delattr(name_claims, "independent_groups")
    requests = [(n, "register", None, "popular") for n in range(400) if n != 20]
    assert_statuses_match_reference(
        spark, [*requests, (20, "rename", 1, "plain")], [(1, "popular")]
    )


def test_chains_that_halve_each_pass_skip_sequential_fallback(spark, monkeypatch):
    monkeypatch.delattr(name_claims, "independent_groups")
    lengths = [4] + [3] * 4 + [2] * 16
    ids = [
        10 * chain + position
        for chain, length in enumerate(lengths)
        for position in range(length)
    ]
    requests = [
        (n, "rename", n, f"old-{n - 1}" if n % 10 else f"free-{n}") for n in ids
    ]
    assert_statuses_match_reference(spark, requests, [(n, f"old-{n}") for n in ids])


@pytest.mark.parametrize("first_name", ["free", "old-999"])
def test_long_rename_chain_outcome_depends_on_first_request(spark, first_name):
    meters = [(n, f"old-{n}") for n in range(1000)]
    requests = [
        (n, "rename", n, f"old-{n - 1}" if n else first_name) for n in range(1000)
    ]
    assert_statuses_match_reference(spark, requests, meters)


def test_independent_chains_are_distributed_across_partitions(spark, monkeypatch):
    meters = [(n, f"old-{n}") for n in range(8000)]
    requests = [
        (n, "rename", n, f"old-{n - 1}" if n % 1000 else f"free-{n}")
        for n in range(8000)
    ]
    original_independent_groups = name_claims.independent_groups
    partition_sizes = []

    def record_partition_sizes(claims):
        groups = original_independent_groups(claims)
        partition_sizes.extend(
            count
            for _, count in collect_tuples(groups.groupBy(spark_partition_id()).count())
        )
        return groups

    monkeypatch.setattr(name_claims, "independent_groups", record_partition_sizes)
    assert_statuses_match_reference(spark, requests, meters)
    assert max(partition_sizes) <= sum(partition_sizes) / 2


@pytest.mark.parametrize("first_name", ["free", "old-29"])
def test_registrations_blocked_by_rename_chain_skip_sequential_fallback(
    spark, monkeypatch, first_name
):
    meters = [(n, f"old-{n}") for n in range(30)]
    requests = [
        (20 * n, "rename", n, f"old-{n - 1}" if n else first_name) for n in range(30)
    ]
    requests += [(n, "register", None, "old-29") for n in range(1, 4000, 2)]
    requests += [(3000, "rename", 29, "old-28")]
    original_independent_groups = name_claims.independent_groups
    claim_counts = []

    def record_claim_count(claims):
        claim_counts.append(claims.count())
        return original_independent_groups(claims)

    monkeypatch.setattr(name_claims, "independent_groups", record_claim_count)
    assert_statuses_match_reference(spark, requests, meters)
    assert sum(claim_counts) < 3 * len(meters)


def test_name_conflicts_between_hot_meters_match_reference(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(name_claims, "_SINGLE_MOMENTS", 2)
    assert_statuses_match_reference(
        spark, *make_name_conflicts(seed=8, worlds=20, length=60)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def given(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, *(
        collect_tuples(read_input(spark, data_dir, spec))
        for spec in (METER_REQUESTS, METERS)
    )


def test_final_registry_matches_reference(spark, given):
    data_dir, requests, meters = given
    _, names = apply_requests_sequentially(requests, meters)
    expected = [
        (names[id_], id_, id_, None, created_at)
        for id_, _, created_at in meters
        if id_ in names
    ]
    registered = [row for row in requests if ("new", row[0]) in names]
    for new_id, (request_id, *_, requested_at) in enumerate(
        registered, max(meters)[0] + 1
    ):
        expected.append(
            (names["new", request_id], new_id, None, request_id, requested_at)
        )
    assert collect_tuples(registry.meter_registry_apply(spark, data_dir)) == sorted(
        expected
    )


def test_meter_rename_applies_only_rename_requests(spark, given):
    data_dir, requests, meters = given
    renames = [row for row in requests if row[1] == "rename"]
    outcomes, _ = apply_requests_sequentially(renames, meters)
    expected = [
        (request_id, meter_id, *outcomes[request_id])
        for request_id, _, meter_id, *_ in renames
    ]
    assert collect_tuples(registry.meter_rename(spark, data_dir)) == expected


def test_request_outcomes_match_reference(spark, given):
    data_dir, requests, meters = given
    expected = [
        (request_id, status)
        for request_id, (status, _) in apply_requests_sequentially(requests, meters)[
            0
        ].items()
    ]
    outcomes = registry.meter_request_outcomes(spark, data_dir)
    assert collect_tuples(outcomes, "request_id", "status") == expected


def test_registration_is_idempotent(spark, lake):
    requests = make_df(
        spark, METER_REQUESTS, [(n, "register", None, " a ", NEW_YEAR) for n in (1, 2)]
    )
    statuses_per_run = [
        collect_tuples(registry.register_meters(lake, requests).outcomes, "status")
        for _ in range(2)
    ]
    assert statuses_per_run == [
        [("created",), ("duplicate",)],
        [("duplicate",), ("duplicate",)],
    ]
    assert collect_tuples(lake.table(METERS).read()) == [(1, "a", NEW_YEAR)]


def test_meter_is_deleted_when_cascade_fails_and_rerun_removes_orphans(
    spark, lake, monkeypatch
):
    lake.table(METERS).append(make_df(spark, METERS, [(5, "a"), (6, "b")]))
    lake.table(READINGS).append(
        make_df(spark, READINGS, [make_reading(id_, NEW_YEAR) for id_ in (5, 5, 6)])
    )
    requests = make_df(spark, METER_REQUESTS, [(1, "delete", 5)])

    with monkeypatch.context() as patch:
        make_readings_undeletable(patch)
        assert collect_tuples(registry.delete_meters(lake, requests))[0] == (
            5,
            "deleted",
            0,
            2,
            False,
        )
    assert collect_tuples(registry.delete_meters(lake, requests))[0] == (
        5,
        "not_found",
        2,
        0,
        False,
    )
    for spec in (METERS, READINGS):
        assert collect_tuples(lake.table(spec).read(), "meter_id") == [(6,)]


@pytest.mark.parametrize("also_compacts", [False, True])
def test_cascade_delete_preserves_concurrently_ingested_rows(
    spark, lake, monkeypatch, also_compacts
):
    lake.table(READINGS).append(
        make_df(spark, READINGS, [make_reading(id_, NEW_YEAR) for id_ in (5, 6)])
    )
    pending_rows = [make_reading(7, NEW_YEAR, reading_id=3)]
    original_remove = Table.remove

    def ingest_then_remove(table, *args, **kwargs):
        if pending_rows:
            lake.table(READINGS).append(make_df(spark, READINGS, [pending_rows.pop()]))
            if also_compacts:
                lake.table(READINGS).compact()
        return original_remove(table, *args, **kwargs)

    monkeypatch.setattr(Table, "remove", ingest_then_remove)
    report = registry.delete_meters(
        lake, make_df(spark, METER_REQUESTS, [(1, "delete", 5)])
    )
    assert collect_tuples(report)[0] == (5, "not_found", 1, 0, False)
    assert collect_tuples(lake.table(READINGS).read(), "meter_id") == [(6,), (7,)]
