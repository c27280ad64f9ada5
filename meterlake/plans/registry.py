"""Bulk jobs to register, rename and delete meters."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from meterlake.errors import retry_on_conflict
from meterlake.operators.joins import lookup_join, prefilter_by_keys
from meterlake.operators.registry import (
    validate_registrations,
    validate_meter_requests,
    build_new_meters,
    get_remaining_meters,
    with_resulting_name,
)
from meterlake.schemas import METER_REQUESTS, METERS, READINGS, TableSpec
from meterlake.sources.inputs import read_input
from meterlake.sources.lake import Lake
from meterlake.sources.table import Batch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegistryChangeResult:
    """Every request with its ``status``, and each new meter with the request that created it.

    The outcomes include rejection reasons and are saved as the ``meter_requests`` report.
    """

    outcomes: DataFrame
    created: DataFrame


def register_meters(lake: Lake, requests: DataFrame) -> RegistryChangeResult:
    """Append a meter for each ``register`` request with a valid, unused name."""
    table = lake.table(METERS)
    outcomes = lake.save_report(
        "meter_requests", validate_registrations(requests, table.read())
    )
    new_meters = build_new_meters(outcomes, table.last_id)
    table.append(new_meters, alone=True)
    return RegistryChangeResult(outcomes, new_meters)


def apply_meter_requests(
    lake: Lake, requests: DataFrame, batch: Batch | None = None
) -> RegistryChangeResult | None:
    """Apply a log of ``register``, ``rename`` and ``delete`` requests with sequential semantics.

    Only the registry is modified; ``delete_meters`` also removes a meter's readings. If ``batch``
    is given and has already been applied, skip it and return None.
    """
    table = lake.table(METERS)
    if table.has(batch):
        return None
    existing = table.read()
    outcomes = lake.save_report(
        "meter_requests", validate_meter_requests(requests, existing)
    )
    new_meters = build_new_meters(outcomes, table.last_id)
    table.overwrite(
        get_remaining_meters(outcomes, existing).unionByName(
            new_meters.drop("request_id")
        ),
        batch,
    )
    return RegistryChangeResult(outcomes, new_meters)


def delete_meters(lake: Lake, requests: DataFrame) -> DataFrame:
    """Cascade-delete the meters in ``delete`` requests, readings first, and report per meter.

    Safe to run concurrently with ingestion, whose new rows are preserved. If deleting the readings
    fails, the meters are still deleted and the report shows the readings as remaining; a rerun
    cleans them up. The rollup is not modified.
    """
    target_ids = (
        requests.filter(col("op") == "delete").select("meter_id").dropna().distinct()
    )

    def delete_from(spec: TableSpec) -> DataFrame:
        table = lake.table(spec)
        snapshot = table.read()
        table.remove(
            lambda df: lookup_join(df, target_ids, "meter_id", "left_anti"),
            around=prefilter_by_keys(snapshot, target_ids, ["meter_id"]),
        )
        return snapshot

    try:
        readings_before, cascade_succeeded = (
            retry_on_conflict(lambda: delete_from(READINGS)),
            True,
        )
    except Exception:
        log.exception("the readings of deleted meters could not be removed")
        readings_before, cascade_succeeded = lake.table(READINGS).read(), False
    meters_before = retry_on_conflict(lambda: delete_from(METERS))
    return _build_deletion_report(
        target_ids, meters_before, readings_before, cascade_succeeded
    )


def _build_deletion_report(
    target_ids: DataFrame,
    meters: DataFrame,
    readings: DataFrame,
    cascade_succeeded: bool,
) -> DataFrame:
    registered = meters.select("meter_id", lit(True).alias("was_registered"))
    meter_summary = (
        readings.groupBy("meter_id")
        .count()
        .join(registered, "meter_id", "full")
        .join(target_ids.withColumn("is_named", lit(True)), "meter_id", "full")
        .fillna({"count": 0, "was_registered": False, "is_named": False})
    )
    is_target = col("is_named")
    was_registered = col("was_registered")
    status = (
        when(~is_target, "kept").when(was_registered, "deleted").otherwise("not_found")
    )
    deleted_count = when(is_target & lit(cascade_succeeded), col("count")).otherwise(0)
    return meter_summary.select(
        "meter_id",
        status.alias("status"),
        deleted_count.alias("readings_deleted"),
        (col("count") - deleted_count).alias("readings_left"),
        (was_registered & ~is_target).alias("registered"),
    )


def meter_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each registration, with the new meter's ID and creation time."""
    lake = Lake.working_copy(spark, data_dir, METERS)
    result = register_meters(lake, read_input(spark, data_dir, METER_REQUESTS))
    outcomes = result.outcomes.select("request_id", "status", "meter_name")
    return outcomes.join(result.created.drop("meter_name"), "request_id", "left")


def meter_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each rename request and the meter's resulting name."""
    lake = Lake.working_copy(spark, data_dir, METERS)
    renames = read_input(spark, data_dir, METER_REQUESTS).filter(col("op") == "rename")
    outcomes = with_resulting_name(apply_meter_requests(lake, renames).outcomes)
    return outcomes.select("request_id", "meter_id", "status", "name_after")


def meter_registry_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full request log and return the registry with the origin of each meter."""
    lake = Lake.working_copy(spark, data_dir, METERS)
    result = apply_meter_requests(lake, read_input(spark, data_dir, METER_REQUESTS))
    origins = result.created.select("meter_id", "request_id")
    stored_id = when(col("request_id").isNull(), col("meter_id")).alias(
        "stored_meter_id"
    )
    registry = lake.table(METERS).read().join(origins, "meter_id", "left")
    return registry.select(
        "meter_name", "meter_id", stored_id, "request_id", "created_at"
    )


def meter_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the request log and return each request's status without modifying the registry."""
    requests = read_input(spark, data_dir, METER_REQUESTS)
    outcomes = validate_meter_requests(requests, read_input(spark, data_dir, METERS))
    return outcomes.select("request_id", "op", "status")


def meter_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested meters and their readings, and return the outcome per meter."""
    lake = Lake.working_copy(spark, data_dir, METERS, READINGS)
    return delete_meters(lake, read_input(spark, data_dir, METER_REQUESTS))
