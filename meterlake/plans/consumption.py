"""Merge change logs into the consumption table and migrate its date column."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from meterlake.errors import LoadFailed
from meterlake.functions.dates import parse_day_first_date, format_day_first_date
from meterlake.operators.record_changes import (
    apply_edits,
    build_inserted_records,
    validate_changes,
    compute_net_edits,
)
from meterlake.schemas import CONSUMPTION, CONSUMPTION_REQUESTS
from meterlake.sources.inputs import read_input, read_text_input
from meterlake.sources.lake import Lake
from meterlake.sources.table import Batch

# The consumption schema before the date migration, when rec_date was a day-first string.
LEGACY_CONSUMPTION = replace(
    CONSUMPTION,
    name="legacy_consumption",
    types={**CONSUMPTION.types, "rec_date": "string"},
    day=None,
)


@dataclass(frozen=True)
class MergeResult:
    """Every request with its ``status``, and the inserted records with their ``request_id``.

    The outcomes are saved as the ``consumption_requests`` report. Their ``fault`` column gives
    the reason a request is invalid.
    """

    outcomes: DataFrame
    inserted: DataFrame


def merge_changes(
    lake: Lake, requests: DataFrame, batch: Batch | None = None
) -> MergeResult | None:
    """Atomically apply a log of inserts, patches and deletes to the consumption table.

    If ``batch`` is given and was already merged, skip the log and return None.
    """
    table = lake.table(CONSUMPTION)
    if table.has(batch):
        return None
    outcomes = lake.save_report(
        "consumption_requests", validate_changes(requests, table.read())
    )
    edits = compute_net_edits(outcomes)
    inserted = build_inserted_records(outcomes, table.last_id)
    table.rewrite(
        lambda stored: apply_edits(stored, edits).unionByName(
            inserted.drop("request_id")
        ),
        around=table.read().join(edits, "record_id", "left_semi"),
        batch=batch,
    )
    return MergeResult(outcomes, inserted)


def upgrade_dates(lake: Lake, legacy: DataFrame) -> int:
    """Overwrite the consumption table with records migrated from the ``LEGACY_CONSUMPTION`` schema.

    A date-typed column enables file pruning. If any date fails to parse, nothing is written.
    """
    parsed_date = parse_day_first_date(col("rec_date"))
    if (
        invalid := legacy.filter(parsed_date.isNull())
        .select("record_id", "rec_date")
        .first()
    ):
        raise LoadFailed(
            f"record {invalid.record_id} has the unreadable date {invalid.rec_date!r}"
        )
    return lake.table(CONSUMPTION).overwrite(legacy.withColumn("rec_date", parsed_date))


def downgrade_dates(consumption: DataFrame) -> DataFrame:
    """Convert records back to the ``LEGACY_CONSUMPTION`` schema, with four-digit years."""
    return consumption.withColumn("rec_date", format_day_first_date(col("rec_date")))


def consumption_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log and return the consumption table with each record's origin."""
    lake = Lake.working_copy(spark, data_dir, CONSUMPTION)
    result = merge_changes(lake, read_text_input(spark, data_dir, CONSUMPTION_REQUESTS))
    origins = result.inserted.select("record_id", "request_id")
    merged = lake.table(CONSUMPTION).read().join(origins, "record_id", "left")
    return merged.select(
        when(col("request_id").isNull(), "stored")
        .otherwise("inserted")
        .alias("origin"),
        coalesce("request_id", "record_id").alias("origin_id"),
        *CONSUMPTION.columns,
    )


def consumption_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each change log request without modifying the table."""
    requests = read_text_input(spark, data_dir, CONSUMPTION_REQUESTS)
    outcomes = validate_changes(requests, read_input(spark, data_dir, CONSUMPTION))
    return outcomes.select("request_id", "op", "status", "fields_set")
