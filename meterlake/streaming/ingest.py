"""Streaming ingestion from the topic into the readings table."""

from __future__ import annotations

from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from meterlake.errors import retry_on_conflict
from meterlake.operators.events import is_valid, decode_valid_events
from meterlake.operators.joins import prefilter_by_keys
from meterlake.operators.ordered import with_row_number
from meterlake.operators.readings import deduplicate_by_timestamp
from meterlake.plans.erasure import (
    ERASURES,
    erase_meters,
    remove_erased_readings,
    exclude_erased,
)
from meterlake.schemas import (
    MESSAGE_REJECTS,
    METER_REQUESTS,
    METERS,
    READING_COLUMNS,
    READING_MEASURES,
    READING_MESSAGES,
    READINGS,
    TableSpec,
    double_columns,
)
from meterlake.session import run_concurrently, task_slots
from meterlake.sources.files import Location
from meterlake.sources.inputs import input_path, read_input, read_text_input
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached
from meterlake.sources.table import Batch
from meterlake.sources.topic import BATCH_BYTES_PER_SLOT
from meterlake.streaming.consumer import Consumer, set_up_trial_run

DISTINCT_READINGS = TableSpec(
    "distinct_readings",
    {
        "meter_id": "bigint",
        "reading_ts": "timestamp_ntz",
        "message_id": "bigint",
        **double_columns(*READING_MEASURES),
    },
    key=("meter_id", "reading_ts"),
    day="reading_ts",
    sort=("meter_id", "reading_ts"),
)
# Compaction interval in batches, and the minimum folder count for a partition to be compacted.
COMPACTION_BATCHES = 64
_TRIAL_BATCHES = 3


def ingest(consumer: Consumer, lake: Lake) -> int:
    """Append each valid event to ``readings`` and return the number of rows written.

    Late events, duplicates and events with implausible timestamps are all kept, unless their meter
    was erased after they were sent. Malformed messages go to the ``message_rejects`` dead-letter
    table with their position and reject reason, without failing the stream.
    """
    return consumer.run_in_order(
        _read_pruned_messages(consumer), partial(store_messages, lake)
    )


def ingest_while_erasing(consumer: Consumer, lake: Lake, requests: DataFrame) -> int:
    """Like ``ingest``, but apply ``delete`` requests concurrently after the first batch commits."""
    erasure_can_start = Event()

    def write_batch(messages: DataFrame, batch: Batch) -> int:
        rows_written = store_messages(lake, messages, batch)
        erasure_can_start.set()
        return rows_written

    def run_ingestion() -> int:
        try:
            return consumer.run_in_order(_read_pruned_messages(consumer), write_batch)
        finally:
            erasure_can_start.set()

    def run_erasure() -> None:
        erasure_can_start.wait()
        erase_meters(lake, requests)

    return run_concurrently(lake.spark, run_ingestion, run_erasure)[0]


def store_messages(lake: Lake, messages: DataFrame, batch: Batch) -> int:
    """Write a batch of decoded messages, assigning sequential reading ids by ``message_id``."""
    total_count, valid_count = messages.agg(count("*"), count_if(is_valid())).first()
    if valid_count < total_count:
        lake.table(MESSAGE_REJECTS).append(messages.filter(~is_valid()), batch)
    if not valid_count:
        return 0

    events = messages.filter(is_valid())
    erasures = lake.table(ERASURES)
    if erasures.folders:
        events = exclude_erased(events, erasures.read())
    numbered_df = with_row_number(events, [], ["message_id"], "place", valid_count)

    def append_readings() -> int:
        table = lake.table(READINGS)
        return table.append(
            numbered_df.withColumn("reading_id", col("place") + table.last_id), batch
        )

    rows_written = retry_on_conflict(append_readings)
    # An erasure started during this batch, or an earlier attempt at it, may have missed these rows.
    if lake.table(ERASURES).version > (erasures.version if rows_written else 0):
        remove_erased_readings(lake)
    if (batch.number + 1) % COMPACTION_BATCHES == 0:
        for spec in (READINGS, MESSAGE_REJECTS):
            retry_on_conflict(partial(_compact, lake, spec))
    return rows_written


def ingest_distinct(consumer: Consumer, lake: Lake) -> int:
    """Deduplicate events into ``distinct_readings``, keeping the first per meter and timestamp.

    Events are checked against the target table, so duplicates are detected however late they are.
    New events are appended. Partitions are rewritten only if an event arrives after its duplicate.
    """

    def write_batch(events: DataFrame, batch: Batch) -> int:
        table = lake.table(DISTINCT_READINGS)
        key_cols = list(DISTINCT_READINGS.key)
        existing_df = prefilter_by_keys(table.read_around(events), events, key_cols)
        joined_df = deduplicate_by_timestamp(events, arrival="message_id").join(
            existing_df.select(*key_cols, col("message_id").alias("stored_id")),
            key_cols,
            "left",
        )
        with cached(
            joined_df.filter("stored_id IS NULL OR message_id < stored_id")
        ) as changes_df:
            if changes_df.filter("stored_id IS NOT NULL").isEmpty():
                return table.append(changes_df, batch, alone=True)
            return table.upsert(changes_df, batch)

    return consumer.run(
        consumer.events().select(*DISTINCT_READINGS.columns), write_batch
    )


def _read_pruned_messages(consumer: Consumer) -> DataFrame:
    """Stream messages, keeping the raw payload only for rejects since it dominates message size."""
    return consumer.messages().withColumn(
        "msg_value", when(~is_valid(), col("msg_value"))
    )


def _compact(lake: Lake, spec: TableSpec) -> None:
    lake.table(spec).compact(COMPACTION_BATCHES)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the rows added to the readings table."""
    consumer, lake = set_up_trial_run(spark, data_dir, READINGS)
    ingest(consumer, lake)
    ingested_df = lake.table(READINGS).read().filter(col("message_id").isNotNull())
    return ingested_df.select("message_id", *READING_COLUMNS)


def ingest_with_meter_deletes(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Consume the topic while deleting meters, and count remaining and removed rows per meter.

    If ``batch_bytes`` is not set, it defaults to a size that splits the topic into several batches.
    """
    topic_bytes = Location(spark, input_path(data_dir, READING_MESSAGES)).size()
    default_bytes = min(
        topic_bytes // _TRIAL_BATCHES + 1, BATCH_BYTES_PER_SLOT * task_slots(spark)
    )
    consumer, lake = set_up_trial_run(
        spark, data_dir, METERS, READINGS, batch_bytes=batch_bytes or default_bytes
    )
    ingest_while_erasing(consumer, lake, read_input(spark, data_dir, METER_REQUESTS))

    events = decode_valid_events(
        read_text_input(spark, data_dir, READING_MESSAGES)
    ).select("meter_id")
    input_readings = (
        read_input(spark, data_dir, READINGS).select("meter_id").union(events)
    )
    remaining_counts = (
        lake.table(READINGS)
        .read()
        .groupBy("meter_id")
        .agg(
            count_if(col("message_id").isNull()).alias("stored_left"),
            count("message_id").alias("ingested_left"),
            F.min("message_id").alias("first_message_id"),
        )
    )
    registry = (
        lake.table(METERS).read().select("meter_id", lit(True).alias("registered"))
    )
    return (
        read_input(spark, data_dir, METERS)
        .join(input_readings.groupBy("meter_id").count(), "meter_id", "full")
        .join(remaining_counts, "meter_id", "left")
        .join(registry, "meter_id", "left")
        .fillna({"count": 0, "stored_left": 0, "ingested_left": 0, "registered": False})
        .withColumn("removed", expr("count - stored_left - ingested_left"))
        .select(
            "meter_id",
            "registered",
            "stored_left",
            "ingested_left",
            "removed",
            "first_message_id",
        )
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the deduplicated readings table."""
    consumer, lake = set_up_trial_run(spark, data_dir)
    ingest_distinct(consumer, lake)
    return lake.table(DISTINCT_READINGS).read()
