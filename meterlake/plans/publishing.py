"""Publish dataset replays, uploads and stored readings to the topic."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from meterlake.operators.events import decode_messages, decode_uploads
from meterlake.operators.record_changes import get_changed_records, validate_changes
from meterlake.operators.replay import (
    count_replays,
    diff_replays,
    resolve_replay_ranges,
    replay_readings,
)
from meterlake.schemas import (
    CONSUMPTION,
    CONSUMPTION_REQUESTS,
    EVENT_TYPES,
    READING_COLUMNS,
    READING_MEASURES,
    READING_UPLOADS,
    READINGS,
    REPLAY_REQUESTS,
)
from meterlake.session import run_concurrently
from meterlake.sources.inputs import read_input, read_text_input
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached, materialise
from meterlake.sources.topic import IDS_PER_FILE, Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The published event count and the saved report, with one row per request or upload."""

    events: int
    report: DataFrame


def publish_replays(lake: Lake, topic: Topic, requests: DataFrame) -> PublishResult:
    """Publish each requested date range of a dataset, in record order, as its meter's readings.

    Only the requested days are read.
    """
    consumption = lake.table(CONSUMPTION).read_requested(
        resolve_replay_ranges(requests)
    )
    origin_cols = ["request_id", "record_id"]

    def publish_readings() -> int:
        with cached(replay_readings(requests, consumption)) as readings:
            return topic.publish(readings, order=origin_cols, origin=origin_cols)

    def count_records() -> DataFrame:
        return materialise(count_replays(requests, consumption))

    event_count, record_counts = run_concurrently(
        lake.spark, publish_readings, count_records
    )
    log.info("published %d replayed events", event_count)
    return PublishResult(event_count, lake.save_report("replays", record_counts))


def list_corrections(lake: Lake, replays: DataFrame, changes: DataFrame) -> DataFrame:
    """Report the events of earlier ``replays`` that a log of record ``changes`` would alter.

    Must run before the log is merged. Only records affected by the log are replayed.
    """
    stored = lake.table(CONSUMPTION).read()
    before, after = get_changed_records(
        materialise(validate_changes(changes, stored)), stored
    )
    return lake.save_report("replay_corrections", diff_replays(replays, before, after))


def upload_outcomes(decoded: DataFrame) -> DataFrame:
    """Return the accepted reading count or rejection reason for each decoded upload."""
    is_accepted = col("reason").isNull()
    return decoded.select(
        "upload_id",
        coalesce("reason", lit("accepted")).alias("status"),
        when(is_accepted, size("readings")).otherwise(0).alias("accepted"),
        col("bad_item").cast("int"),
    )


def publish_uploads(lake: Lake, topic: Topic, uploads: DataFrame) -> PublishResult:
    """Publish the readings of every upload whose readings are all valid."""
    origin_cols = ["upload_id", "item_no"]
    with cached(decode_uploads(uploads)) as decoded:
        items = decoded.filter(col("reason").isNull()).select(
            "upload_id", posexplode("readings")
        )
        readings = items.select("upload_id", (col("pos") + 1).alias("item_no"), "col.*")
        event_count = topic.publish(readings, order=origin_cols, origin=origin_cols)
        report = lake.save_report("uploads", upload_outcomes(decoded))
    log.info("published %d uploaded events", event_count)
    return PublishResult(event_count, report)


def republish(topic: Topic, readings: DataFrame) -> int:
    """Republish stored readings in timestamp order per meter and return the event count."""
    sort_cols = ["meter_id", "reading_ts", "reading_id"]
    event_count = topic.publish(
        readings.select(*READING_COLUMNS), sort_cols, origin=["reading_id"]
    )
    log.info("republished %d events", event_count)
    return event_count


def replay_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested replays and return the events decoded from the topic."""
    lake = Lake.working_copy(spark, data_dir, CONSUMPTION)
    publish_replays(lake, lake.topic(), read_input(spark, data_dir, REPLAY_REQUESTS))
    origin_types = {"request_id": "bigint", "record_id": "bigint"}
    return decode_messages(lake.topic().read(origin_types)).select(
        *origin_types, "msg_key", *EVENT_TYPES
    )


def replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replay request's effective dates and record counts without publishing."""
    requests = read_input(spark, data_dir, REPLAY_REQUESTS)
    return count_replays(requests, read_input(spark, data_dir, CONSUMPTION))


def replay_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replayed events that record corrections would add, remove or change."""
    lake = Lake.working_copy(spark, data_dir, CONSUMPTION)
    changes = read_text_input(spark, data_dir, CONSUMPTION_REQUESTS)
    return list_corrections(lake, read_input(spark, data_dir, REPLAY_REQUESTS), changes)


def upload_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the accepted uploads and return the events decoded from the topic."""
    lake = Lake.scratch(spark)
    publish_uploads(
        lake, lake.topic(), read_text_input(spark, data_dir, READING_UPLOADS)
    )
    origin_types = {"upload_id": "bigint", "item_no": "int"}
    return decode_messages(lake.topic().read(origin_types)).select(
        *origin_types, "msg_key", *EVENT_TYPES
    )


def upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads would be accepted or rejected without publishing."""
    return upload_outcomes(
        decode_uploads(read_text_input(spark, data_dir, READING_UPLOADS))
    )


def readings_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish all readings to a new topic and return the messages with their position per key."""
    topic = Lake.scratch(spark).topic()
    republish(topic, read_input(spark, data_dir, READINGS))
    messages = topic.read({"reading_id": "bigint"})
    messages = messages.withColumn("file", expr(f"(message_id - 1) DIV {IDS_PER_FILE}"))
    # Within a file, a meter's messages have consecutive IDs.
    id_ranges = messages.groupBy("msg_key", "file").agg(
        count("*").alias("length"), F.max("message_id").alias("last_id")
    )
    last_position = F.sum("length").over(Window.partitionBy("msg_key").orderBy("file"))
    offsets = id_ranges.select(
        "msg_key", "file", (last_position - col("last_id")).alias("shift")
    )
    return (
        decode_messages(messages)
        .join(materialise(offsets), ["msg_key", "file"], "left")
        .select(
            "reading_id",
            "msg_key",
            (col("message_id") + col("shift")).alias("key_position"),
            "msg_value",
            "reading_ts",
            *READING_MEASURES,
        )
    )
