"""Topic monitoring: message volume, malformed messages and event lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from meterlake.days import DATA_WINDOW
from meterlake.functions.clock import MICROS_PER_SECOND, to_micros
from meterlake.operators.events import is_valid, message_key
from meterlake.operators.joins import skew_aware_left_join
from meterlake.operators.ordered import OrderedGroups, max_before
from meterlake.schemas import TableSpec, double_columns
from meterlake.sources.lake import Lake
from meterlake.sources.table import Batch
from meterlake.streaming.consumer import (
    POSITION,
    Consumer,
    upsert_aggregates,
    set_up_trial_run,
)

_HEALTH_METRICS = (
    "message_count",
    "valid_count",
    "rejected_count",
    "miskeyed_count",
    "last_message_id",
)
TOPIC_HEALTH = TableSpec(
    "topic_health",
    {
        "topic_partition": "int",
        "produced_day": "date",
        **dict.fromkeys(_HEALTH_METRICS, "bigint"),
    },
    key=("topic_partition", "produced_day"),
)
METER_LATENESS = TableSpec(
    "meter_lateness",
    {
        "meter_id": "bigint",
        "event_count": "bigint",
        "behind_count": "bigint",
        **double_columns("max_behind_seconds", "max_delay_seconds"),
        "latest_micros": "bigint",
    },
    key=("meter_id",),
)


def watch_topic_health(consumer: Consumer, lake: Lake) -> int:
    """Count messages per partition and day.

    A valid message is miskeyed if its key is not its meter id, which breaks per-meter ordering.
    """
    has_expected_key = message_key().eqNullSafe(col("msg_key"))
    counts = (
        consumer.messages()
        .groupBy(
            "topic_partition", col("produced_at").cast("date").alias("produced_day")
        )
        .agg(
            count("*").alias("message_count"),
            count_if(is_valid()).alias("valid_count"),
            count_if(~is_valid()).alias("rejected_count"),
            count_if(is_valid() & ~has_expected_key).alias("miskeyed_count"),
            F.max("message_id").alias("last_message_id"),
        )
    )

    def write_batch(updated_counts: DataFrame, batch: Batch) -> int:
        return lake.table(TOPIC_HEALTH).upsert(updated_counts, batch)

    return consumer.run(counts, write_batch, output_mode="update")


def measure_lateness(consumer: Consumer, lake: Lake) -> int:
    """Track per meter how far events lag its latest event time, and their publish delay.

    Events dated outside the data window are ignored, so that a faulty clock can't make all other
    events look late.
    """
    event_micros = col("at")
    events = (
        consumer.events()
        .filter(DATA_WINDOW.holds_time())
        .withColumn("at", to_micros("reading_ts"))
        .select(
            "meter_id",
            *POSITION,
            event_micros,
            (to_micros("produced_at") - event_micros).alias("delay"),
        )
    )
    merge_aggs = [
        (F.sum if name.endswith("_count") else F.max)(name).alias(name)
        for name in METER_LATENESS.columns[1:]
    ]

    def write_batch(batch_df: DataFrame, batch: Batch) -> int:
        table = lake.table(METER_LATENESS)
        events_with_latest = skew_aware_left_join(
            batch_df, table.read().select("meter_id", "latest_micros"), ["meter_id"]
        )
        arrival_order = OrderedGroups.of(batch_df, ["meter_id"], ["message_id"])
        lag_micros = (
            greatest("latest_micros", "latest_in_batch", event_micros) - event_micros
        )
        batch_metrics = (
            arrival_order.running(
                events_with_latest, latest_in_batch=max_before(event_micros)
            )
            .groupBy("meter_id")
            .agg(
                count("*").alias("event_count"),
                count_if(lag_micros > 0).alias("behind_count"),
                (F.max(lag_micros) / MICROS_PER_SECOND).alias("max_behind_seconds"),
                (F.max("delay") / MICROS_PER_SECOND).alias("max_delay_seconds"),
                F.max(event_micros).alias("latest_micros"),
            )
        )
        return upsert_aggregates(table, batch_metrics, merge_aggs, batch)

    return consumer.run_in_order(events, write_batch)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's message counts per partition and day."""
    consumer, lake = set_up_trial_run(spark, data_dir)
    watch_topic_health(consumer, lake)
    return lake.table(TOPIC_HEALTH).read()


def stream_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-meter delay and out-of-order metrics, for choosing a safe watermark delay."""
    consumer, lake = set_up_trial_run(spark, data_dir)
    measure_lateness(consumer, lake)
    return lake.table(METER_LATENESS).read().drop("latest_micros")
