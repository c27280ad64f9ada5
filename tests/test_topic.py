import json
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    timestamp_seconds,
)

from meterlake.errors import DeliveryFailed
from meterlake.operators.events import decode_valid_events
from meterlake.plans.publishing import publish_replays
from meterlake.schemas import CONSUMPTION, READING_MESSAGES, READINGS, REPLAY_REQUESTS
from meterlake.session import SORT_TASK_BYTES
from meterlake.sources.files import Location
from meterlake.sources.inputs import input_path
from meterlake.sources.topic import (
    MAX_KAFKA_PARTITIONS,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from meterlake.streaming.consumer import Consumer
from tests.building import NEW_YEAR, make_df, make_reading, collect_tuples


def make_descending_readings(spark, count):
    return make_df(
        spark,
        READINGS,
        [make_reading(n % 7, NEW_YEAR - timedelta(minutes=n)) for n in range(count)],
    )


def test_publish_assigns_sequential_ids_and_one_partition_per_key(
    spark, lake, as_if_large
):
    topic = lake.topic()
    assert [
        topic.publish(make_descending_readings(spark, n), ["reading_ts"])
        for n in (60, 0, 30)
    ] == [60, 0, 30]

    events = collect_tuples(
        decode_valid_events(topic.read()),
        "message_id",
        "msg_key",
        "topic_partition",
        "reading_ts",
    )
    assert [row[0] for row in events] == list(range(1, 91))
    assert len({row[1:3] for row in events}) == 7
    for key in "0123456":
        timestamps = [row[3] for row in events[:60] if row[1] == key]
        assert timestamps == sorted(timestamps)


def collect_batches(topic, progress_dir):
    batches = []

    def record_batch(messages_df, batch):
        batches.append([id_ for (id_,) in collect_tuples(messages_df, "message_id")])
        return len(batches[-1])

    assert (
        Consumer(topic, progress_dir).run(topic.read_stream(progress_dir), record_batch)
        == topic.read().count()
    )
    assert [(id_,) for batch in batches for id_ in batch] == collect_tuples(
        topic.read(), "message_id"
    )
    return batches


def test_file_limited_batches_preserve_message_order(spark, lake, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lake.topic().publish(make_descending_readings(spark, 200), ["reading_ts"])
    assert (
        len(
            collect_batches(
                replace(lake.topic(), files_per_batch=3), lake.progress("job")
            )
        )
        == 3
    )
    assert not Path(lake.progress("job"), "sorted").exists()
    events_by_arrival = collect_tuples(
        decode_valid_events(lake.topic().read()), "meter_id", "message_id", "reading_ts"
    )
    assert [
        (meter_id, reading_ts) for meter_id, _, reading_ts in events_by_arrival
    ] == collect_tuples(make_descending_readings(spark, 200), "meter_id", "reading_ts")


def test_oversized_file_is_split_across_batches(spark, lake, sample_dir):
    path = input_path(sample_dir, READING_MESSAGES)
    topic = FolderTopic(spark, path, batch_bytes=Location(spark, path).size() // 3)
    batch_sizes = [len(batch) for batch in collect_batches(topic, lake.progress("job"))]
    assert max(batch_sizes) <= sum(batch_sizes) / 3


@pytest.mark.parametrize(
    ("key", "value"),
    [("1", "v" * 200), ("k" * 200, None), (None, None)],
    ids=["long values", "long keys", "no text"],
)
def test_sort_task_size_stays_bounded_as_backlog_grows(
    spark, lake, configure, key, value
):
    configure(SORT_TASK_BYTES.key, 40_000)
    for count in (1_000, 4_000):
        # Build the backlog from synthetic messages.
        rows = [(id_, 0, key, value, NEW_YEAR) for id_ in range(count)]
        topic = FolderTopic(spark, f"{lake.root}/{count}")
        progress_dir = lake.progress(str(count))
        make_df(spark, READING_MESSAGES, rows).repartition(2).write.parquet(topic.path)

        assert collect_batches(topic, progress_dir) == [list(range(count))]
        sorted_df = spark.read.parquet(
            f"{progress_dir}/sorted/messages", recursiveFileLookup=True
        )
        assert collect_tuples(
            sorted_df.groupBy("_metadata.file_path").count(), "count"
        )[-1] < (750,)


def test_publish_fails_atomically_when_staged_file_is_missing(spark, lake, monkeypatch):
    def delete_first_file(staging_dir):
        Path(staging_dir.path, staging_dir.names()[0]).unlink()

    monkeypatch.setattr(Location, "date_files_by_name", delete_first_file)
    with pytest.raises(DeliveryFailed, match="0 of 1"):
        lake.topic().publish(make_descending_readings(spark, 5), ["reading_ts"])
    assert lake.topic().read().isEmpty()


def test_kafka_batch_size_is_bounded_by_default_and_configurable(spark):
    assert int(KafkaTopic(spark, "broker").source_options()["maxOffsetsPerTrigger"]) > 0
    configured_topic = KafkaTopic(spark, "broker", batch_messages=1000)
    assert configured_topic.source_options()["maxOffsetsPerTrigger"] == "1000"


def test_replay_defaults_to_eleven_days_and_fills_nulls_with_zeros(spark, lake):
    records = [
        {
            "dataset_id": 1,
            "rec_date": NEW_YEAR.date() + timedelta(n),
            "rec_time": "0:01:00",
        }
        for n in range(-1, 13)
    ]
    lake.table(CONSUMPTION).append(make_df(spark, CONSUMPTION, records))
    requests_df = make_df(spark, REPLAY_REQUESTS, [(1, 42, 1, None, "")])
    result = publish_replays(lake, lake.topic(), requests_df)

    assert result.events == 11
    assert collect_tuples(result.report, "records_published", "records_filled") == [
        (11, 11)
    ]
    _, key, value = collect_tuples(
        lake.topic().read(), "message_id", "msg_key", "msg_value"
    )[0]
    assert key == "42"
    assert list(json.loads(value).values()) == [
        42,
        "2007-01-01T00:01:00",
        0,
        0,
        0,
        0,
        0,
    ]


def test_readings_round_trip_through_kafka_records(spark):
    readings_df = make_descending_readings(spark, 20)
    sent_df = to_kafka_records(readings_df, ["reading_ts"], ["reading_id"])
    assert sent_df.first().headers[0].key == "reading_id"

    # Simulate the metadata a Kafka broker would add.
    received_df = sent_df.select(
        col("key").cast("binary"),
        col("value").cast("binary"),
        lit(3).alias("partition"),
        monotonically_increasing_id().alias("offset"),
        timestamp_seconds(lit(60)).alias("timestamp"),
    )
    messages_df = from_kafka_records(received_df)
    assert dict(messages_df.dtypes) == READING_MESSAGES.types
    assert messages_df.first().produced_at == datetime(1970, 1, 1, 0, 1)
    events_by_arrival = collect_tuples(
        decode_valid_events(messages_df), "meter_id", "message_id", "reading_ts"
    )
    assert [
        (meter_id, reading_ts) for meter_id, _, reading_ts in events_by_arrival
    ] == collect_tuples(readings_df, "meter_id", "reading_ts")
    with pytest.raises(Exception, match="no more than 4096 partitions"):
        from_kafka_records(
            received_df.withColumn("partition", lit(MAX_KAFKA_PARTITIONS))
        ).collect()
