"""Test that streaming results are independent of batching, file modification times and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from meterlake.plain_sql import load_statement
from meterlake.plans.erasure import erase_meters
from meterlake.plans.rollup import refresh_rollup
from meterlake.schemas import (
    ANALYTICS_DAILY,
    MESSAGE_REJECTS,
    METER_REQUESTS,
    METERS,
    READING_MESSAGES,
    READINGS,
)
from meterlake.session import SORT_TASK_BYTES
from meterlake.sources.inputs import input_path, read_input
from meterlake.sources.table import Table
from meterlake.streaming import ingest, meters, monitoring, rollups
from meterlake.streaming.consumer import Consumer
from tests.building import (
    NEW_YEAR,
    compact,
    to_event,
    make_df,
    make_reading,
    collect_tuples,
)
from tests.comparing import assert_same_rows, run_sql

# Maps each SQL statement name to (job, target table, *seed tables).
JOBS = {
    "ingested_values": (ingest.ingest, READINGS),
    "stream_dedup": (ingest.ingest_distinct, ingest.DISTINCT_READINGS),
    "stream_daily_rollup": (rollups.keep_daily_rollup, rollups.LIVE_DAILY),
    "stream_hourly_close": (rollups.close_hours, rollups.ANALYTICS_HOURLY),
    "stream_sliding_load": (rollups.track_fleet_load, rollups.FLEET_WINDOWS),
    "stream_meter_state": (meters.keep_meter_state, meters.METER_STATE, METERS),
    "stream_peak_alerts": (
        meters.raise_peak_alerts,
        meters.PEAK_ALERTS,
        ANALYTICS_DAILY,
    ),
    "stream_reporting_sessions": (meters.track_sessions, meters.REPORTING_SESSIONS),
    "stream_topic_health": (monitoring.watch_topic_health, monitoring.TOPIC_HEALTH),
    "stream_lateness": (monitoring.measure_lateness, monitoring.METER_LATENESS),
}


def crash_after_writing(patch, spec):
    """Simulate a crash after the stream commits to this table but before it checkpoints."""
    original_commit = Table._commit

    def commit_then_crash(table, *args):
        original_commit(table, *args)
        if table.spec == spec:
            raise OSError("power cut")

    patch.setattr(Table, "_commit", commit_then_crash)


def batch_bytes_for_three_batches(messages):
    return messages.agg(F.sum(octet_length("msg_value"))).first()[0] // 3 + 1


def publish_test_messages(lake, *ids, meter_id=1, sent=NEW_YEAR):
    """Write one file to the lake's topic with a test message for each ID."""
    payload = compact(to_event(make_reading(meter_id, NEW_YEAR)))
    messages = make_df(
        lake.spark, READING_MESSAGES, [(id_, 0, "1", payload, sent) for id_ in ids]
    )
    messages.coalesce(1).write.parquet(f"{lake.topic().path}/from-{ids[0]}")


@pytest.mark.parametrize(
    "name",
    [
        "stream_topic_health",
        "ingested_values",
        "stream_peak_alerts",
        "stream_lateness",
        "stream_sliding_load",
        "stream_daily_rollup",
        "stream_reporting_sessions",
        "stream_meter_state",
        "stream_hourly_close",
    ],
)
def test_backlog_is_sorted_in_small_tasks_regardless_of_batch_size(
    spark, lake, awkward_dir, configure, name
):
    configure(SORT_TASK_BYTES.key, 50_000)
    job, target_spec, *seed_specs = JOBS[name]
    for spec in seed_specs:
        lake.table(spec).adopt(input_path(awkward_dir, spec))
    messages = read_input(spark, awkward_dir, READING_MESSAGES)
    messages.repartition(2).write.parquet(f"{lake.root}/topic/interleaved")
    consumer = Consumer(lake.topic(), lake.progress("job"))
    job(consumer, lake)

    sorted_df = spark.read.parquet(
        f"{consumer.progress}/sorted/messages", recursiveFileLookup=True
    )
    row_counts = [
        count
        for (count,) in collect_tuples(
            sorted_df.groupBy("_metadata.file_path").count(), "count"
        )
    ]
    assert (
        sum(row_counts) == messages.count() and max(row_counts) <= sum(row_counts) / 3
    )
    expected = run_sql(load_statement(name), awkward_dir)
    assert_same_rows(
        lake.table(target_spec).read().select(*expected.column_names), expected
    )


def test_new_reading_ids_are_sequential_for_dense_and_sparse_message_ids(spark, lake):
    lake.table(READINGS).append(
        make_df(spark, READINGS, [make_reading(1, NEW_YEAR, reading_id=500)])
    )
    consumer = Consumer(lake.topic(), lake.progress("ingest"))
    assert ingest.ingest(consumer, lake) == 0

    for ids in ((-2, -1, 1), (10, 2**40, 2**62)):
        publish_test_messages(lake, *ids)
        assert ingest.ingest(consumer, lake) == 3

    version = lake.table(READINGS).version
    assert ingest.ingest(consumer, lake) == 0
    assert lake.table(READINGS).version == version
    stored_rows = collect_tuples(
        lake.table(READINGS).read(), "message_id", "reading_id"
    )
    assert [reading_id for _, reading_id in stored_rows] == list(range(500, 507))


def test_interleaved_and_subsequent_files_are_ingested_in_message_order(lake):
    publish_test_messages(lake, 2, 4)
    publish_test_messages(lake, 1, 3)
    for path in Path(lake.topic().path).rglob("*.parquet"):
        os.utime(path, (0, 0))
    consumer = Consumer(
        replace(lake.topic(), files_per_batch=1), lake.progress("ingest")
    )
    assert ingest.ingest(consumer, lake) == 4
    publish_test_messages(lake, 6)
    publish_test_messages(lake, 5)
    assert ingest.ingest(consumer, lake) == 2
    stored_rows = collect_tuples(
        lake.table(READINGS).read(), "message_id", "reading_id"
    )
    assert stored_rows == [(n, n) for n in range(1, 7)]


def test_out_of_order_message_fails_ordered_job_and_replaces_stored_duplicate(lake):
    ordered_consumer, dedup_consumer = (
        Consumer(lake.topic(), lake.progress(name)) for name in ("one", "other")
    )
    publish_test_messages(lake, 2)
    ingest.ingest(ordered_consumer, lake)
    ingest.ingest_distinct(dedup_consumer, lake)
    publish_test_messages(lake, 1)

    with pytest.raises(
        StreamingQueryException, match="message 1 of partition 0 came after 2"
    ):
        ingest.ingest(ordered_consumer, lake)
    assert ingest.ingest(replace(ordered_consumer, accept_stragglers=True), lake) == 1
    ingest.ingest_distinct(dedup_consumer, lake)
    assert collect_tuples(
        lake.table(ingest.DISTINCT_READINGS).read(), "message_id"
    ) == [(1,)]


def test_streaming_and_nightly_rollups_each_store_one_merged_row(spark, lake):
    for ids in ((1, 2), (3,)):
        publish_test_messages(lake, *ids)
        ingest.ingest(Consumer(lake.topic(), lake.progress("ingest")), lake)
        refresh_rollup(lake)
        rollups.keep_daily_rollup(Consumer(lake.topic(), lake.progress("daily")), lake)
    for spec in (ANALYTICS_DAILY, rollups.LIVE_DAILY):
        raw_df = spark.read.parquet(*lake.table(spec).read().inputFiles())
        assert collect_tuples(raw_df, "samples") == [(3,)]


def test_mid_batch_erasure_applies_to_current_and_later_batches(
    spark, lake, monkeypatch
):
    requests = make_df(spark, METER_REQUESTS, [(1, "delete", 1, None, NEW_YEAR)])
    consumer = Consumer(lake.topic(), lake.progress("ingest"))
    original_append = Table.append

    def erase_then_append(table, *args):
        erase_meters(lake, requests)
        return original_append(table, *args)

    publish_test_messages(lake, 1)
    publish_test_messages(lake, 2, meter_id=2)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", erase_then_append)
        ingest.ingest(consumer, lake)
    publish_test_messages(lake, 3)
    publish_test_messages(lake, 4, sent=NEW_YEAR + timedelta(seconds=1))
    assert ingest.ingest(consumer, lake) == 1
    assert collect_tuples(lake.table(READINGS).read(), "message_id") == [(2,), (4,)]


def test_long_running_ingest_compacts_folders(lake, monkeypatch):
    monkeypatch.setattr(ingest, "COMPACTION_BATCHES", 2)
    publish_test_messages(lake, 1)
    publish_test_messages(lake, 2)
    ingest.ingest(
        Consumer(replace(lake.topic(), files_per_batch=1), lake.progress("job")), lake
    )
    table = lake.table(READINGS)
    assert (len(table.folders), table.read().count()) == (1, 2)


def test_late_event_merges_two_sessions_across_days(spark, lake, as_if_large):
    consumer = Consumer(lake.topic(), lake.progress("sessions"))
    counts = []
    for timestamps in (
        ["2007-01-01T22:00:00", "2007-01-02T01:00:00"],
        ["2007-01-01T23:30:00"],
    ):
        lake.topic().publish(
            make_df(spark, READINGS, [make_reading(1, ts) for ts in timestamps]),
            ["reading_ts"],
        )
        meters.track_sessions(consumer, lake)
        counts.append(
            collect_tuples(lake.table(meters.REPORTING_SESSIONS).read(), "samples")
        )
    assert counts == [[(1,), (1,)], [(3,)]]


def test_running_stream_consumes_newly_published_messages(spark, lake):
    consumer = Consumer(
        lake.topic(), lake.progress("ingest"), interval="200 milliseconds"
    )
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(ingest.ingest, consumer, lake)
        try:
            for count in (1, 2):
                lake.topic().publish(
                    make_df(spark, READINGS, [make_reading(1, NEW_YEAR)]),
                    ["reading_id"],
                )
                while not (spark.streams.active or ingest_future.done()):
                    time.sleep(0.1)
                spark.streams.active[0].processAllAvailable()
                assert lake.table(READINGS).read().count() == count
        finally:
            for query in spark.streams.active:
                query.stop()
    assert ingest_future.result() == 2
