"""Test that streaming task sizes stay bounded regardless of batch size or meter skew."""

import pytest
from pyspark.sql.functions import spark_partition_id

from meterlake.operators.ordered import OrderedGroups
from meterlake.schemas import READING_MESSAGES, READINGS
from meterlake.session import TASK_ROWS, shuffle_partitions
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

ROWS_PER_TASK = 50
IDS = range(1, 20 * ROWS_PER_TASK + 1)


@pytest.fixture
def consumer(lake, configure, as_if_large):
    configure(TASK_ROWS.key, ROWS_PER_TASK)
    return Consumer(lake.topic(), lake.progress("job"))


def publish_test_messages(lake, ids, meter_id=None):
    """Write one file of test messages to the topic, using each ID as power and default meter ID."""
    rows = [
        (
            id_,
            0,
            None,
            compact(to_event(make_reading(meter_id or id_, NEW_YEAR, float(id_)))),
            NEW_YEAR,
        )
        for id_ in ids
    ]
    messages = make_df(lake.spark, READING_MESSAGES, rows)
    messages.coalesce(1).write.parquet(f"{lake.topic().path}/from-{ids[0]}")


def max_rows_per_file(table):
    return collect_tuples(table.read().groupBy("_metadata.file_path").count(), "count")[
        -1
    ][0]


def test_large_batch_is_assigned_ids_and_written_in_small_tasks(lake, consumer):
    publish_test_messages(lake, IDS)
    ingest.ingest(consumer, lake)
    table = lake.table(READINGS)
    assert max_rows_per_file(table) < 2 * ROWS_PER_TASK
    assert collect_tuples(table.read(), "message_id", "reading_id") == [
        (id_, id_) for id_ in IDS
    ]


def test_shuffle_partition_override_is_scoped_to_batch(spark, lake, consumer):
    publish_test_messages(lake, IDS)
    sessions, partition_counts = [], []

    def record_shuffle_partitions(batch_df, batch):
        sessions.append(batch_df.sparkSession)
        partition_counts.append(
            (shuffle_partitions(batch_df.sparkSession), shuffle_partitions(spark))
        )
        return 0

    default_partitions = shuffle_partitions(spark)
    consumer.run(consumer.events(), record_shuffle_partitions)
    assert partition_counts == [(len(IDS) // ROWS_PER_TASK, default_partitions)]
    assert shuffle_partitions(sessions[0]) == default_partitions


def run_hot_meter_stream(job, consumer, lake, configure, patch):
    """Process four files for a meter with existing state and return the largest partition size."""
    configure("spark.sql.files.maxPartitionBytes", "1m")
    publish_test_messages(lake, [-1], meter_id=2)
    publish_test_messages(lake, [0], meter_id=1)
    job(consumer, lake)
    for start in range(0, len(IDS), len(IDS) // 4):
        publish_test_messages(lake, IDS[start : start + len(IDS) // 4], meter_id=1)
    publish_test_messages(lake, [len(IDS) + 1], meter_id=2)
    original_running = OrderedGroups.running
    partition_sizes = []

    def record_partition_sizes(groups, df, **columns):
        partition_sizes.extend(
            collect_tuples(df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_running(groups, df, **columns)

    patch.setattr(OrderedGroups, "running", record_partition_sizes)
    job(consumer, lake)
    return max(partition_sizes)[0]


def test_peak_alerts_job_distributes_hot_meter_across_tasks(
    lake, consumer, configure, monkeypatch
):
    max_partition_size = run_hot_meter_stream(
        meters.raise_peak_alerts, consumer, lake, configure, monkeypatch
    )
    assert max_partition_size < len(IDS) / 2
    alerts = collect_tuples(
        lake.table(meters.PEAK_ALERTS).read(), "message_id", "previous_peak"
    )
    assert alerts == [*[(id_, id_ - 1) for id_ in IDS], (len(IDS) + 1, -1)]


def test_lateness_job_distributes_hot_meter_across_tasks(
    lake, consumer, configure, monkeypatch
):
    max_partition_size = run_hot_meter_stream(
        monitoring.measure_lateness, consumer, lake, configure, monkeypatch
    )
    assert max_partition_size < len(IDS) / 2
    lateness_df = lake.table(monitoring.METER_LATENESS).read()
    counts = collect_tuples(lateness_df, "meter_id", "event_count", "behind_count")
    assert counts == [(1, len(IDS) + 1, 0), (2, 2, 0)]


def test_task_sizing_accounts_for_sliding_window_fanout(lake, consumer):
    publish_test_messages(lake, IDS)
    rollups.track_fleet_load(consumer, lake)
    assert (
        max_rows_per_file(lake.table(rollups.FLEET_WINDOW_METERS)) < 2 * ROWS_PER_TASK
    )
    windows = collect_tuples(
        lake.table(rollups.FLEET_WINDOWS).read(), "samples", "meter_count"
    )
    assert windows == [(len(IDS), len(IDS))] * 4


def check_merges_in_small_tasks(job, spec, consumer, lake):
    """Check task sizes for a large batch, then for a single event that forces a full rewrite."""
    for ids, meter_id in ((IDS, None), ([len(IDS) + 1], 1)):
        publish_test_messages(lake, ids, meter_id)
        job(consumer, lake)
        assert max_rows_per_file(lake.table(spec)) < 2 * ROWS_PER_TASK
    stored_rows = collect_tuples(
        lake.table(spec).read(), "meter_id", "samples", "peak_power"
    )
    assert stored_rows == [(1, 2, len(IDS) + 1), *[(id_, 1, id_) for id_ in IDS[1:]]]


def test_daily_aggregates_are_merged_in_small_tasks(lake, consumer):
    check_merges_in_small_tasks(
        rollups.keep_daily_rollup, rollups.LIVE_DAILY, consumer, lake
    )


def test_sessions_are_merged_in_small_tasks(lake, consumer):
    check_merges_in_small_tasks(
        meters.track_sessions, meters.REPORTING_SESSIONS, consumer, lake
    )


def test_meter_state_persists_across_batches_of_different_sizes(lake, consumer):
    for ids, meter_id in ((IDS, None), ([len(IDS) + 1], 1)):
        publish_test_messages(lake, ids, meter_id)
        meters.keep_meter_state(consumer, lake)
    stored_rows = collect_tuples(
        lake.table(meters.METER_STATE).read(), "meter_id", "event_count", "message_id"
    )
    assert stored_rows == [(1, 2, len(IDS) + 1), *[(id_, 1, id_) for id_ in IDS[1:]]]


def test_hourly_aggregation_shuffles_once_per_batch_in_small_tasks(
    lake, consumer, monkeypatch, capsys
):
    original_write = Table._write

    def explain_and_write(table, df):
        df.explain()
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    check_merges_in_small_tasks(
        rollups.close_hours, rollups.ANALYTICS_HOURLY, consumer, lake
    )
    batch_count = lake.table(rollups.ANALYTICS_HOURLY).version
    assert (
        capsys.readouterr().out.count("Exchange hashpartitioning(meter_id")
        == batch_count
    )
