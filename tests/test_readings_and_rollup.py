"""Tests for the readings and rollup jobs, plus hand-computed checks of the basic analyses."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from meterlake.analytics import requests as serving
from meterlake.analytics import usage
from meterlake.days import DayRange
from meterlake.errors import NothingFound
from meterlake.plans import readings as maintenance
from meterlake.plans import retention, rollup
from meterlake.schemas import (
    ANALYSIS_REQUESTS,
    ANALYTICS_DAILY,
    READING_REQUESTS,
    READINGS,
)
from meterlake.session import TASK_ROWS
from meterlake.sources.table import Table
from tests.building import (
    NEW_YEAR,
    make_df,
    make_reading,
    make_rollup_row,
    collect_tuples,
    write_table,
)

FIRST = date(2007, 1, 1)
SECOND = date(2007, 1, 2)
OLD = date(2006, 12, 1)
READING_ROWS = [
    make_reading(1, "2007-01-01T08:00:00", 1.0, subs=(1.0, 2.0, 3.0)),
    make_reading(1, "2007-01-01T20:00:00", 3.0, subs=(0.0, 1.0, 2.0)),
    make_reading(1, "2007-01-02T20:00:00", 5.0, subs=(2.0, 0.0, 1.0)),
    make_reading(0, "2007-01-01T23:59:59.999999", 7.0),
    make_reading(0, "2007-01-02T00:00:00", 7.0),
]
EXPECTED_ROLLUP = [
    (0, FIRST, 7.0, 1),
    (0, SECOND, 7.0, 1),
    (1, FIRST, 2.0, 2),
    (1, SECOND, 5.0, 1),
]


@pytest.fixture(autouse=True)
def stored_readings(spark, lake):
    lake.table(READINGS).append(make_df(spark, READINGS, READING_ROWS))


def read_rollup_metrics(lake):
    return collect_tuples(
        lake.table(ANALYTICS_DAILY).read(),
        "meter_id",
        "reading_day",
        "avg_power",
        "samples",
    )


def test_daily_averages_peak_hour_and_category_totals(spark, lake):
    assert collect_tuples(usage.daily_averages(spark, lake.root, meter_id=1)) == [
        (1, FIRST, 2.0),
        (1, SECOND, 5.0),
    ]
    assert collect_tuples(usage.peak_hour(spark, lake.root, meter_id=1)) == [
        (1, 20, 4.0)
    ]
    assert collect_tuples(usage.category_totals(spark, lake.root, meter_id=1)) == [
        (1, 3.0, 3.0, 6.0)
    ]


def test_peak_hour_breaks_ties_by_first_occurrence(spark, lake):
    assert collect_tuples(usage.peak_hour(spark, lake.root, meter_id=0)) == [
        (0, 23, 7.0)
    ]


def test_end_date_is_inclusive_to_last_microsecond(spark, lake):
    averages = usage.daily_averages(spark, lake.root, end="2007-01-01", meter_id=0)
    assert collect_tuples(averages) == [(0, FIRST, 7.0)]


def test_empty_selection_is_logged_or_raises_if_required(spark, lake, caplog):
    assert usage.category_totals(spark, lake.root, "2007-01-02", "2007-01-01").isEmpty()
    assert "there are no readings" in caplog.text
    with pytest.raises(NothingFound, match="meter 9"):
        usage.peak_hour(spark, lake.root, meter_id=9, required=True)


def test_reports_unmatched_and_invalid_requests(spark, lake):
    request_rows = [
        (1, "averages", 1, "", ""),
        (2, "averages", 9, "", ""),
        (3, "averages", 1, "1/1/07", ""),
    ]
    responses = serving.serve_daily_averages(
        lake,
        make_df(spark, ANALYSIS_REQUESTS, request_rows),
        lake.table(READINGS).read(),
    )
    assert [row.reading_day for row in responses.answers.collect()] == [FIRST, SECOND]
    assert collect_tuples(responses.unanswered) == [
        (2, "not_found", None),
        (3, "invalid", "bad_date"),
    ]


def test_request_batch_prunes_unrequested_day_partitions(spark, lake):
    rollup.refresh_rollup(lake)
    for path in Path(lake.root).rglob("day=2007-01-01/*.parquet"):
        # Corrupt the file so that any scan of this partition fails.
        path.write_text("no Parquet")
    kinds = ("averages", "peaks", "categories", "daily", "readings")
    request_rows = [
        (n, kind, 1, "2007-01-02", "2007-01-02") for n, kind in enumerate(kinds)
    ]
    request_rows += [
        (5, "peaks", 1, "2006-12-30", "2006-12-31"),
        (6, "peaks", None, "", ""),
    ]
    statuses = serving.serve_all(lake, make_df(spark, ANALYSIS_REQUESTS, request_rows))
    assert collect_tuples(statuses) == [
        *[(n, kind, "ok", 1, 1) for n, kind in enumerate(kinds)],
        (5, "peaks", "not_found", 0, 0),
        (6, "peaks", "invalid", 0, 0),
    ]


@pytest.mark.parametrize("failing_step", ["upsert", "remove"])
def test_archiving_recovers_from_failure_and_merges_late_rows(
    spark, lake, monkeypatch, failing_step
):
    with monkeypatch.context() as patch, pytest.raises(
        AttributeError, match=failing_step
    ):
        patch.delattr(Table, failing_step)
        retention.archive_readings(lake, SECOND)
    assert retention.archive_readings(lake, SECOND) == retention.RetentionReport(3, 2)

    late_reading = make_reading(1, "2007-01-01T09:00:00", 8.0, reading_id=99)
    lake.table(READINGS).append(make_df(spark, READINGS, [late_reading]))
    assert [
        retention.archive_readings(lake, SECOND).rows_archived for _ in range(2)
    ] == [1, 0]
    assert read_rollup_metrics(lake) == [(0, FIRST, 7.0, 1), (1, FIRST, 4.0, 3)]
    archived_ids = collect_tuples(
        lake.table(retention.READINGS_ARCHIVE).read(), "reading_id"
    )
    assert archived_ids == [(1,), (2,), (4,), (99,)]


def test_nightly_refresh_is_rerunnable_and_preserves_days_without_readings(spark, lake):
    existing_rows = [make_rollup_row(1, OLD, 9.0), make_rollup_row(1, FIRST, 9.0)]
    lake.table(ANALYTICS_DAILY).append(make_df(spark, ANALYTICS_DAILY, existing_rows))
    for _ in range(2):
        report = rollup.refresh_rollup(lake)
        assert (report.aggregate_rows, report.meter_count) == (5, 2)
        assert read_rollup_metrics(lake) == sorted(
            [*EXPECTED_ROLLUP, (1, OLD, 9.0, 24)]
        )
        timestamps = collect_tuples(lake.table(ANALYTICS_DAILY).read(), "computed_at")
        assert timestamps == [(NEW_YEAR,)] + [(report.computed_at,)] * 4


def test_incremental_refresh_is_rerunnable_and_updates_only_affected_days(
    spark, lake, as_if_large
):
    rollup.refresh_newly_ingested(lake)
    assert read_rollup_metrics(lake) == EXPECTED_ROLLUP
    before = set(collect_tuples(lake.table(ANALYTICS_DAILY).read()))

    late_reading = make_reading(1, "2007-01-01T09:00:00", 8.0, reading_id=99)
    lake.table(READINGS).append(make_df(spark, READINGS, [late_reading]))
    for _ in range(2):
        rollup.refresh_newly_ingested(lake)
        after = collect_tuples(lake.table(ANALYTICS_DAILY).read())
        assert len(after) == len(before)
        assert [row[:3] for row in after if row not in before] == [(1, FIRST, 4.0)]


def test_deletes_propagate_to_rollup_only_via_repair(spark, lake, as_if_large):
    rollup.refresh_rollup(lake)
    requests = make_df(
        spark, READING_REQUESTS, [(1, "delete", 1), (2, "delete_by_meter", None, 0)]
    )
    rollup.repair_for_deletes(lake, requests)
    expected_metrics = [(1, FIRST, 3.0, 1), (1, SECOND, 5.0, 1)]
    assert read_rollup_metrics(lake) == expected_metrics

    outcomes = maintenance.delete_readings(lake, requests)
    assert collect_tuples(outcomes, "request_id", "deleted") == [(1, 1), (2, 2)]
    assert collect_tuples(lake.table(READINGS).read(), "reading_id") == [(2,), (3,)]
    assert [maintenance.purge_readings(lake) for _ in range(2)] == [2, 0]
    assert read_rollup_metrics(lake) == expected_metrics


def test_deduplication_keeps_all_columns_of_first_record(spark, lake):
    table = lake.table(READINGS)
    overrides = {
        "reading_id": col("reading_id") + 10,
        "voltage": lit(1.0),
        "message_id": lit(7),
    }
    table.append(table.read().withColumns(overrides))
    maintenance.deduplicate_readings(lake)
    assert collect_tuples(lake.table(READINGS).read()) == collect_tuples(
        make_df(spark, READINGS, READING_ROWS)
    )


@pytest.mark.parametrize("task_rows", [10, 1000], ids=["a hot moment", "no hot moment"])
def test_counts_duplicates_without_reshuffling_deduplicated_readings(
    spark, tmp_path, as_if_large, configure, capsys, task_rows
):
    configure(TASK_ROWS.key, task_rows)
    rows = [make_reading(1, NEW_YEAR, 30.0 - n) for n in range(30)]
    rows += [make_reading(meter_id, NEW_YEAR) for meter_id in (2, 2, 3, 4)] + [
        make_reading(4, NEW_YEAR, 0.5)
    ]
    deduplicated_df = maintenance.readings_dedup(
        spark, write_table(tmp_path, READINGS, rows)
    )
    assert collect_tuples(
        deduplicated_df, "reading_id", "global_active_power", "copies", "conflicting"
    ) == [
        (1, 30.0, 30, True),
        (31, 1.0, 2, False),
        (33, 1.0, 1, False),
        (34, 1.0, 2, True),
    ]
    deduplicated_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_export_files_are_sorted_by_timestamp(spark, lake, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    maintenance.export_readings(
        lake.table(READINGS), str(tmp_path / "export"), DayRange()
    )
    files = sorted((tmp_path / "export").rglob("*.parquet"))
    exported_ids = [
        row.reading_id
        for path in files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert exported_ids == [1, 2, 4, 5, 3]
