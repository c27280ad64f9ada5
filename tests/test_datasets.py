"""Tests for CSV dataset loading and record updates, using synthetic files."""

import gzip
from datetime import date

import pytest

from meterlake.errors import InvalidArgument, LoadFailed
from meterlake.plans.consumption import (
    LEGACY_CONSUMPTION,
    downgrade_dates,
    merge_changes,
    upgrade_dates,
)
from meterlake.plans.datasets import LoadReport, load_datasets
from meterlake.schemas import CONSUMPTION, CONSUMPTION_REQUESTS, POWER, RECORD_FIELDS
from meterlake.sources.csv_files import read_dataset_lines
from meterlake.sources.table import Batch
from tests.building import make_df, collect_tuples

HEADER = ",".join(RECORD_FIELDS.values())
CSV_TEXT = f"""{HEADER}
2/1/07,06:00:00,0.75,0.1,238.4,3.2,0,0,18
2/1/07,06:01:00,?,0.1,238.9,3.1,0,0,17
29/6/2007,22:10:00,3.5,0.3,236.0,14.8,37,1,0
"""
RECORDS = [
    (date(2007, 1, 2), "06:00:00", 0.75),
    (date(2007, 1, 2), "06:01:00", None),
    (date(2007, 6, 29), "22:10:00", 3.5),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def read_records(lake, dataset_id):
    df = lake.table(CONSUMPTION).read().filter(f"dataset_id = {dataset_id}")
    return [
        row[1:]
        for row in collect_tuples(df, "record_id", "rec_date", "rec_time", POWER)
    ]


def test_load_uses_per_file_headers_and_is_idempotent(lake, inbox):
    reversed_csv = "\r\n".join(
        ",".join(reversed(line.split(","))) for line in CSV_TEXT.splitlines()
    )
    (inbox / "house-1.csv").write_text(CSV_TEXT, encoding="utf-8-sig")
    (inbox / "2007 house 2.csv.gz").write_bytes(gzip.compress(reversed_csv.encode()))
    (inbox / "house-3.csv").write_text(CSV_TEXT.replace("Date", "date"))

    for _ in range(2):
        assert load_datasets(lake, str(inbox)) == LoadReport(6, 2, 1)
        assert [read_records(lake, dataset_id) for dataset_id in (1, 2, 3)] == [
            RECORDS,
            RECORDS,
            [],
        ]


def test_empty_file_is_reported_as_rejected(lake, inbox):
    (inbox / "house-1.csv").write_text(CSV_TEXT)
    (inbox / "house 2.csv").touch()
    assert load_datasets(lake, str(inbox)) == LoadReport(3, 1, 1)
    with pytest.raises(LoadFailed, match="1 files refused"):
        load_datasets(lake, str(inbox / "house 2.csv"))


def test_invalid_date_leaves_existing_dataset_unchanged(spark, lake, inbox):
    lake.table(CONSUMPTION).append(make_df(spark, CONSUMPTION, [(1, 0, *RECORDS[0])]))
    (inbox / "house.csv").write_text(CSV_TEXT.replace("29/6", "31/6"))
    with pytest.raises(LoadFailed, match="1 files refused"):
        load_datasets(lake, str(inbox / "house.csv"))
    assert read_records(lake, 0) == RECORDS[:1]


def test_line_order_is_preserved_across_file_splits(
    spark, inbox, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    (inbox / "7.csv").write_text(
        "\n".join(f"line {number}" for number in range(1, 401))
    )
    expected = [(7, number, f"line {number}") for number in range(1, 401)]
    assert collect_tuples(read_dataset_lines(spark, str(inbox))) == expected


def test_rejects_missing_path_and_duplicate_dataset_ids(lake, inbox):
    with pytest.raises(InvalidArgument, match="no dataset files"):
        load_datasets(lake, str(inbox / "absent.csv"))
    (inbox / "a-1.csv").write_text(CSV_TEXT)
    (inbox / "b-01.csv").write_text(CSV_TEXT)
    with pytest.raises(InvalidArgument, match="both dataset 1"):
        load_datasets(lake, str(inbox))


def test_merge_applies_latest_patch_per_field_and_is_idempotent(spark, lake):
    existing_rows = [
        (1, 5, date(2007, 1, 1), "0:0:0", 1.0, 0.5, 240.0),
        (9, 5, *RECORDS[0]),
    ]
    lake.table(CONSUMPTION).append(make_df(spark, CONSUMPTION, existing_rows))
    change_log = [
        (1, "patch", 1, None, '{"Global_active_power": 2, "Voltage": null}'),
        (2, "patch", 1, None, '{"Global_active_power": "9.99"}'),
        (3, "patch", 1, None, '{"Global_active_power": 3, "Date": null}'),
        (4, "delete", 9, None, None),
        (5, "patch", 9, None, "{}"),
        (6, "insert", None, 5, '{"Date": "2/1/07", "Time": "noon"}'),
    ]
    requests = make_df(spark, CONSUMPTION_REQUESTS, change_log)
    outcomes = merge_changes(lake, requests, Batch("log", 1)).outcomes
    merge_changes(lake, requests, Batch("log", 1))

    assert collect_tuples(
        outcomes.filter("status IN ('invalid', 'not_found')"), "request_id", "fault"
    ) == [
        (3, "bad Date"),
        (5, None),
    ]
    columns = ("record_id", "rec_time", POWER, "global_reactive_power", "voltage")
    assert collect_tuples(lake.table(CONSUMPTION).read(), *columns) == [
        (1, "0:0:0", 9.99, 0.5, None),
        (10, "noon", None, None, None),
    ]


def test_string_date_upgrade_is_atomic(spark, lake):
    legacy_rows = [
        (1, 1, "5/3/07", "a", 1.0),
        (2, 1, "6/3/2007", "b", 2.0),
        (3, 1, "31/12/99", "c", 3.0),
    ]
    with pytest.raises(LoadFailed, match="record 4"):
        upgrade_dates(
            lake,
            make_df(
                spark, LEGACY_CONSUMPTION, [*legacy_rows, (4, 1, "2007-03-07", "d")]
            ),
        )
    assert lake.table(CONSUMPTION).version == 0

    assert upgrade_dates(lake, make_df(spark, LEGACY_CONSUMPTION, legacy_rows)) == 3
    assert read_records(lake, 1)[2] == (date(1999, 12, 31), "c", 3.0)
    downgraded_df = downgrade_dates(lake.table(CONSUMPTION).read())
    assert collect_tuples(downgraded_df, "record_id", "rec_date") == [
        (1, "5/3/2007"),
        (2, "6/3/2007"),
        (3, "31/12/1999"),
    ]
