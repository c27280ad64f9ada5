from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from meterlake.days import DayRange
from meterlake.errors import InvalidArgument, WriteConflict
from meterlake.schemas import ANALYTICS_DAILY, METERS, READINGS
from meterlake.sources.files import Location
from meterlake.sources.inputs import input_path, read_input
from meterlake.sources.scratch import get_shared_folder, materialise_and_count
from meterlake.sources.table import Batch
from tests.building import (
    NEW_YEAR,
    make_df,
    make_reading,
    make_rollup_row,
    collect_tuples,
    write_table,
)

FIRST, SECOND, THIRD = (date(2007, 1, day) for day in (1, 2, 3))


def days(spark, *rows):
    return make_df(spark, ANALYTICS_DAILY, [make_rollup_row(*row) for row in rows])


def read_stored_rows(lake):
    return collect_tuples(
        lake.table(ANALYTICS_DAILY).read(), "meter_id", "reading_day", "avg_power"
    )


def test_unwritten_table_is_empty_with_expected_schema(lake):
    df = lake.table(METERS).read()
    assert (dict(df.dtypes), df.count()) == (METERS.types, 0)


def test_upsert_rewrites_only_affected_partitions(spark, lake, as_if_large):
    table = lake.table(ANALYTICS_DAILY)
    table.append(days(spark, (1, FIRST, 1.0), (1, SECOND, 1.0), (2, SECOND, 1.0)))
    folders_before = set(table.folders)
    table.upsert(days(spark, (1, SECOND, 5.0), (1, THIRD, 5.0)))

    assert read_stored_rows(lake) == [
        (1, FIRST, 1.0),
        (1, SECOND, 5.0),
        (1, THIRD, 5.0),
        (2, SECOND, 1.0),
    ]
    assert [folder.day for folder in folders_before & set(table.folders)] == [
        "2007-01-01"
    ]
    files = read_input(
        spark, lake.root, ANALYTICS_DAILY, DayRange(THIRD, THIRD)
    ).inputFiles()
    assert files and all("day=2007-01-03" in path for path in files)


def test_adopted_files_stay_unpartitioned_until_sorted_by_day(spark, lake, tmp_path):
    data_dir = write_table(tmp_path, ANALYTICS_DAILY, [make_rollup_row(1, FIRST, 1.0)])
    table = lake.table(ANALYTICS_DAILY)
    table.adopt(input_path(data_dir, ANALYTICS_DAILY))
    table.append(days(spark, (1, SECOND, 2.0)))
    assert [folder.day for folder in table.folders] == [None, None]

    table.sort_by_day()
    lake.table(ANALYTICS_DAILY).append(days(spark, (1, THIRD, 3.0)))
    folders = lake.table(ANALYTICS_DAILY).folders
    assert [folder.day for folder in folders] == [
        "2007-01-01",
        "2007-01-02",
        "2007-01-03",
    ]
    assert read_stored_rows(lake) == [
        (1, FIRST, 1.0),
        (1, SECOND, 2.0),
        (1, THIRD, 3.0),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_deletes_nothing(
    spark, lake, as_if_large
):
    table = lake.table(ANALYTICS_DAILY)
    table.append(days(spark, (1, FIRST), (1, SECOND)))
    table.append(days(spark, (2, SECOND)))
    rows_before, (_, first_write_folder, second_write_folder) = (
        read_stored_rows(lake),
        table.folders,
    )

    assert [table.compact(), table.compact()] == [2, 0]
    assert read_stored_rows(lake) == rows_before
    obsolete_paths = [first_write_folder.path, Path(second_write_folder.path).parent]
    assert table.obsolete_folders() == [
        f"{table.path}/{path}" for path in obsolete_paths
    ]
    assert all(Path(path).is_dir() for path in table.obsolete_folders())


def test_opening_table_does_not_list_manifests(spark, lake, monkeypatch):
    table = lake.table(ANALYTICS_DAILY)
    table.append(days(spark, (1, FIRST)))
    manifest_dir = Path(table.path, "manifests")
    first_manifest = (manifest_dir / f"{1:010d}.json").read_text()
    monkeypatch.delattr(Location, "names")
    for version in range(2, 20):
        manifest = first_manifest.replace('"version": 1', f'"version": {version}')
        (manifest_dir / f"{version:010d}.json").write_text(manifest)
        assert lake.table(ANALYTICS_DAILY).version == version


def test_partition_of_duplicate_rows_is_written_by_multiple_tasks(
    spark, lake, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = lake.table(READINGS)
    assert (
        table.append(make_df(spark, READINGS, [make_reading(1, NEW_YEAR)] * 400)) == 400
    )
    assert (len(table.folders), len(table.read().inputFiles())) == (1, 8)


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table(ANALYTICS_DAILY)
    table.append(days(spark, (1, FIRST, 1.0)))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(table.read().withColumn("samples", raise_error("disk full")))
    assert read_stored_rows(lake) == [(1, FIRST, 1.0)]


def test_batch_appends_are_idempotent_per_writer(spark, lake):
    batches = [
        Batch("one", 0),
        Batch("one", 0),
        Batch("other", 0),
        Batch("one", 1),
        Batch("one", 0),
    ]
    rows_written = [
        lake.table(ANALYTICS_DAILY).append(days(spark, (1, FIRST)), batch)
        for batch in batches
    ]
    assert rows_written == [1, 0, 1, 1, 0]


def test_stale_writer_conflicts_with_concurrent_upsert(spark, lake):
    stale_writer = lake.table(ANALYTICS_DAILY)
    first_writer = lake.table(ANALYTICS_DAILY)
    first_writer.upsert(days(spark, (1, FIRST, 1.0)))
    with pytest.raises(WriteConflict):
        stale_writer.upsert(days(spark, (1, FIRST, 2.0)))
    with pytest.raises(WriteConflict):
        stale_writer.append(days(spark, (1, FIRST, 2.0)), alone=True)
    assert read_stored_rows(lake) == [(1, FIRST, 1.0)]


def test_concurrent_appends_all_commit(spark, lake):
    tables = [lake.table(ANALYTICS_DAILY) for _ in range(6)]
    with ThreadPoolExecutor(len(tables)) as pool:
        list(
            pool.map(lambda n: tables[n].append(days(spark, (n, FIRST, 1.0))), range(6))
        )
    assert read_stored_rows(lake) == [(n, FIRST, 1.0) for n in range(6)]


def test_concurrent_appends_cannot_assign_same_id(spark, lake):
    stale_writer = lake.table(READINGS)
    first_writer = lake.table(READINGS)
    df = make_df(
        spark,
        READINGS,
        [make_reading(1, NEW_YEAR, reading_id=stale_writer.last_id + 1)],
    )
    first_writer.append(df)
    with pytest.raises(WriteConflict):
        stale_writer.append(df)


def test_remove_conflicts_with_concurrent_remove_but_not_append(spark, lake):
    lake.table(ANALYTICS_DAILY).append(days(spark, (1, FIRST, 1.0), (2, FIRST, 1.0)))
    first_writer = lake.table(ANALYTICS_DAILY)
    second_writer = lake.table(ANALYTICS_DAILY)
    lake.table(ANALYTICS_DAILY).append(days(spark, (3, FIRST, 1.0)))
    first_writer.remove(lambda df: df.filter("meter_id != 1"))
    with pytest.raises(WriteConflict):
        second_writer.remove(lambda df: df.filter("meter_id != 2"))
    assert read_stored_rows(lake) == [(2, FIRST, 1.0), (3, FIRST, 1.0)]


def test_adopted_files_are_not_modified_and_ids_stay_reserved(lake, tmp_path):
    path = input_path(write_table(tmp_path, METERS, [(41, "a", NEW_YEAR)]), METERS)
    original_bytes = Path(path).read_bytes()
    table = lake.table(METERS)
    table.adopt(path)
    table.adopt(path)
    assert table.read().count() == 1
    table.overwrite(table.read().limit(0))

    assert (lake.table(METERS).last_id, lake.table(METERS).read().count()) == (41, 0)
    assert Path(path).read_bytes() == original_bytes
    with pytest.raises(InvalidArgument, match="in use"):
        table.adopt(path)


def test_materialise_truncates_lineage_via_shared_folder(spark):
    df, count = materialise_and_count(spark.range(5))
    assert count == df.count() == 5
    assert all(get_shared_folder(spark) in path for path in df.inputFiles())
