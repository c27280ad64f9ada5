"""Test CLI commands in sequence, as an operator would run them. The CSV data is synthetic."""

import json

import pandas as pd

from meterlake import schemas
from meterlake.catalog import QUERIES
from meterlake.cli import main
from meterlake.sources.inputs import input_path
from tests.building import (
    NEW_YEAR,
    make_readings_undeletable,
    collect_tuples,
    write_table,
)


def test_csv_to_report_end_to_end(spark, lake, tmp_path, capsys):
    header = ",".join(schemas.RECORD_FIELDS.values())
    (tmp_path / "home-3.csv").write_text(
        f"{header}\n1/1/07,8:00:00,1.0\n1/1/07,9:00:00,2.0\n"
    )
    write_table(tmp_path, schemas.REPLAY_REQUESTS, [(1, 42, 3)])
    commands = [
        f"load {lake.root} {tmp_path}/home-3.csv",
        f"replay {lake.root} {tmp_path}/replay_requests.parquet",
        f"consume ingest {lake.root} --batch-bytes 1000000",
        f"roll-up {lake.root}",
        f"query rollup_listing {lake.root} --meter-id 42 --output {tmp_path}/out",
    ]
    assert [main(command.split()) for command in commands] == [0] * 5
    assert "aggregate_rows=1, meter_count=1" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "out")[
        ["avg_power", "samples"]
    ].values.tolist() == [[1.5, 2]]

    assert main(f"query peak_hour {lake.root} --meter-id 7".split()) == 1
    assert main(f"query peak_hour {lake.root} --start yesterday".split()) == 1
    assert main(f"query rollup_verify {lake.root} --limit 3".split()) == 1


def test_maintenance_commands_on_adopted_directory(spark, lake, awkward_dir, tmp_path):
    requests_path = input_path(awkward_dir, schemas.READING_REQUESTS)
    commands = [
        f"adopt {lake.root} {awkward_dir}",
        f"repair-rollup {lake.root} {requests_path}",
        f"delete-readings {lake.root} {requests_path}",
        f"deduplicate {lake.root}",
        f"compact {lake.root} readings",
        f"republish {lake.root} --topic {tmp_path}/copy",
    ]
    assert [main(command.split()) for command in commands] == [0] * 6
    reading_keys = collect_tuples(
        lake.table(schemas.READINGS).read(), "meter_id", "reading_ts"
    )
    assert (
        len(reading_keys)
        == len(set(reading_keys))
        == len(pd.read_parquet(tmp_path / "copy"))
    )


def test_changing_and_fetching_meters_and_records(spark, lake, tmp_path, capsys):
    write_table(
        tmp_path, schemas.METER_REQUESTS, [(1, "register", None, " Attic ", NEW_YEAR)]
    )
    insert_request = (1, "insert", None, 3, '{"Date": "5/3/07", "Time": "7:00:00"}')
    write_table(tmp_path, schemas.CONSUMPTION_REQUESTS, [insert_request])
    commands = [
        f"change-meters {lake.root} {tmp_path}/meter_requests.parquet",
        *[
            f"change-records {lake.root} {tmp_path}/consumption_requests.parquet --batch 1"
        ]
        * 2,
        f"downgrade-dates {lake.root} {tmp_path}/legacy",
        f"upgrade-dates {lake.root} {tmp_path}/legacy",
        f"get {lake.root} meter 1",
        f"get {lake.root} record 1",
    ]
    assert [main(command.split()) for command in commands] == [0] * 7
    meter, record = map(json.loads, capsys.readouterr().out.splitlines()[-2:])
    assert (meter["meter_name"], record["rec_date"]) == ("Attic", "2007-03-05")
    assert main(f"get {lake.root} record 2".split()) == 1


def test_cascade_delete_fails_if_readings_remain(lake, awkward_dir, monkeypatch):
    delete_command = (
        f"delete-meters {lake.root} {input_path(awkward_dir, schemas.METER_REQUESTS)}"
    )
    assert main(f"adopt {lake.root} {awkward_dir} --in-place".split()) == 0
    with monkeypatch.context() as patch:
        make_readings_undeletable(patch)
        assert main(delete_command.split()) == 1
    assert main(delete_command.split()) == 0


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["queries"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(QUERIES)
