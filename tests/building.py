"""Helpers for building small test tables. Omitted columns get safe defaults."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.schemas import MESSAGE_ORIGIN, READINGS, TableSpec
from meterlake.session import MIN_BLOCK_ROWS, WORKING_COPY_BY_DAY
from meterlake.sources.table import Table

# Force large-data code paths on small inputs: split groups, day partitions, no broadcast joins.
LARGE_DATA_CONF = {
    MIN_BLOCK_ROWS.key: 3,
    WORKING_COPY_BY_DAY.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NEW_YEAR = datetime(2007, 1, 1)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(spec: TableSpec, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    If a dict omits the first column, it defaults to the 1-based row number.
    """
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in spec.types.items()]
    )
    records = [
        (
            {spec.columns[0]: row_number, **row}
            if isinstance(row, dict)
            else dict(zip(spec.columns, row))
        )
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_table(data_dir: Path, spec: TableSpec, rows: Iterable[dict | tuple]) -> str:
    """Write a table to ``data_dir`` as Parquet and return the directory path."""
    table = make_arrow_table(spec, rows)
    table = table.drop_columns(list(MESSAGE_ORIGIN)) if spec is READINGS else table
    pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def make_reading(
    meter_id, ts, power=1.0, voltage=240.0, subs=(0.0, 0.0, 0.0), **overrides
) -> dict:
    return {
        "meter_id": meter_id,
        "reading_ts": datetime.fromisoformat(ts) if isinstance(ts, str) else ts,
        "global_active_power": power,
        "voltage": voltage,
        **{f"sub_metering_{index}": wh for index, wh in enumerate(subs, 1)},
        **overrides,
    }


def make_rollup_row(
    meter_id: int, day: date, power: float = 1.5, samples: int = 24
) -> tuple:
    return (meter_id, day, power, 2 * power, 10.0, 5.0, 20.0, samples, NEW_YEAR)


def to_event(row: dict) -> dict:
    """Convert a reading to an event payload."""
    return {
        "timestamp" if name == "reading_ts" else name: (
            value.isoformat() if name == "reading_ts" else value
        )
        for name, value in row.items()
        if name != "reading_id"
    }


def compact(value: object) -> str:
    return json.dumps(value, separators=(",", ":"))


def make_readings_undeletable(monkeypatch) -> None:
    """Make every delete from the readings table fail, simulating a storage outage."""
    original_remove = Table.remove

    def failing_remove(table, *args, **kwargs):
        if table.spec == READINGS:
            raise OSError("storage is away")
        return original_remove(table, *args, **kwargs)

    monkeypatch.setattr(Table, "remove", failing_remove)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def apply_column_function(
    spark: SparkSession, function, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    spec = TableSpec("values", {"place": "bigint", "value": data_type})
    result: Column = function(col("value"))
    rows = make_df(spark, spec, enumerate(values)).select("place", result).collect()
    return [row[1] for row in sorted(rows, key=lambda row: row[0])]
