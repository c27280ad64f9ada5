"""Plain Parquet inputs, stored as one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.days import ALL_DAYS, DayRange
from meterlake.schemas import STORED_TABLES, TableSpec
from meterlake.session import task_slots
from meterlake.sources.files import Location
from meterlake.sources.table import TABLES_FOLDER, Table

_ROW_GROUP_BYTES = 128 << 20
# Minimum amount of compressed text that justifies a separate task.
_MIN_TASK_BYTES = 64 << 10


def input_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{spec.name}.parquet"


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read Parquet files with the table's schema to avoid schema inference."""
    return spark.read.schema(spec.ddl).parquet(path)


def read_input(
    spark: SparkSession, data_dir: str, spec: TableSpec, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read a table from a data directory or a lake, optionally filtered to a date range."""
    if (
        spec in STORED_TABLES
        and Location(spark, f"{data_dir}/{TABLES_FOLDER}").exists()
    ):
        return Table(spark, data_dir, spec).read(days)
    df = read_parquet(spark, input_path(data_dir, spec), spec)
    return df if days == ALL_DAYS else df.filter(days.holds_row(spec))


def read_text_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table of raw text, partitioned so that parsing can use all task slots."""
    path = input_path(data_dir, spec)
    return repartition_small_input(read_parquet(spark, path, spec), path)


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small input to use idle task slots; return a large input unchanged.

    Parsing text costs far more than shuffling it, and a Parquet row group can't be split.
    """
    source = Location(df.sparkSession, path)
    slot_count = task_slots(df.sparkSession)
    size_bytes = source.size()
    partition_count = min(slot_count, size_bytes // _MIN_TASK_BYTES)
    if partition_count < 2 * max(
        1, source.file_count(), size_bytes // _ROW_GROUP_BYTES
    ):
        return df
    id_columns = [name for name, dtype in df.dtypes if dtype == "bigint"]
    return df.repartition(partition_count, *id_columns)
