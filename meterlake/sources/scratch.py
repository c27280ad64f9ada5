"""Materialisation and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from meterlake.errors import InvalidArgument
from meterlake.session import is_local
from meterlake.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(sc.master):
        raise InvalidArgument(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def materialise_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialise``, but also return the row count without an extra pass."""
    spark = rows.sparkSession
    path = (
        f"{Location(spark, get_shared_folder(spark)).make_temporary_folder().path}/rows"
    )
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get["rows"]


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back to truncate their lineage."""
    return materialise_and_count(rows)[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
