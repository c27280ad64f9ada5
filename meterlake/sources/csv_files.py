"""Read household CSV files as numbered lines.

Spark's CSV reader applies one header to all files, but the column order varies between these
files. They are read as text instead, and ``operators.datasets`` matches lines to their headers.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    url_decode,
)

from meterlake.errors import InvalidArgument
from meterlake.operators.ordered import with_row_number
from meterlake.schemas import DATASET_LINES
from meterlake.sources.files import Location
from meterlake.sources.inputs import read_parquet, repartition_small_input
from meterlake.sources.scratch import materialise_and_count


def read_dataset_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the datasets at ``path`` as lines with the ``DATASET_LINES`` schema.

    ``path`` is a CSV file, a directory of CSV files, or a ``.parquet`` table of already numbered
    lines. The last number in a CSV file's name before the extension is its dataset ID,
    as in ``household-17.csv``; a file without a number is dataset 0.
    """
    if not Location(spark, path).exists():
        raise InvalidArgument(f"there are no dataset files at {path}")
    if path.rstrip("/").endswith(".parquet"):
        return repartition_small_input(read_parquet(spark, path, DATASET_LINES), path)

    raw_lines = spark.read.text(path)
    listing = pa.table({"file": pa.array(raw_lines.inputFiles(), pa.string())})
    files = spark.createDataFrame(listing).select(_dataset_id("file"), "file")
    files_by_dataset = files.groupBy("dataset_id").agg(
        F.min("file").alias("one"), F.max("file").alias("other")
    )
    if conflict := files_by_dataset.filter(col("one") != col("other")).first():
        raise InvalidArgument(
            f"{conflict.one} and {conflict.other} are both dataset {conflict.dataset_id}"
        )

    lines, line_count = materialise_and_count(
        raw_lines.select(
            _dataset_id("_metadata.file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    numbered = with_row_number(
        lines, ["dataset_id"], ["split", "place"], "line_no", line_count
    )
    # Add a blank line for each zero-byte file so it is rejected as empty, not silently skipped.
    empty_files = files.join(
        lines.select("dataset_id").distinct(), "dataset_id", "left_anti"
    )
    blank_lines = empty_files.select("dataset_id", lit(1), lit(""))
    return numbered.select(*DATASET_LINES.columns).union(blank_lines)


def _dataset_id(uri_column: str) -> Column:
    file_name = url_decode(substring_index(uri_column, "/", -1))
    digits = regexp_extract(file_name, r"([0-9]+)[^0-9.]*(?:\.[A-Za-z]\w*)*\z", 1)
    return concat(lit("0"), digits).cast("bigint").alias("dataset_id")
