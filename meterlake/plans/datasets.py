"""Load household CSV files into the consumption table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from meterlake.errors import LoadFailed
from meterlake.operators.datasets import (
    to_consumption_records,
    validate_files,
    parse_lines,
)
from meterlake.operators.ordered import with_row_number
from meterlake.schemas import CONSUMPTION, DATASET_LINES
from meterlake.sources.csv_files import read_dataset_lines
from meterlake.sources.inputs import input_path, read_text_input
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. Per-file validation results are in the lake's ``dataset_files`` report."""

    records_loaded: int
    files_loaded: int
    files_refused: int
    # The loaded records plus records from other datasets on the rewritten days.
    records_written: int = field(default=0, compare=False)


def load_datasets(lake: Lake, location: str) -> LoadReport:
    """Load the files at ``location``. Each valid file replaces all records of its dataset.

    All files are validated first, and a rejected file leaves its dataset unchanged. The table is
    updated atomically, so the job can be rerun after a failure. Raises ``LoadFailed`` if no file
    is loadable or the new records can't be read back.
    """
    table = lake.table(CONSUMPTION)
    last_id = table.last_id
    is_loadable = col("status") == "loadable"
    metrics = Observation()

    with cached(parse_lines(read_dataset_lines(lake.spark, location))) as parsed:
        validation_results = validate_files(parsed).observe(
            metrics,
            F.sum(when(is_loadable, col("data_lines"))).alias("records_loaded"),
            count_if(is_loadable).alias("files_loaded"),
            count_if(~is_loadable).alias("files_refused"),
        )
        valid_files = lake.save_report("dataset_files", validation_results).filter(
            is_loadable
        )
        report = LoadReport(**metrics.get)
        if not report.files_loaded:
            raise LoadFailed(
                f"nothing to load at {location}: {report.files_refused} files refused"
            )

        records = to_consumption_records(
            parsed, valid_files, report.files_loaded, last_id
        )
        records_written = table.rewrite(
            lambda stored: stored.join(
                valid_files, "dataset_id", "left_anti"
            ).unionByName(records),
            around=table.read().join(valid_files, "dataset_id", "left_semi"),
        )

    if table.read().filter(col("record_id") > last_id).isEmpty():
        raise LoadFailed(f"the records loaded from {location} can't be read back")
    report = replace(report, records_written=records_written)
    log.info("loaded %s: %s", location, report)
    return report


def dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files and return the consumption table with row numbers per dataset."""
    lake = Lake.working_copy(spark, data_dir, CONSUMPTION)
    report = load_datasets(lake, input_path(data_dir, DATASET_LINES))
    table = lake.table(CONSUMPTION)
    row_count = report.records_written if len(table.folders) == 1 else None
    records = with_row_number(
        table.read(), ["dataset_id"], ["record_id"], "row_no", row_count
    )
    return records.select("dataset_id", "row_no", "record_id", *CONSUMPTION.columns[2:])


def dataset_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input files would be rejected and why, without loading them."""
    results = validate_files(
        parse_lines(read_text_input(spark, data_dir, DATASET_LINES))
    )
    return results.drop("first_line", "last_line")


def dataset_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that prevents a file from loading, with its error, so it can be fixed."""
    parsed = parse_lines(read_text_input(spark, data_dir, DATASET_LINES))
    return parsed.filter(col("problem").isNotNull()).select(
        "dataset_id", "line_no", "problem"
    )
