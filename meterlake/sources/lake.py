"""The data lake: one root directory for tables, reports, the topic, checkpoints and models."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.clock import utc_now
from meterlake.schemas import TableSpec
from meterlake.session import WORKING_COPY_BY_DAY
from meterlake.sources.files import Location
from meterlake.sources.inputs import input_path
from meterlake.sources.scratch import get_shared_folder
from meterlake.sources.table import Table
from meterlake.sources.topic import FolderTopic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """The write target for all jobs. ``root`` is any path accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, *specs: TableSpec
    ) -> Lake:
        """Create a lake in the shared directory, seeded with the given tables from ``data_dir``.

        Changes to the lake never modify ``data_dir``. Its files are referenced in place
        unless ``WORKING_COPY_BY_DAY`` is set.
        """
        lake = cls.scratch(spark)
        for spec in specs:
            lake.table(spec).adopt(input_path(data_dir, spec))
            if WORKING_COPY_BY_DAY.of(spark):
                lake.table(spec).sort_by_day()
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared directory."""
        lake = cls(spark, f"{get_shared_folder(spark)}/meterlake-{uuid.uuid4().hex}")
        log.info("working in %s", lake.root)
        return lake

    def table(self, spec: TableSpec) -> Table:
        """Open the current version of a table. A table that was never written is empty."""
        return Table(self.spark, self.root, spec)

    def topic(self) -> FolderTopic:
        """Return the lake's file-based topic of reading events."""
        topic_dir = Location(self.spark, f"{self.root}/topic")
        topic_dir.make_folder()
        return FolderTopic(self.spark, topic_dir.path)

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/progress/{stream_name}"

    def output_path(self, kind: str, name: str) -> str:
        """Return a unique path for a run's report, export or model. Paths sort chronologically."""
        return f"{self.root}/{kind}/{name}/{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the named report for this run and read it back."""
        return self.save(self.output_path("reports", name), df)

    def save(self, path: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new ``output_path`` and read it back."""
        df.write.parquet(path)
        log.info("saved %s", path)
        return self.spark.read.schema(df.schema).parquet(path)
