"""Atomic writes to Parquet tables.

Plain Parquet has no transactions, and a job can't overwrite a folder that it is reading. Each write
therefore goes to a new folder and is committed through a small versioned manifest that lists the
table's folders. Existing files are never modified or deleted.

A table whose spec sets ``day`` is partitioned by day regardless of size, so jobs read and rewrite
only the affected partitions. External files registered with ``adopt`` keep their original layout
until ``sort_by_day`` is called.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct

from meterlake.days import ALL_DAYS, DayRange, merge_day_ranges
from meterlake.errors import InvalidArgument, WriteConflict
from meterlake.schemas import TableSpec
from meterlake.sources.files import Location

TABLES_FOLDER = "tables"
_DAY = "day"

Change = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """Idempotency key for a write. A table commits each writer's batch number at most once."""

    writer: str
    number: int


class Folder(NamedTuple):
    """A folder of Parquet files: one day partition, or unpartitioned data if ``day`` is None."""

    path: str
    day: str | None = None

    @property
    def is_adopted(self) -> bool:
        """Whether the folder is external (a full URI) rather than managed (a relative path)."""
        return ":" in self.path


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``last_id`` is None until external files are scanned."""

    version: int = 0
    folders: list[Folder] = field(default_factory=list)
    by_day: bool = False
    last_id: int | None = 0
    batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A table snapshot, taken when opened and updated by each write through this instance.

    ``append``, ``remove`` and ``compact`` allow concurrent writers, unless both replace the same
    files or assign overlapping ids. Other writes depend on the whole snapshot and raise
    ``WriteConflict`` if another writer commits first. All writes return the number of rows written.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = f"{root}/{TABLES_FOLDER}/{spec.name}"
        self.spec = spec
        self._manifests = Location(spark, f"{self.path}/manifests")
        self._manifest = self._latest()

    @property
    def version(self) -> int:
        return self._manifest.version

    @property
    def folders(self) -> list[Folder]:
        return self._manifest.folders

    @property
    def last_id(self) -> int:
        """The id high-water mark, which prevents ids of deleted rows from being reused."""
        if self._manifest.last_id is None:
            max_id = self.read().agg(F.max(self.spec.serial)).first()[0]
            self._manifest = replace(self._manifest, last_id=max(max_id or 0, 0))
        return self._manifest.last_id

    def last_batch(self, writer: str) -> int | None:
        """Return the last batch number committed by ``writer``."""
        return self._manifest.batches.get(writer)

    def has(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        last_committed = self.last_batch(batch.writer) if batch else None
        return last_committed is not None and last_committed >= batch.number

    def read(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the rows in ``days``. Other partitions are pruned before file listing."""
        return self._scan(self.folders) if days == ALL_DAYS else self._scan_days([days])

    def read_requested(self, requests: DataFrame) -> DataFrame:
        """Read a superset of the rows between each request's ``first_day`` and ``last_day``."""
        return self._scan_days(merge_day_ranges(requests))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the days present in ``df``, plus any unpartitioned data."""
        return self._scan(self._folders_around(df))

    def adopt(self, path: str) -> None:
        """Initialise the table from existing Parquet files in place, without copying them."""
        folders = [Folder(Location(self.spark, path).uri)]
        if folders == self.folders:
            return
        if self.version:
            raise InvalidArgument(
                f"{self.path} is in use, so it can't start from {path}"
            )
        self._commit(Manifest(1, folders, last_id=None if self.spec.serial else 0))

    def append(
        self, df: DataFrame, batch: Batch | None = None, alone: bool = False
    ) -> int:
        """Append ``df``. If ``alone`` is set, fail if the table changed since this snapshot."""
        return self._swap([], df, batch, alone)

    def remove(self, filter_fn: Change, around: DataFrame | None = None) -> int:
        """Delete the rows ``filter_fn`` drops from ``read_around(around)``, or the whole table."""
        folders = self.folders if around is None else self._folders_around(around)
        return (
            self._swap(folders, filter_fn(self._scan(folders)), alone=False)
            if folders
            else 0
        )

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._swap(self.folders, df, batch)

    def rewrite(
        self, transform: Change, around: DataFrame, batch: Batch | None = None
    ) -> int:
        """Apply ``transform`` to ``read_around(around)`` and replace those rows with the result."""
        if self.has(batch):
            return 0
        folders = self._folders_around(around)
        return self._swap(folders, transform(self._scan(folders)), batch)

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, around: DataFrame | None = None
    ) -> int:
        """Upsert ``df`` on the table's key. Keys in ``df`` must be unique.

        Pass ``around`` to find the affected partitions from a DataFrame that is cheaper to compute.
        """
        if not self.folders:
            return self.overwrite(df, batch)
        key_cols = list(self.spec.key)
        values = struct(*[name for name in self.spec.columns if name not in key_cols])

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            old_df = existing_df.select(*key_cols, values.alias("old"))
            joined_df = old_df.join(
                df.select(*key_cols, values.alias("new")), key_cols, "full"
            )
            return joined_df.withColumn("row", coalesce("new", "old")).select(
                *key_cols, "row.*"
            )

        return self.rewrite(merge_updates, df if around is None else around, batch)

    def compact(self, min_folders: int = 2) -> int:
        """Compact the partitions that are spread across at least ``min_folders`` folders."""
        managed = [folder for folder in self.folders if not folder.is_adopted]
        counts = Counter(folder.day for folder in managed)
        return self._write_anew(
            [folder for folder in managed if counts[folder.day] >= min_folders]
        )

    def sort_by_day(self) -> int:
        """Rewrite unpartitioned data into day partitions, if the spec has a ``day`` column."""
        if self.spec.day is None:
            return 0
        self._manifest = replace(self._manifest, by_day=True)
        return self._write_anew([folder for folder in self.folders if not folder.day])

    def obsolete_folders(self) -> list[str]:
        """List managed folders that this version doesn't reference. Deleted rows remain in them.

        In-progress writes are also unreferenced, so delete these only while no job is writing.
        """
        active_paths = {folder.path for folder in self.folders}
        active_parents = {
            folder.path.rpartition("/")[0] for folder in self.folders if folder.day
        }
        data_dir, paths = Location(self.spark, f"{self.path}/data"), []
        for name in data_dir.names():
            partitions = (
                (data_dir / name).names() if f"data/{name}" in active_parents else []
            )
            paths += [f"data/{name}/{partition}" for partition in partitions] or [
                f"data/{name}"
            ]
        return [f"{self.path}/{path}" for path in paths if path not in active_paths]

    def _day(self) -> Column:
        return col(self.spec.day).cast("date")

    def _folders_around(self, df: DataFrame) -> list[Folder]:
        if not any(folder.day for folder in self.folders):
            return self.folders
        days = {
            None,
            *df.agg(collect_set(self._day()).cast("array<string>")).first()[0],
        }
        return [folder for folder in self.folders if folder.day in days]

    def _scan_days(self, ranges: list[DayRange]) -> DataFrame:
        folders = [
            f
            for f in self.folders
            if any(not f.day or f.day in days for days in ranges)
        ]
        overall_range = (
            DayRange(ranges[0].first, ranges[-1].last) if ranges else ALL_DAYS
        )
        return self._scan(folders).filter(overall_range.holds_row(self.spec))

    def _scan(self, folders: list[Folder]) -> DataFrame:
        if not folders:
            nulls = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in self.spec.types.items()
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        paths = [f.path if f.is_adopted else f"{self.path}/{f.path}" for f in folders]
        return self.spark.read.schema(self.spec.ddl).parquet(*paths)

    def _write_anew(self, folders: list[Folder]) -> int:
        return self._swap(folders, self._scan(folders), alone=False) if folders else 0

    def _swap(
        self,
        to_replace: list[Folder],
        df: DataFrame,
        batch: Batch | None = None,
        alone: bool = True,
    ) -> int:
        """Write ``df`` to a new folder and commit it in place of the ``to_replace`` folders."""
        if self.has(batch):
            return 0
        removed = set(to_replace)
        snapshot_last_id = self.last_id
        added, metrics = self._write(df)
        while not self.has(batch):
            base = self._manifest
            folders = [
                folder for folder in base.folders if folder not in removed
            ] + added
            last_id = max(self.last_id, metrics["top_id"])
            batches = base.batches | dict([batch] if batch else [])
            try:
                self._commit(
                    Manifest(base.version + 1, folders, base.by_day, last_id, batches)
                )
                return metrics["rows"]
            except WriteConflict:
                latest = self._latest()
                first_new_id = max(metrics["low_id"], snapshot_last_id + 1)
                ids_overlap = first_new_id <= min(
                    metrics["top_id"], latest.last_id or 0
                )
                version_unchanged = latest.version == base.version
                if (
                    alone
                    or version_unchanged
                    or ids_overlap
                    or not removed <= set(latest.folders)
                ):
                    raise
                self._manifest = replace(latest, by_day=latest.by_day or base.by_day)
        return 0

    def _write(self, df: DataFrame) -> tuple[list[Folder], dict[str, int]]:
        name = f"data/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        target = Location(self.spark, f"{self.path}/{name}")
        observation = Observation()
        df = df.select(
            *[col(column).cast(dtype) for column, dtype in self.spec.types.items()]
        )
        id_col = self.spec.serial or lit(0)
        metrics = (
            count("*").alias("rows"),
            coalesce(F.min(id_col), lit(0)).alias("low_id"),
            coalesce(F.max(id_col), lit(0)).alias("top_id"),
        )
        if not self._manifest.by_day:
            df.observe(observation, *metrics).write.parquet(target.path)
            return [Folder(name)] if observation.get["rows"] else [], observation.get

        # Range partitioning splits large days across tasks and enables file skipping by meter.
        sort_cols = list(dict.fromkeys((_DAY, *self.spec.sort, *self.spec.key)))
        partitioned_df = df.withColumn(_DAY, self._day()).repartitionByRange(*sort_cols)
        sorted_df = partitioned_df.observe(observation, *metrics).sortWithinPartitions(
            *sort_cols
        )
        sorted_df.write.partitionBy(_DAY).parquet(target.path)
        partitions = [
            Folder(f"{name}/{part}", part.partition("=")[2]) for part in target.names()
        ]
        return partitions, observation.get

    def _latest(self) -> Manifest:
        if not (version := self._manifests.last_numbered(_manifest_name)):
            return Manifest(by_day=self.spec.day is not None)
        payload = json.loads((self._manifests / _manifest_name(version)).read_text())
        return Manifest(
            folders=[Folder(*entry[:2]) for entry in payload.pop("folders")], **payload
        )

    def _commit(self, manifest: Manifest) -> None:
        self._manifests.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._manifest = manifest


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
