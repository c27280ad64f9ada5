"""Topics of reading events, backed by a folder of Parquet segments or by Kafka.

Both deliver messages with the ``READING_MESSAGES`` schema in micro-batches of bounded size.
Messages are keyed by meter id, all messages with the same key go to the same partition, and
``message_id`` defines their order.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    sort_array,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from meterlake.errors import DeliveryFailed, WriteConflict
from meterlake.functions.clock import from_micros, timestamp_literal, utc_now
from meterlake.operators.events import message_key, message_value
from meterlake.operators.ordered import with_row_number
from meterlake.schemas import READING_MESSAGES, ddl
from meterlake.session import SORT_TASK_BYTES, task_slots
from meterlake.sources.files import Location
from meterlake.sources.inputs import repartition_small_input

log = logging.getLogger(__name__)

# Kafka offsets are per partition. Message ids interleave the offsets of up to this many partitions.
MAX_KAFKA_PARTITIONS = 4096
# Default micro-batch size per task slot, used when no batch size is configured.
BATCH_BYTES_PER_SLOT = 128 << 20
BATCH_MESSAGES_PER_SLOT = 1_000_000
# Message id stride between a segment's files, so tasks can assign ids without coordinating.
IDS_PER_FILE = 1 << 33

# Lower bound on the file size limit, regardless of batch size.
_MIN_FILE_BYTES = 4 << 10
# Sort overhead per message, excluding its key and value.
_SORT_BYTES_PER_MESSAGE = 80
_RECORDS_PER_CHUNK = 1024


class Topic(Protocol):
    """The topic interface used by jobs. ``checkpoint_dir`` belongs to the calling consumer."""

    def read_stream(self, checkpoint_dir: str) -> DataFrame:
        """Stream all messages from the start of the topic, with batches in message order."""

    def catch_up(self, checkpoint_dir: str) -> None:
        """Make newly arrived messages visible to a running stream."""

    def publish(
        self, readings: DataFrame, order: Sequence[str], origin: Sequence[str] = ()
    ) -> int:
        """Publish one event per reading and return the number sent. Raise if delivery fails.

        Each meter's events are sorted by the ``order`` columns, which must form a unique key. The
        ``origin`` columns are attached to each message as metadata, outside its value.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic that supports one publisher at a time. Each publish is atomic.

    Micro-batches are limited to ``batch_bytes``, or to ``files_per_batch`` files if that is set.
    Spark reads files by modification time, which matches message order for files written by
    ``publish``. If a new consumer finds files out of order (e.g. after a parallel write or a copy)
    or too large for a batch, it reads from a sorted copy kept in its checkpoint directory.
    """

    spark: SparkSession
    path: str
    partitions: int = 12
    batch_bytes: int | None = None
    files_per_batch: int | None = None

    def read(self, origin: Mapping[str, str] | None = None) -> DataFrame:
        """Read all published messages, including the ``origin`` metadata columns (name to type)."""
        return repartition_small_input(self._scan(origin), self.path)

    def read_stream(self, checkpoint_dir: str) -> DataFrame:
        sorted_dir = Location(self.spark, f"{checkpoint_dir}/sorted/messages")
        is_new_consumer = not Location(self.spark, f"{checkpoint_dir}/offsets").names()
        if (
            is_new_consumer
            and not sorted_dir.exists()
            and not self._can_be_cut_into_batches()
        ):
            log.info(
                "the files of %s are read through a sorted copy in %s",
                self.path,
                sorted_dir.path,
            )
            sorted_dir.make_folder()
        self.catch_up(checkpoint_dir)

        path = sorted_dir.path if sorted_dir.exists() else self.path
        if self.files_per_batch:
            return repartition_small_input(
                self._stream(path, maxFilesPerTrigger=self.files_per_batch), path
            )
        return repartition_small_input(
            self._stream(path, maxBytesPerTrigger=self._batch_bytes()), path
        )

    def catch_up(self, checkpoint_dir: str) -> None:
        sorted_dir = Location(self.spark, f"{checkpoint_dir}/sorted/messages")

        def write_sorted_segment(messages: DataFrame, batch_id: int) -> None:
            segment = sorted_dir / f"arrival-{batch_id:010d}"
            if not segment.exists():
                df = messages.repartitionByRange(
                    self._sort_tasks(messages), "message_id"
                )
                _write_staging_files(
                    sorted_dir, df.sortWithinPartitions("message_id")
                ).publish_as(segment)

        if sorted_dir.exists():
            writer = self._stream(self.path).writeStream.foreachBatch(
                write_sorted_segment
            )
            writer = writer.option(
                "checkpointLocation", f"{checkpoint_dir}/sorted/progress"
            )
            writer.trigger(availableNow=True).start().awaitTermination()

    def publish(
        self, readings: DataFrame, order: Sequence[str], origin: Sequence[str] = ()
    ) -> int:
        folder = Location(self.spark, self.path)
        last_id = self._last_message_id()
        partition = pmod(F.hash("meter_id"), lit(self.partitions))
        sort_cols = ["topic_partition", *order]
        row_id = col("place")
        metrics = Observation()
        # The sort key is unique, so row ids are deterministic across task retries.
        numbered_df = (
            readings.withColumn("topic_partition", partition)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn("place", monotonically_increasing_id())
            .observe(
                metrics,
                F.count("*").alias("messages"),
                F.count(when(row_id % IDS_PER_FILE == 0, True)).alias("files"),
                F.max(row_id + last_id + 1).alias("last_id"),
            )
        )
        messages = numbered_df.select(
            (row_id + last_id + 1).alias("message_id"),
            "topic_partition",
            message_key().alias("msg_key"),
            message_value().alias("msg_value"),
            timestamp_literal(utc_now()).alias("produced_at"),
            *origin,
        )
        staging_dir = _write_staging_files(folder, messages)
        if not metrics.get["messages"]:
            return 0
        if (num_files := len(staging_dir.names())) < metrics.get["files"]:
            raise DeliveryFailed(
                f"{num_files} of {metrics.get['files']} files arrived in {self.path}"
            )
        if self._last_message_id() != last_id:
            raise WriteConflict(
                f"another publisher wrote to {self.path} in the meantime"
            )
        staging_dir.publish_as(
            folder / f"segment-{last_id + 1:019d}-{metrics.get['last_id']:019d}"
        )
        return metrics.get["messages"]

    def _scan(self, origin: Mapping[str, str] | None = None) -> DataFrame:
        schema = ddl({**READING_MESSAGES.types, **(origin or {})})
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def _stream(self, path: str, **rate_limits: int) -> DataFrame:
        reader = self.spark.readStream.schema(READING_MESSAGES.ddl).options(
            **rate_limits
        )
        return reader.parquet(path, recursiveFileLookup=True)

    def _batch_bytes(self) -> int:
        return self.batch_bytes or BATCH_BYTES_PER_SLOT * task_slots(self.spark)

    def _file_bytes(self) -> int:
        return max(self._batch_bytes(), _MIN_FILE_BYTES)

    def _sort_tasks(self, messages: DataFrame) -> int:
        """Return a task count that bounds sort size per task and keeps each file within a batch."""
        size_exprs = [
            F.sum(octet_length(column)) for column in ("msg_key", "msg_value")
        ]
        count, key_bytes, value_bytes = (
            n or 0 for n in messages.agg(F.count("*"), *size_exprs).first()
        )
        tasks = (
            count * _SORT_BYTES_PER_MESSAGE + key_bytes + value_bytes
        ) / SORT_TASK_BYTES.of(self.spark)
        return math.ceil(max(1, tasks, value_bytes / self._file_bytes()))

    def _can_be_cut_into_batches(self) -> bool:
        """Return whether every file fits in a batch and modification times follow message order."""
        file_cols = [
            f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")
        ]
        id_ranges = (
            self._scan()
            .groupBy(*file_cols)
            .agg(F.min("message_id"), F.max("message_id"))
        )
        file_stats = id_ranges.toDF("path", "size", "written", "first", "last")
        file_stats_millis = file_stats.withColumn(
            "written", unix_millis("written")
        ).drop("path")
        files = sorted(file_stats_millis.collect(), key=lambda file: file.first)
        return all(file.size <= self._file_bytes() for file in files) and all(
            prev.last < curr.first and prev.written < curr.written
            for prev, curr in pairwise(files)
        )

    def _last_message_id(self) -> int:
        names = Location(self.spark, self.path).names()
        if all(name.startswith("segment-") for name in names):
            return max((int(name.rpartition("-")[2]) for name in names), default=0)
        return self._scan().agg(F.max("message_id")).first()[0] or 0


def _write_staging_files(folder: Location, messages: DataFrame) -> Location:
    """Stage sorted messages in a hidden folder, with file modification times in message order."""
    staging_dir = folder / f"_drafts/{uuid.uuid4().hex}"
    messages.write.parquet(staging_dir.path)
    staging_dir.date_files_by_name()
    return staging_dir


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Micro-batches are limited to ``batch_messages``. ``options`` are passed to the connector as is.
    """

    spark: SparkSession
    servers: str
    name: str = "meter-readings"
    batch_messages: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        """Return the read options for the Kafka connector."""
        slots = task_slots(self.spark)
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(slots),
            "maxOffsetsPerTrigger": str(
                self.batch_messages or BATCH_MESSAGES_PER_SLOT * slots
            ),
            **self.options,
        }

    def read_stream(self, checkpoint_dir: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.source_options())
        return from_kafka_records(reader.load())

    def catch_up(self, checkpoint_dir: str) -> None:
        """No-op: the Kafka connector discovers new messages automatically."""

    def publish(
        self, readings: DataFrame, order: Sequence[str], origin: Sequence[str] = ()
    ) -> int:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }
        row_count = readings.count()
        records = to_kafka_records(readings, order, origin, row_count)
        records.write.format("kafka").options(**options).save()
        return row_count


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, with producer timestamps in UTC."""
    limit_error = raise_error(
        f"message ids allow no more than {MAX_KAFKA_PARTITIONS} partitions"
    )
    partition = col("partition")
    validated_partition = when(partition < MAX_KAFKA_PARTITIONS, partition).otherwise(
        limit_error
    )
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + validated_partition).alias(
            "message_id"
        ),
        partition.alias("topic_partition"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        from_micros(unix_micros("timestamp")).alias("produced_at"),
    )


def to_kafka_records(
    readings: DataFrame,
    order: Sequence[str],
    origin: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Convert readings to records for Spark's Kafka sink.

    Kafka preserves order only per producer, so a single task sends each meter's records. Sorting,
    serialisation and chunking run in parallel first, so that task only has to explode the chunks.
    """
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in origin
    ]
    record = struct(
        "position",
        message_value().alias("value"),
        array(*headers).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
    chunk_id = floor(col("position") / _RECORDS_PER_CHUNK).alias("parcel")
    return (
        with_row_number(readings, ["meter_id"], order, "position", row_count)
        .groupBy(message_key().alias("key"), chunk_id)
        .agg(sort_array(collect_list(record)).alias("records"))
        .repartition("key")
        .sortWithinPartitions("parcel")
        .select("key", inline("records"))
        .drop("position")
    )
