"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.errors import OutOfOrder
from meterlake.operators.events import decode_messages, decode_valid_events
from meterlake.schemas import READING_MESSAGES, TableSpec
from meterlake.session import shuffles_sized_for
from meterlake.sources.files import Location
from meterlake.sources.inputs import input_path
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached
from meterlake.sources.table import Batch, Change, Table
from meterlake.sources.topic import FolderTopic, Topic

log = logging.getLogger(__name__)

# A sink that writes one micro-batch to the lake and returns the number of rows written.
Store = Callable[[DataFrame, Batch], int]
# The columns that identify a message's position in the topic.
POSITION = ("topic_partition", "message_id")
_CATCH_UP_SECONDS = 30


@dataclass(frozen=True)
class Consumer:
    """A checkpointed topic consumer for a single job.

    ``progress`` is the checkpoint directory that the job resumes from after a restart. Without a
    trigger ``interval`` such as ``"1 minute"``, the job stops once it has caught up. With
    ``accept_stragglers``, out-of-order messages are processed in the batch they arrive in.
    """

    topic: Topic
    progress: str
    interval: str | None = None
    accept_stragglers: bool = False

    def messages(self) -> DataFrame:
        """Return the stream of all decoded messages."""
        return decode_messages(self.topic.read_stream(self.progress))

    def events(self) -> DataFrame:
        """Return the stream of valid events."""
        return decode_valid_events(self.topic.read_stream(self.progress))

    def run(self, stream: DataFrame, sink: Store, output_mode: str = "append") -> int:
        """Pass each micro-batch of ``stream`` to ``sink`` and return the total rows written.

        Spark commits a batch only after ``sink`` returns, and replays it after a crash. ``sink``
        passes the ``Batch`` to its tables, which skip batches they have already committed.
        Shuffle partitions scale with the batch's row count, so task size stays bounded.
        """
        rows_written = 0
        # The query id and batch ids persist for the lifetime of the checkpoint directory.
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal rows_written
            # count() also evaluates replayed batches, which Spark needs to advance its state store.
            with cached(batch_df), shuffles_sized_for(
                batch_df.sparkSession, batch_df.count()
            ):
                row_count = sink(batch_df, Batch(query_id.result(), batch_id))
            rows_written += row_count
            log.info("batch %d of %s wrote %d rows", batch_id, self.progress, row_count)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        query_id.set_result(query.id)
        try:
            while not query.awaitTermination(_CATCH_UP_SECONDS):
                if self.interval:
                    self.topic.catch_up(self.progress)
        finally:
            query.stop()
        return rows_written

    def run_in_order(self, stream: DataFrame, sink: Store) -> int:
        """Like ``run``, but validate message order. ``stream`` must have the ``POSITION`` columns.

        Raises ``OutOfOrder`` before writing a batch with ids below a partition's high-water mark.
        """

        def validate_and_write(batch_df: DataFrame, batch: Batch) -> int:
            self._check_order(batch_df, batch.number)
            return sink(batch_df, batch)

        return self.run(stream, validate_and_write)

    def _check_order(self, df: DataFrame, batch_id: int) -> None:
        max_ids_dir = Location(df.sparkSession, f"{self.progress}/highest-ids")
        previous_file = max_ids_dir / f"{batch_id - 1}.json"
        max_ids = (
            json.loads(previous_file.read_text()) if previous_file.exists() else {}
        )
        id_ranges = df.groupBy("topic_partition").agg(
            F.min("message_id"), F.max("message_id")
        )
        for partition, min_id, max_id in id_ranges.collect():
            prev_max = max_ids.get(str(partition), min_id)
            if min_id < prev_max and not self.accept_stragglers:
                raise OutOfOrder(
                    f"message {min_id} of partition {partition} came after {prev_max}"
                )
            max_ids[str(partition)] = max(prev_max, max_id)
        if not (max_ids_dir / f"{batch_id}.json").exists():
            max_ids_dir.create_text(f"{batch_id}.json", json.dumps(max_ids))


def merge_into(
    table: Table, batch_df: DataFrame, merge_fn: Change, around: DataFrame, batch: Batch
) -> int:
    """Replace ``table.read_around(around)`` with ``merge_fn`` of its union with ``batch_df``.

    A small batch can affect many existing rows, so their count is also used to size shuffles.
    """
    with ExitStack() as stack:

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            stack.enter_context(
                shuffles_sized_for(batch_df.sparkSession, existing_df.count())
            )
            # A union uses its left side's session, and only the batch's has the shuffle settings.
            return merge_fn(batch_df.unionByName(existing_df))

        return table.rewrite(merge_with_existing, around, batch)


def upsert_aggregates(
    table: Table, agg_df: DataFrame, agg_exprs: Sequence[Column], batch: Batch
) -> int:
    """Upsert a batch's partial aggregates, merging them with existing rows using ``agg_exprs``.

    Only the affected partitions are rewritten, and they contain one row per key afterwards.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.spec.key).agg(*agg_exprs)

    return merge_into(table, agg_df, aggregate_by_key, around=agg_df, batch=batch)


def set_up_trial_run(
    spark: SparkSession,
    data_dir: str,
    *specs: TableSpec,
    batch_bytes: int | None = None,
) -> tuple[Consumer, Lake]:
    """Create a consumer for the topic in ``data_dir`` and a writable working copy of ``specs``."""
    lake = Lake.working_copy(spark, data_dir, *specs)
    topic = FolderTopic(
        spark, input_path(data_dir, READING_MESSAGES), batch_bytes=batch_bytes
    )
    return Consumer(topic, lake.progress("trial")), lake
