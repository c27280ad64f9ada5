"""Run the end-to-end pipeline: load, replay, ingest and roll up."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans.datasets import load_datasets
from meterlake.plans.publishing import publish_replays
from meterlake.plans.rollup import refresh_rollup
from meterlake.schemas import ANALYTICS_DAILY, DATASET_LINES, REPLAY_REQUESTS
from meterlake.sources.inputs import input_path, read_input
from meterlake.sources.lake import Lake
from meterlake.sources.topic import Topic
from meterlake.streaming.consumer import Consumer
from meterlake.streaming.ingest import ingest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCounts:
    """Output row counts for each pipeline stage."""

    records_loaded: int
    events_published: int
    readings_stored: int
    rollup_rows: int


def run_all_stages(
    lake: Lake, topic: Topic, location: str, requests: DataFrame
) -> StageCounts:
    """Load the CSV files at ``location``, replay and ingest them, and refresh the daily rollup."""
    counts = StageCounts(
        records_loaded=load_datasets(lake, location).records_loaded,
        events_published=publish_replays(lake, topic, requests).events,
        readings_stored=ingest(Consumer(topic, lake.progress("ingest")), lake),
        rollup_rows=refresh_rollup(lake).aggregate_rows,
    )
    log.info("all stages done: %s", counts)
    return counts


def files_to_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from input files and replay requests, starting from empty tables."""
    lake = Lake.scratch(spark)
    requests = read_input(spark, data_dir, REPLAY_REQUESTS)
    run_all_stages(lake, lake.topic(), input_path(data_dir, DATASET_LINES), requests)
    return lake.table(ANALYTICS_DAILY).read().drop("computed_at")
