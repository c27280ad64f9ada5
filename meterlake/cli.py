"""Command-line interface with one subcommand per job, for interactive and scheduled runs.

The exit status is 0 on success and 1 if a job fails with a known error.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlake import schemas
from meterlake.analytics.requests import serve_all
from meterlake.catalog import QUERIES
from meterlake.days import DayRange
from meterlake.errors import (
    CleanupFailed,
    InvalidArgument,
    MeterlakeError,
    NothingFound,
)
from meterlake.plans import (
    consumption,
    datasets,
    end_to_end,
    erasure,
    hourly_energy,
    publishing,
    readings,
    registry,
    retention,
    rollup,
)
from meterlake.session import build_session
from meterlake.sources.files import Location
from meterlake.sources.inputs import input_path, read_parquet
from meterlake.sources.lake import Lake
from meterlake.sources.table import Batch
from meterlake.sources.topic import FolderTopic, KafkaTopic, Topic
from meterlake.streaming import ingest, meters, monitoring, rollups
from meterlake.streaming.consumer import Consumer

log = logging.getLogger("meterlake")

STREAMS = {
    "ingest": ingest.ingest,
    "ingest-distinct": ingest.ingest_distinct,
    "daily-rollup": rollups.keep_daily_rollup,
    "hourly-close": rollups.close_hours,
    "fleet-load": rollups.track_fleet_load,
    "meter-state": meters.keep_meter_state,
    "peak-alerts": meters.raise_peak_alerts,
    "sessions": meters.track_sessions,
    "topic-health": monitoring.watch_topic_health,
    "lateness": monitoring.measure_lateness,
}
TABLES = {
    spec.name: spec
    for spec in (
        *schemas.STORED_TABLES,
        schemas.MESSAGE_REJECTS,
        rollup.QUARTER_HOURS,
        retention.READINGS_ARCHIVE,
        hourly_energy.HOURLY_ENERGY,
        erasure.ERASURES,
        ingest.DISTINCT_READINGS,
        rollups.LIVE_DAILY,
        rollups.ANALYTICS_HOURLY,
        rollups.LATE_EVENTS,
        rollups.FLEET_WINDOWS,
        rollups.FLEET_WINDOW_METERS,
        meters.METER_STATE,
        meters.POWER_RECORDS,
        meters.PEAK_ALERTS,
        meters.REPORTING_SESSIONS,
        monitoring.TOPIC_HEALTH,
        monitoring.METER_LATENESS,
    )
}
ENTITIES = {
    "meter": schemas.METERS,
    "reading": schemas.READINGS,
    "record": schemas.CONSUMPTION,
}
ARGUMENTS = {
    "lake": {"help": "folder of the lake"},
    "data_dir": {"help": "folder with one <table>.parquet per table"},
    "files": {"help": "CSV file, or folder of CSV files"},
    "requests": {"help": "Parquet table of requests"},
    "replays": {"help": "Parquet table of the replay requests that were published"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day that stays in the live table",
    },
    "uploads": {"help": "Parquet table of uploaded bodies"},
    "legacy": {"help": "Parquet table of consumption records with text dates"},
    "target": {"help": "new folder to write to"},
    "entity": {"choices": ENTITIES},
    "id": {"type": int},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "see the command 'queries'",
    },
    "stream": {"choices": STREAMS},
    "table": {
        "choices": TABLES,
        "metavar": "table",
        "help": "name of a table in the lake",
    },
    "--topic": {
        "help": "folder or kafka://servers/name (default: the lake's own topic)"
    },
    "--progress": {
        "help": "folder for the stream's progress (default: inside the lake)"
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--batch-bytes": {"type": int, "help": "most bytes of a folder topic in one batch"},
    "--batch-messages": {
        "type": int,
        "help": "most messages of a Kafka topic in one batch",
    },
    "--kafka-option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "for the connector",
    },
    "--accept-stragglers": {
        "action": "store_true",
        "help": "go on if messages come out of order",
    },
    "--in-place": {
        "action": "store_true",
        "help": "use the files as they are, not sorted by day",
    },
    "--batch": {
        "type": int,
        "help": "rising number of this log; a repeated one changes nothing",
    },
    "--start": {"help": "first day"},
    "--end": {"help": "last day, included"},
    "--meter-id": {"type": int},
    "--limit": {"type": int, "help": "rows per page"},
    "--offset": {"type": int, "help": "rows to skip"},
    "--output": {
        "help": "new folder for the whole result (default: show its first rows)"
    },
    "--format": {"choices": ("parquet", "csv", "json"), "default": "parquet"},
}
DATE_RANGE_ARGS = ("--start", "--end")
TOPIC_ARGS = ("--topic", "--kafka-option")
MICRO_BATCH_ARGS = ("--every", "--batch-bytes", "--batch-messages")
COMMANDS: dict[str, tuple[Callable[[Namespace], object], Sequence[str]]] = {}


def command(*arguments: str) -> Callable[[Callable], Callable]:
    """Register a function as a subcommand of the same name, taking the given ``ARGUMENTS`` keys."""

    def register(handler: Callable[[Namespace], object]) -> Callable:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, arguments)
        return handler

    return register


def _open_lake(args: Namespace) -> Lake:
    return Lake(build_session(), args.lake)


def _build_topic(
    args: Namespace, batch_bytes: int | None = None, batch_messages: int | None = None
) -> Topic:
    if args.topic and args.topic.startswith("kafka://"):
        if batch_bytes:
            raise InvalidArgument(
                "the batches of a Kafka topic are bounded by --batch-messages"
            )
        address = args.topic.removeprefix("kafka://").split("/", 1)
        options = dict(option.partition("=")[::2] for option in args.kafka_option or ())
        return KafkaTopic(
            build_session(), *address, batch_messages=batch_messages, options=options
        )
    if batch_messages:
        raise InvalidArgument(
            "the batches of a folder topic are bounded by --batch-bytes"
        )
    topic = (
        FolderTopic(build_session(), args.topic)
        if args.topic
        else _open_lake(args).topic()
    )
    return replace(topic, batch_bytes=batch_bytes)


def _read_table(path: str, spec: schemas.TableSpec) -> DataFrame:
    return read_parquet(build_session(), path, spec)


def _build_batch(args: Namespace) -> Batch | None:
    return None if args.batch is None else Batch(args.command, args.batch)


@command()
def queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")


@command(
    "query",
    "data_dir",
    *DATE_RANGE_ARGS,
    "--meter-id",
    "--limit",
    "--offset",
    "--output",
    "--format",
)
def query(args: Namespace) -> None:
    """Run a built-in query on a data directory without modifying it. Analytics also accept a lake."""
    query_fn = QUERIES[args.query]
    query_params = inspect.signature(query_fn).parameters
    options = {
        name: getattr(args, name)
        for name in ("start", "end", "meter_id", "limit", "offset")
    }
    options = {name: value for name, value in options.items() if value is not None}
    if unsupported_options := sorted(options.keys() - query_params.keys()):
        raise InvalidArgument(
            f"{args.query} takes no {' or '.join(unsupported_options)}"
        )
    if "required" in query_params:
        options["required"] = True

    result_df = query_fn(build_session(), args.data_dir, **options)
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(truncate=False)


@command("lake", "data_dir", "--in-place")
def adopt(args: Namespace) -> list[str]:
    """Initialize a lake from the tables in a data directory without modifying the source."""
    lake, adopted_tables = _open_lake(args), []
    for spec in schemas.STORED_TABLES:
        path = input_path(args.data_dir, spec)
        if Location(lake.spark, path).exists():
            lake.table(spec).adopt(path)
            if not args.in_place:
                lake.table(spec).sort_by_day()
            adopted_tables.append(spec.name)
    return adopted_tables


@command("lake", "files")
def load(args: Namespace) -> datasets.LoadReport:
    """Load household CSV files into the consumption table."""
    return datasets.load_datasets(_open_lake(args), args.files)


@command("lake", "requests", "--batch")
def change_records(args: Namespace) -> None:
    """Merge a change log of inserts, partial updates and deletes into the consumption table."""
    requests = _read_table(args.requests, schemas.CONSUMPTION_REQUESTS)
    consumption.merge_changes(_open_lake(args), requests, _build_batch(args))


@command("lake", "legacy")
def upgrade_dates(args: Namespace) -> int:
    """Migrate a legacy table with day-first date strings to the consumption table."""
    legacy_df = _read_table(args.legacy, consumption.LEGACY_CONSUMPTION)
    return consumption.upgrade_dates(_open_lake(args), legacy_df)


@command("lake", "target")
def downgrade_dates(args: Namespace) -> None:
    """Export the consumption table with day-first date strings."""
    records = _open_lake(args).table(schemas.CONSUMPTION).read()
    consumption.downgrade_dates(records).write.parquet(args.target)


@command("lake", "requests", *TOPIC_ARGS)
def replay(args: Namespace) -> int:
    """Publish the requested ranges of the loaded datasets as meter readings."""
    requests = _read_table(args.requests, schemas.REPLAY_REQUESTS)
    return publishing.publish_replays(
        _open_lake(args), _build_topic(args), requests
    ).events


@command("lake", "replays", "requests")
def list_corrections(args: Namespace) -> None:
    """Report the replayed events affected by a log of pending record changes."""
    changes = _read_table(args.requests, schemas.CONSUMPTION_REQUESTS)
    publishing.list_corrections(
        _open_lake(args), _read_table(args.replays, schemas.REPLAY_REQUESTS), changes
    )


@command("lake", "uploads", *TOPIC_ARGS)
def upload(args: Namespace) -> int:
    """Publish the readings from valid uploads."""
    uploads = _read_table(args.uploads, schemas.READING_UPLOADS)
    return publishing.publish_uploads(
        _open_lake(args), _build_topic(args), uploads
    ).events


@command("lake", *TOPIC_ARGS, *DATE_RANGE_ARGS)
def republish(args: Namespace) -> int:
    """Publish stored readings to another topic to backfill a new consumer."""
    if not args.topic:
        raise InvalidArgument(
            "name a --topic; the lake's own would store every reading twice"
        )
    readings_df = (
        _open_lake(args)
        .table(schemas.READINGS)
        .read(DayRange.from_iso(args.start, args.end))
    )
    return publishing.republish(_build_topic(args), readings_df)


@command(
    "stream",
    "lake",
    *TOPIC_ARGS,
    "--progress",
    *MICRO_BATCH_ARGS,
    "--accept-stragglers",
)
def consume(args: Namespace) -> int:
    """Run one of the streaming jobs on the topic."""
    lake = _open_lake(args)
    topic = _build_topic(args, args.batch_bytes, args.batch_messages)
    checkpoint_dir = args.progress or lake.progress(args.stream)
    consumer = Consumer(topic, checkpoint_dir, args.every, args.accept_stragglers)
    return STREAMS[args.stream](consumer, lake)


@command("lake", *DATE_RANGE_ARGS)
def roll_up(args: Namespace) -> rollup.RollupReport:
    """Recompute and verify the daily rollup. This is the nightly job."""
    return rollup.refresh_rollup(
        _open_lake(args), DayRange.from_iso(args.start, args.end)
    )


@command("lake")
def roll_up_new(args: Namespace) -> None:
    """Incrementally recompute the meter-days affected by newly ingested readings."""
    rollup.refresh_newly_ingested(_open_lake(args))


@command("lake", *DATE_RANGE_ARGS)
def resample(args: Namespace) -> int:
    """Recompute the quarter-hour table."""
    lake = _open_lake(args)
    readings_df = lake.table(schemas.READINGS).read(
        DayRange.from_iso(args.start, args.end)
    )
    return rollup.resample_quarter_hours(lake, readings_df)


@command("lake")
def build_hourly_energy(args: Namespace) -> int:
    """Recompute the gap-filled hourly energy table."""
    return hourly_energy.build_hourly_energy(_open_lake(args))


@command("lake", "files", "requests", *TOPIC_ARGS)
def run_all(args: Namespace) -> end_to_end.StageCounts:
    """Run the load, replay, ingest and rollup stages end to end."""
    requests = _read_table(args.requests, schemas.REPLAY_REQUESTS)
    return end_to_end.run_all_stages(
        _open_lake(args), _build_topic(args), args.files, requests
    )


@command("lake", "requests")
def serve(args: Namespace) -> None:
    """Process a table of analysis requests, writing a report per request type and a status log."""
    serve_all(_open_lake(args), _read_table(args.requests, schemas.ANALYSIS_REQUESTS))


@command("lake", "entity", "id")
def get(args: Namespace) -> str:
    """Show one meter, reading or consumption record as JSON."""
    spec = ENTITIES[args.entity]
    row = (
        _open_lake(args).table(spec).read().filter(col(spec.serial) == args.id).first()
    )
    if row is None:
        raise NothingFound(f"there is no {args.entity} {args.id}")
    return json.dumps(row.asDict(), default=str)


@command("lake", "target", *DATE_RANGE_ARGS, "--meter-id")
def export(args: Namespace) -> None:
    """Export all readings in a date range, ordered by timestamp."""
    table = _open_lake(args).table(schemas.READINGS)
    day_range = DayRange.from_iso(args.start, args.end)
    readings.export_readings(table, args.target, day_range, args.meter_id)


@command("lake", "requests", "--batch")
def change_meters(args: Namespace) -> None:
    """Apply a log of register, rename and delete requests to the registry."""
    requests = _read_table(args.requests, schemas.METER_REQUESTS)
    registry.apply_meter_requests(_open_lake(args), requests, _build_batch(args))


@command("lake", "requests")
def delete_meters(args: Namespace) -> None:
    """Delete meters and cascade the delete to their readings."""
    lake = _open_lake(args)
    requests = _read_table(args.requests, schemas.METER_REQUESTS)
    report = lake.save_report("meter_deletions", registry.delete_meters(lake, requests))
    if (
        orphan_count := report.filter("status != 'kept'")
        .agg(F.sum("readings_left"))
        .first()[0]
    ):
        raise CleanupFailed(f"{orphan_count} readings of the deleted meters are left")


@command("lake", "requests")
def erase_meters(args: Namespace) -> None:
    """Erase meters and all data they sent up to the request, including unconsumed messages."""
    erasure.erase_meters(
        _open_lake(args), _read_table(args.requests, schemas.METER_REQUESTS)
    )


@command("lake", "cutoff")
def archive(args: Namespace) -> retention.RetentionReport:
    """Archive readings before the cutoff date, retaining their daily aggregates."""
    return retention.archive_readings(_open_lake(args), args.cutoff)


@command("lake", "requests")
def repair_rollup(args: Namespace) -> None:
    """Update the rollup to exclude readings that are pending deletion."""
    rollup.repair_for_deletes(
        _open_lake(args), _read_table(args.requests, schemas.READING_REQUESTS)
    )


@command("lake", "requests")
def delete_readings(args: Namespace) -> None:
    """Delete readings by id or by meter."""
    lake = _open_lake(args)
    requests = _read_table(args.requests, schemas.READING_REQUESTS)
    lake.save_report("reading_deletions", readings.delete_readings(lake, requests))


@command("lake")
def purge_readings(args: Namespace) -> int:
    """Delete all readings and keep the rollup."""
    return readings.purge_readings(_open_lake(args))


@command("lake")
def deduplicate(args: Namespace) -> None:
    """Deduplicate readings by meter and timestamp."""
    readings.deduplicate_readings(_open_lake(args))


@command("lake", "table")
def compact(args: Namespace) -> int:
    """Compact a table's daily partitions that appends have fragmented into many files."""
    return _open_lake(args).table(TABLES[args.table]).compact()


@command("lake", "table")
def sort_by_day(args: Namespace) -> int:
    """Rewrite a table that was adopted in place into daily partitions."""
    return _open_lake(args).table(TABLES[args.table]).sort_by_day()


@command("lake", "table")
def obsolete(args: Namespace) -> str:
    """List the directories that a table no longer references, without deleting them."""
    return "\n".join(_open_lake(args).table(TABLES[args.table]).obsolete_folders())


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = ArgumentParser(
        prog="meterlake", description="Jobs for electricity meter data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        result = handler(args)
    except (MeterlakeError, AnalysisException, StreamingQueryException) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        print(result)
    return 0
