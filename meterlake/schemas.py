"""Table definitions for the platform: schemas, keys and date partitioning columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

POWER = "global_active_power"
# Sub-meter column for each consumption category. Values are in Wh per minute.
SUB_METERS = {
    "kitchen": "sub_metering_1",
    "laundry": "sub_metering_2",
    "water_heater_ac": "sub_metering_3",
}
READING_MEASURES = (POWER, "voltage", *SUB_METERS.values())
RECORD_MEASURES = (
    POWER,
    "global_reactive_power",
    "voltage",
    "global_intensity",
    *SUB_METERS.values(),
)
ENERGY_COLUMNS = tuple(f"{category}_wh" for category in SUB_METERS)

# Maps consumption record columns to their field names in CSV headers and change requests.
RECORD_FIELDS = {
    "rec_date": "Date",
    "rec_time": "Time",
    **{measure: measure.capitalize() for measure in RECORD_MEASURES},
}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``key`` is the primary key, ``day`` is the date or timestamp column used to partition the table
    by day, ``sort`` is the sort order within a partition's files, and ``serial`` is the ID column
    whose values the platform generates.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    day: str | None = None
    sort: tuple[str, ...] = ()
    serial: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ddl(self.types)


def ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def double_columns(*names: str) -> dict[str, str]:
    """Return schema entries for columns of type double."""
    return dict.fromkeys(names, "double")


EVENT_TYPES = {
    "meter_id": "bigint",
    "reading_ts": "timestamp_ntz",
    **double_columns(*READING_MEASURES),
}
READING_COLUMNS = ("reading_id", *EVENT_TYPES)
TIME_ORDER = ("reading_ts", "reading_id")

METERS = TableSpec(
    "meters",
    {"meter_id": "bigint", "meter_name": "string", "created_at": "timestamp_ntz"},
    key=("meter_id",),
    serial="meter_id",
)
# Source message metadata; null for readings that were not ingested from the topic.
MESSAGE_ORIGIN = {"message_id": "bigint", "produced_at": "timestamp_ntz"}
READINGS = TableSpec(
    "readings",
    {"reading_id": "bigint", **EVENT_TYPES, **MESSAGE_ORIGIN},
    key=("reading_id",),
    day="reading_ts",
    sort=("meter_id", "reading_ts"),
    serial="reading_id",
)
ANALYTICS_DAILY = TableSpec(
    "analytics_daily",
    {
        "meter_id": "bigint",
        "reading_day": "date",
        **double_columns("avg_power", "peak_power", *ENERGY_COLUMNS),
        "samples": "bigint",
        "computed_at": "timestamp_ntz",
    },
    key=("meter_id", "reading_day"),
    day="reading_day",
    sort=("meter_id",),
)
CONSUMPTION = TableSpec(
    "consumption",
    {
        "record_id": "bigint",
        "dataset_id": "bigint",
        "rec_date": "date",
        "rec_time": "string",
        **double_columns(*RECORD_MEASURES),
    },
    key=("record_id",),
    day="rec_date",
    sort=("dataset_id", "record_id"),
    serial="record_id",
)

READING_MESSAGES = TableSpec(
    "reading_messages",
    {
        "message_id": "bigint",
        "topic_partition": "int",
        "msg_key": "string",
        "msg_value": "string",
        "produced_at": "timestamp_ntz",
    },
)
MESSAGE_REJECTS = TableSpec(
    "message_rejects",
    {
        "message_id": "bigint",
        "topic_partition": "int",
        "msg_key": "string",
        "msg_value": "string",
        "reason": "string",
        "bad_field": "string",
    },
    key=("message_id",),
)
READING_UPLOADS = TableSpec(
    "reading_uploads",
    {"upload_id": "bigint", "body": "string", "received_at": "timestamp_ntz"},
)
DATASET_LINES = TableSpec(
    "dataset_lines",
    {"dataset_id": "bigint", "line_no": "bigint", "line_text": "string"},
)
REPLAY_REQUESTS = TableSpec(
    "replay_requests",
    {
        "request_id": "bigint",
        "meter_id": "bigint",
        "dataset_id": "bigint",
        "start_date": "string",
        "end_date": "string",
    },
)
ANALYSIS_REQUESTS = TableSpec(
    "analysis_requests",
    {
        "request_id": "bigint",
        "kind": "string",
        "meter_id": "bigint",
        "start_date": "string",
        "end_date": "string",
        "page_limit": "int",
        "page_offset": "int",
    },
)
READING_REQUESTS = TableSpec(
    "reading_requests",
    {
        "request_id": "bigint",
        "op": "string",
        "reading_id": "bigint",
        "meter_id": "bigint",
    },
)
METER_REQUESTS = TableSpec(
    "meter_requests",
    {
        "request_id": "bigint",
        "op": "string",
        "meter_id": "bigint",
        "meter_name": "string",
        "requested_at": "timestamp_ntz",
    },
)
CONSUMPTION_REQUESTS = TableSpec(
    "consumption_requests",
    {
        "request_id": "bigint",
        "op": "string",
        "record_id": "bigint",
        "dataset_id": "bigint",
        "body": "string",
    },
)

STORED_TABLES = (METERS, READINGS, ANALYTICS_DAILY, CONSUMPTION)
INCOMING_TABLES = (
    READING_MESSAGES,
    READING_UPLOADS,
    DATASET_LINES,
    REPLAY_REQUESTS,
    ANALYSIS_REQUESTS,
    READING_REQUESTS,
    METER_REQUESTS,
    CONSUMPTION_REQUESTS,
)
