"""Encode and decode reading events: JSON objects with a meter id, a timestamp and five measures.

All seven fields are required and non-nullable. Numeric values may be JSON numbers or strings,
unknown keys are ignored, and any time zone on the timestamp is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    replace,
    schema_of_variant,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from meterlake.functions.dates import ISO_TIMESTAMP, iso_timestamp
from meterlake.functions.once import select_without_inlining, with_value
from meterlake.functions.strict_json import parse_json_object, parse_json_objects
from meterlake.functions.text import number, whole_number
from meterlake.schemas import EVENT_TYPES, READING_MEASURES, ddl

# Maps each reading column to its JSON key in the event.
EVENT_KEYS = {
    "meter_id": "meter_id",
    "reading_ts": "timestamp",
    **{measure: measure for measure in READING_MEASURES},
}
# A JSON number read as a string is converted via double. A variant preserves full precision.
_TEXT_FIELDS = ddl(
    {**dict.fromkeys(EVENT_KEYS.values(), "string"), "meter_id": "variant"}
)
_FIELD_PARSERS = {
    "meter_id": whole_number,
    "reading_ts": iso_timestamp,
    **dict.fromkeys(READING_MEASURES, number),
}

# Fast path: nearly all events are "plain" (exactly the seven fields, in order, numbers unquoted).
# One regex validates these several times faster than parsing the JSON and checking each field.
_PLAIN_VALUE_PATTERNS = {
    "meter_id": "(?:0|[1-9][0-9]{0,17})",
    "timestamp": f'"{ISO_TIMESTAMP}"',
    **dict.fromkeys(READING_MEASURES, r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+"),
}
_PLAIN_MEMBERS_PATTERN = ", ?".join(
    f'"{key}": ?{value}' for key, value in _PLAIN_VALUE_PATTERNS.items()
)


def message_key() -> Column:
    """Return a reading's message key: its meter id as a decimal string."""
    return col("meter_id").cast("string")


def message_value() -> Column:
    """Serialise a reading as a JSON event, preserving full numeric and microsecond precision."""
    fields = {name: col(name) for name in EVENT_KEYS}
    fields["reading_ts"] = replace(col("reading_ts").cast("string"), lit(" "), lit("T"))
    return to_json(
        struct(*[value.alias(EVENT_KEYS[name]) for name, value in fields.items()])
    )


def _named_struct(values: dict[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in values.items()])


def _first_null_field(values: Iterable[Column]) -> Column:
    """Return the key of the first null among an event's seven values."""
    return coalesce(
        *[when(v.isNull(), key) for key, v in zip(EVENT_KEYS.values(), values)]
    )


def _id_to_string(value: Column) -> Column:
    """Cast a variant to string. Exponent notation is a double, rejected if it may be inexact."""
    is_double = schema_of_variant(value) == "DOUBLE"
    is_inexact = is_double & (F.abs(value.try_cast("double")) >= 2**53)
    return when(is_inexact, "inexact").otherwise(value.cast("string"))


def _validate_event(parsed: Column) -> Column:
    """Convert a parsed object to a ``reading``, with ``reason`` and ``bad_field`` if invalid."""
    raw_values = {key: parsed[key] for key in EVENT_KEYS.values()}
    raw_values["meter_id"] = _id_to_string(raw_values["meter_id"])
    missing_field = _first_null_field(raw_values[key] for key in EVENT_KEYS.values())

    def build_result(reading: Column) -> Column:
        invalid_field = _first_null_field(reading[name] for name in EVENT_KEYS)
        reason = (
            when(parsed.isNull(), "not_object")
            .when(missing_field.isNotNull(), "missing_field")
            .when(invalid_field.isNotNull(), "bad_value")
        )
        bad_field = when(parsed.isNotNull(), coalesce(missing_field, invalid_field))
        return _named_struct(
            {"reading": reading, "reason": reason, "bad_field": bad_field}
        )

    typed = {
        name: parse(raw_values[EVENT_KEYS[name]])
        for name, parse in _FIELD_PARSERS.items()
    }
    return with_value(_named_struct(typed), build_result)


def _parse_plain_reading(members: Column) -> Column:
    """Parse a reading from the comma-separated members of a plain event."""
    fields = {
        name: substring_index(members[i], ":", -1) for i, name in enumerate(EVENT_KEYS)
    }
    fields["reading_ts"] = substring_index(substring_index(members[1], '"', 4), '"', -1)
    fields[READING_MEASURES[-1]] = substring_index(fields[READING_MEASURES[-1]], "}", 1)
    return _named_struct(
        {name: text.try_cast(EVENT_TYPES[name]) for name, text in fields.items()}
    )


@cache
def _decoding_steps() -> dict[str, Column]:
    """Return the decoding columns in dependency order. Cached because they are slow to build."""
    value = col("msg_value")
    members = col("_members")
    plain_reading = col("_plain")
    is_plain = value.rlike(rf"\A\{{{_PLAIN_MEMBERS_PATTERN}\}}\z")
    parsed = with_value(parse_json_object(value, _TEXT_FIELDS), _validate_event)
    return {
        "_members": when(is_plain, split(value, ",")),
        "_plain": when(members.isNotNull(), _parse_plain_reading(members)),
        "_parsed": when(plain_reading["reading_ts"].isNull(), parsed),
    }


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode ``msg_value`` into reading and error columns for a batch or streaming DataFrame.

    ``reason`` is null for a valid event. Otherwise it is the first of ``not_object``,
    ``missing_field`` and ``bad_value`` that applies, and ``bad_field`` is the first such field.
    """
    decoded = messages
    for name, expr in _decoding_steps().items():
        decoded = decoded.withColumn(name, expr)
    result_columns = {
        "reading": coalesce("_parsed.reading", "_plain"),
        "reason": col("_parsed.reason"),
        "bad_field": col("_parsed.bad_field"),
    }
    decoded = select_without_inlining(decoded, messages.columns, result_columns)
    return decoded.select(*messages.columns, "reading.*", "reason", "bad_field")


def is_valid() -> Column:
    """Return whether a decoded message contains a valid event."""
    return col("reason").isNull()


def decode_valid_events(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only those with a valid event."""
    return decode_messages(messages).filter(is_valid()).drop("reason", "bad_field")


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each ``body`` (one event or an array of events) into a ``readings`` array.

    Validation is all-or-nothing per upload. ``reason`` is null if the upload is accepted,
    ``not_events`` if it is not a JSON object or array of objects, and ``bad_item`` if any event is
    invalid. The ``bad_item`` column then holds the position of the first invalid event.
    """
    items = transform(parse_json_objects(col("body"), _TEXT_FIELDS), _validate_event)
    error_pos = array_position(
        transform("items.reason", lambda reason: reason.isNull()), False
    )
    reason = when(col("items").isNull(), "not_events").when(error_pos > 0, "bad_item")
    return select_without_inlining(uploads, ["upload_id"], {"items": items}).select(
        "upload_id",
        col("items.reading").alias("readings"),
        reason.alias("reason"),
        when(error_pos > 0, error_pos).alias("bad_item"),
    )
