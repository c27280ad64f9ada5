"""Strict JSON parsing that accepts exactly one well-formed value.

``from_json`` stops after the first value and ignores trailing content. To detect trailing content,
the text is wrapped in an array that ends with a sentinel object containing a hash of the text. The
parser only reaches the sentinel if the text is one complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from meterlake.functions.once import with_value

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SPACE = r"[ \t\n\r]*+"
_ARRAY = rf"(?s)\A{_SPACE}\[(.*)\]{_SPACE}\z"
_EMPTY_ARRAY = rf"\A{_SPACE}\[{_SPACE}\]{_SPACE}\z"
_SENTINEL_FIELD = "_seal"


def _parse_object_list(content: Column, fields: str, allow_many: Column) -> Column:
    """Parse comma-separated JSON objects or nulls. Return null for any other content."""
    checksum = xxhash64(content).cast("string")
    wrapped = concat(
        lit("["), content, lit(f',{{"{_SENTINEL_FIELD}":"'), checksum, lit('"}]')
    )
    parsed = from_json(
        wrapped, f"array<struct<{fields}, {_SENTINEL_FIELD} string>>", _OPTIONS
    )

    def validate_and_strip_sentinel(items: Column) -> Column:
        count = size(items) - 1
        is_valid = (get(items, count)[_SENTINEL_FIELD] == checksum) & (
            allow_many | (count == 1)
        )
        return when(is_valid, F.slice(items, 1, count))

    return with_value(parsed, validate_and_strip_sentinel)


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse a single JSON object into a struct with ``fields``. Return null for any other input.

    Keys are case-sensitive, unknown keys are ignored, and duplicate keys take the last value.
    """
    return _parse_object_list(text, fields, lit(False))[0]


def parse_json_objects(text: Column, fields: str) -> Column:
    """Parse a JSON object or an array of objects into an array of structs.

    A JSON null in place of an object is kept as a null element. Any other input returns null.
    """
    is_array = text.rlike(_ARRAY)
    content = when(is_array, regexp_extract(text, _ARRAY, 1)).otherwise(text)
    return when(text.rlike(_EMPTY_ARRAY), array()).otherwise(
        _parse_object_list(content, fields, is_array)
    )
