"""Tests for event decoding and encoding. All messages, including corrupted ones, are synthetic."""

import json
import math
import re
from datetime import datetime
from decimal import Decimal
from random import Random

from pyspark.sql.functions import array_size

from meterlake.operators.events import (
    EVENT_KEYS,
    decode_messages,
    decode_uploads,
    message_value,
)
from meterlake.schemas import EVENT_TYPES, READING_MESSAGES, READING_UPLOADS, READINGS
from tests.building import compact, to_event, make_df, make_reading, collect_tuples

VALID_EVENT_JSON = compact(
    to_event(
        make_reading(17, "2007-01-01T08:30:00.250000", 1.5, 240.0, (0.0, 1.0, 17.0))
    )
)
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d(:?\d\d)?)?"
)


def reference_decode(text):
    """Decode a message with Python's JSON parser, returning a reading or (reason, bad_field)."""

    def reject(value):
        raise ValueError(value)

    def parse_field(key, value):
        if key == "timestamp":
            return datetime.fromisoformat(TIMESTAMP_PATTERN.fullmatch(value)[1])
        number = Decimal(NUMBER_PATTERN.fullmatch(str(value).strip())[0])
        if key != "meter_id":
            return float(number)
        return (
            int(number)
            if abs(number) < 2**63 and number == int(number)
            else reject(number)
        )

    try:
        fields = json.loads(text, parse_constant=reject, parse_float=Decimal)
    except (TypeError, ValueError):
        fields = None
    if not isinstance(fields, dict):
        return "not_object", None
    if missing := [key for key in EVENT_KEYS.values() if fields.get(key) is None]:
        return "missing_field", missing[0]
    values = []
    for key in EVENT_KEYS.values():
        try:
            values.append(parse_field(key, fields[key]))
        except (TypeError, ValueError):
            return "bad_value", key
    return tuple(values)


def assert_decoding_matches_reference(spark, payloads):
    messages = make_df(
        spark, READING_MESSAGES, [{"msg_value": payload} for payload in payloads]
    )
    for row in decode_messages(messages).collect():
        actual = (
            (row.reason, row.bad_field)
            if row.reason
            else tuple(row[name] for name in EVENT_TYPES)
        )
        assert actual == reference_decode(row.msg_value), row.msg_value


def test_decoding_matches_reference_on_edge_cases(spark):
    payloads = [
        *(
            VALID_EVENT_JSON,
            f" {VALID_EVENT_JSON}\n",
            VALID_EVENT_JSON * 2,
            f"{VALID_EVENT_JSON},{VALID_EVENT_JSON}",
            f"[{VALID_EVENT_JSON}]",
            f"{VALID_EVENT_JSON}]",
            f"{VALID_EVENT_JSON} x",
        ),
        *(None, "", "null", '""', "7", "{}", "not json at all", '{"meter_id": 1}'),
        VALID_EVENT_JSON + ',{"_seal":"1"}]',
        VALID_EVENT_JSON.replace("}", ",}"),
        VALID_EVENT_JSON.replace("}", ',"meter_id":18}'),
        VALID_EVENT_JSON.replace("}", ',"meter_id":null}'),
        VALID_EVENT_JSON.replace(
            "}", ',"more":{"voltage":null,"k":1,"k":"%s"}}' % ("x" * 20_000)
        ),
        VALID_EVENT_JSON.replace("voltage", "Voltage"),
        VALID_EVENT_JSON.replace("voltage", "volt" + "\\" + "u0061ge"),
        *(
            VALID_EVENT_JSON.replace("1.5", value)
            for value in ("NaN", "-Infinity", "01.5", "+1.5", "1.", '" 1.5"')
        ),
        *(
            VALID_EVENT_JSON.replace("1.5", value)
            for value in ('{"k":1,"k":2}', "true", '"1.5\t"', "15e-1")
        ),
        *(
            VALID_EVENT_JSON.replace(":17,", f":{id_},")
            for id_ in ('"17"', "17.0", "17.5", -3, 2**63 - 1, 2**63)
        ),
        *(
            VALID_EVENT_JSON.replace(":17,", f":{id_},")
            for id_ in (
                f"{2**53 + 1}.0",
                f"{2**63 - 1}.0",
                "17.0000000000000001",
                "1.7e1",
                "true",
            )
        ),
        *(
            VALID_EVENT_JSON.replace(".250000", suffix)
            for suffix in ("Z", ".1234567", "+05:30", ".", " ")
        ),
        *(
            VALID_EVENT_JSON.replace("08:30:00", time)
            for time in ("24:00:00", "08:30:60", "8:30:00")
        ),
    ]
    assert_decoding_matches_reference(spark, payloads)


def test_decoding_matches_reference_on_fuzzed_messages(spark):
    rng = Random(3)

    def mutate(text):
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text))
            replacement = rng.choice(["", *'0123456789 .,:-+e"{}[]\\/Z'])
            text = text[:index] + replacement + text[index + rng.randint(0, 2) :]
        return text

    assert_decoding_matches_reference(
        spark, {mutate(VALID_EVENT_JSON) for _ in range(6000)}
    )


def test_round_trip_preserves_numeric_and_timestamp_precision(spark):
    rng = Random(4)
    powers = [
        0.1 + 0.2,
        1e-9,
        1e7,
        -0.0,
        math.pi,
        *(rng.uniform(-9, 9) for _ in range(200)),
    ]
    rows = [
        make_reading(
            rng.getrandbits(63), datetime(2007, 3, 11, 2, 30, 0, n * 4001), power
        )
        for n, power in enumerate(powers)
    ]
    readings = make_df(spark, READINGS, rows)
    messages = readings.select(message_value().alias("msg_value"))
    assert collect_tuples(decode_messages(messages), *EVENT_TYPES) == collect_tuples(
        readings, *EVENT_TYPES
    )
    assert list(json.loads(messages.first().msg_value)) == list(EVENT_KEYS.values())


def test_upload_is_accepted_or_rejected_atomically(spark):
    cases = {
        VALID_EVENT_JSON: (None, None, 1),
        f"[{VALID_EVENT_JSON}, {VALID_EVENT_JSON}]": (None, None, 2),
        f"[{','.join([VALID_EVENT_JSON] * 3000)}]": (None, None, 3000),
        "[ ]": (None, None, 0),
        f"[{VALID_EVENT_JSON}, null]": ("bad_item", 2, 2),
        f"[{{}}, {VALID_EVENT_JSON}]": ("bad_item", 1, 2),
        f"[{VALID_EVENT_JSON},]": ("not_events", None, None),
        f"[[{VALID_EVENT_JSON}]]": ("not_events", None, None),
        f"[{VALID_EVENT_JSON}] [{VALID_EVENT_JSON}]": ("not_events", None, None),
        f"{VALID_EVENT_JSON},{VALID_EVENT_JSON}": ("not_events", None, None),
        None: ("not_events", None, None),
    }
    decoded_df = decode_uploads(
        make_df(spark, READING_UPLOADS, [{"body": body} for body in cases])
    )
    actual = collect_tuples(
        decoded_df.withColumn("n", array_size("readings")),
        "upload_id",
        "reason",
        "bad_item",
        "n",
    )
    assert [row[1:] for row in actual] == list(cases.values())
