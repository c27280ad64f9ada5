"""Generate a small dataset with ties, duplicates, boundary values and malformed records.

All data is synthetic, including the deliberately corrupted strings. Keys are skewed: one meter,
one dataset and one name each account for about a third of their table.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from meterlake import schemas
from tests.building import (
    NEW_YEAR,
    compact,
    to_event,
    make_reading,
    make_rollup_row,
    write_table,
)

METER_IDS = (1, 1, 1, 1, 0, 2, 3, 4, 5, 9, -7, 2**53 + 1)
# Near the data window boundaries, a month end, the Unix epoch and a DST transition.
STARTS = (
    datetime(2006, 12, 31, 23, 30),
    datetime(2007, 1, 31, 23, 10),
    datetime(2007, 3, 11, 1, 45),
    datetime(2007, 6, 30, 22, 50),
    datetime(1969, 12, 31, 23, 20),
)
GAPS_IN_MINUTES = (0, 0, 1, 1, 1, 1, 1, 2, 15, 60, 90)
REQUEST_DATES = (
    *[
        "2007-01-01",
        "2007-1-31",
        "2007-02-01",
        "2007-3-11",
        "2007-06-30",
        "2007-07-01",
        "",
    ]
    * 3,
    *[
        None,
        None,
        "1969-12-31",
        " 2007-01-01",
        "2007-02-30",
        "1/1/07",
        "2007-01-01\n",
        "2007",
    ],
)
NAMES = (
    "hot",
    "hot",
    "hot",
    "a",
    "A",
    " a\t",
    "b",
    "\xa0c",
    "d",
    "",
    " ",
    None,
    "x" * 101,
)
HEADER = list(schemas.RECORD_FIELDS.values())
NUMBER_TEXTS = (
    "1.5",
    "0",
    "-.5",
    "2.5e0",
    " 7 ",
    "+3.",
    "?",
    "",
    "NaN",
    "2.5d",
    '"1,25"',
    '"4"',
)
TIME_TEXTS = (
    "7:05:00",
    " 07:05:00",
    "02:30:00",
    "23:59:59",
    "0:0:1",
    "12:00:00",
    "24:00:00",
    "noon",
)


def _make_reading_sequences(rng: Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        meter_id = rng.choice(METER_IDS)
        ts = rng.choice(STARTS)
        repeat_probability = rng.choice((0.0, 0.5, 0.97))
        values = None
        for _ in range(rng.randint(1, 45)):
            ts += timedelta(minutes=rng.choice(GAPS_IN_MINUTES))
            if values is None or rng.random() >= repeat_probability:
                values = (
                    rng.choice(
                        (0.5, 1.0, 2.00005, -0.25, 0.0, round(rng.uniform(0, 5), 3))
                    ),
                    rng.choice((0.0, 200.0, 206.5, 207.0, 230.0, 241.5, 253.0, 260.0)),
                    [rng.choice((0.0, 0.0, 4.99995, 5.0, 17.0)) for _ in range(3)],
                )
                if rng.random() < 0.08:
                    values = (0.0, 0.0, [0.0] * 3)
            jitter = timedelta(microseconds=rng.choice((0,) * 12 + (1, -1)))
            rows.append(make_reading(meter_id, ts + jitter, *values))
    return rows


def _make_readings(rng: Random) -> list[dict]:
    rows = _make_reading_sequences(rng, 50)
    rows += [
        make_reading(1, STARTS[1], rng.choice((1.0, 2.0)), 200.0) for _ in range(150)
    ]
    rows += [
        make_reading(6, STARTS[2] + timedelta(minutes=n), n % 3 / 2, 230.0)
        for n in range(40)
    ]
    rows += [
        make_reading(7, NEW_YEAR + timedelta(hours=20 + n), 0.1, 230.0)
        for n in range(30)
    ]
    rng.shuffle(rows)
    return [{"reading_id": 3 * index, **row} for index, row in enumerate(rows)]


def _make_event_text(rng: Random, row: dict, spoil: float) -> str | None:
    fields = to_event(row)
    if rng.random() >= spoil:
        reformatted = {
            **fields,
            "meter_id": str(fields["meter_id"]),
            "timestamp": fields["timestamp"].replace("T", " ")
            + rng.choice(("Z", "+02:00")),
            "extra": {"meter_id": None, "note": "],{"},
        }
        return rng.choice(
            (compact(fields), compact(fields), json.dumps(reformatted, sort_keys=True))
        )
    name = rng.choice(list(fields))
    return rng.choice(
        (
            *(None, "", "null", "17", compact(fields)[:-9], compact(fields) + " tail"),
            compact(fields).replace('"', "'"),
            compact({key: value for key, value in fields.items() if key != name}),
            *(
                compact({**fields, name: bad_value})
                for bad_value in (None, True, "?", [1.0])
            ),
            compact({**fields, "timestamp": "2007-02-30T10:00:00"}),
            compact({**fields, "meter_id": 1.5}),
        )
    )


def _make_messages(rng: Random, stored_readings: list[dict]) -> list[tuple]:
    rows = _make_reading_sequences(rng, 22) + rng.sample(stored_readings, 60)
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return [
        (
            2 * index,
            row["meter_id"] % 3,
            rng.choice((str(row["meter_id"]),) * 6 + (None, f" {row['meter_id']}")),
            _make_event_text(rng, row, spoil=0.15),
            row["reading_ts"].replace(minute=0)
            + timedelta(hours=rng.choice((-1, 1, 2, 3, 4))),
        )
        for index, row in enumerate(rows)
    ]


def _make_uploads(rng: Random) -> list[dict]:
    bodies = ["[]", " [ ] ", "[null]", "[[]]", "{}", "[1]", None, "[", "[{}] []"]
    for _ in range(25):
        payloads = [
            _make_event_text(rng, row, 0.1) or "null"
            for row in _make_reading_sequences(rng, 1)[:4]
        ]
        bodies.append(
            rng.choice((payloads[0], f" [{', '.join(payloads)}]\n", ",".join(payloads)))
        )
    return [{"body": body, "received_at": NEW_YEAR} for body in bodies]


def _make_csv_lines(rng: Random, header: list[str], count: int) -> list[str]:
    choices = {
        "Date": ("1/1/07", " 2007-1-31", "11/03/2007", '"31/12/69"'),
        "Time": TIME_TEXTS,
    }
    lines = [
        ",".join(
            rng.choice(choices.get(name.strip('"'), NUMBER_TEXTS)) for name in header
        )
        for _ in range(count)
    ]
    return [",".join(header), *lines]


def _make_dataset_lines(rng: Random) -> list[tuple]:
    files = [
        [
            "",
            "  ",
            *_make_csv_lines(rng, ["INDEX", *rng.sample(HEADER, 9), "Date"], 60),
            " ",
        ],
        [
            *_make_csv_lines(rng, [f'"{name}"' for name in HEADER], 20),
            "",
            "1/1/07,1:2:3",
        ],
        [
            *_make_csv_lines(rng, HEADER, 5),
            '1/1/07,"say ""hi"", ok",1',
            '1/1/07,"open,1,2',
        ],
        [
            *_make_csv_lines(rng, HEADER, 9),
            "31/2/07,1:2:3",
            "1/1/07,?",
            "1/1/07",
            "1/1/07," + "x" * 21,
        ],
        [*_make_csv_lines(rng, HEADER, 9), "1/1/07,1:2:3,1,2,3,4,5,6,7,"],
        _make_csv_lines(rng, ["date", *HEADER[1:-1]], 9),
        _make_csv_lines(rng, HEADER, 0),
        ["", " "],
    ]
    return [
        (dataset_id, line_no, text)
        for dataset_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]


def _make_consumption_rows(rng: Random) -> list[tuple]:
    days = [start.date() for start in STARTS] + [date(2007, 1, 1), date(2007, 1, 11)]
    rows = []
    for index in range(300):
        null_probability = rng.choice((0, 0, 0.3, 1))
        measures = [
            None if rng.random() < null_probability else rng.choice((0.0, 1.5, 3.25))
            for _ in range(7)
        ]
        dataset_id = rng.choice((1, 1, 2, 4, 6, 20))
        rows.append(
            (
                5 + 2 * index,
                dataset_id,
                rng.choice(days),
                rng.choice(TIME_TEXTS),
                *measures,
            )
        )
    return rows


def _make_change_body(rng: Random) -> str | None:
    options_by_field = {
        "Date": ("2/1/07", " 2007-3-11 ", "31/12/69") * 4 + ("soon", None, 20070101),
        "Time": ("1:2:3", "", "noon") * 4 + ("x" * 21, None, 12),
        **dict.fromkeys(HEADER[2:], (1.5, 2, "3.5", None) * 9 + ("?", False, [1])),
        "voltage": ("ignored",),
    }
    fields = {
        name: rng.choice(options)
        for name, options in options_by_field.items()
        if rng.random() < 0.7
    }
    return rng.choice(
        (json.dumps(fields),) * 12 + ("{}", "[]", None, json.dumps(fields)[:-1])
    )


def _make_rollup_rows(rng: Random) -> list[tuple]:
    rows = []
    for meter_id in (0, 1, 2, 3, 8):
        baseline = 1.0
        for offset in range(75 if meter_id else 5):
            baseline = rng.choice((baseline,) * 25 + (0.5, 4.0))
            power = (
                1.25
                if meter_id == 3
                else rng.choice((baseline + rng.random() / 5,) * 20 + (0, 30))
            )
            if rng.random() < 0.85 and not 30 <= offset < 39:
                day = date(2006, 12, 29) + timedelta(offset)
                rows.append(
                    make_rollup_row(meter_id, day, power, 0 if meter_id == 8 else 24)
                )
    return rows


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all tables to ``data_dir`` and return its path."""
    rng = Random(seed)
    readings = _make_readings(rng)

    def make_requests(count: int, **columns: tuple | range) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in columns.items()}
            for _ in range(count)
        ]

    dates = {"start_date": REQUEST_DATES, "end_date": REQUEST_DATES}
    changes = make_requests(
        160,
        op=("insert", "patch", "patch", "patch", "delete", "PATCH"),
        record_id=(5, 5, 5, 5, None, *range(6, 40)),
        dataset_id=(1, 2, 3, 4, None),
    )
    tables = {
        "readings": readings,
        "analytics_daily": _make_rollup_rows(rng),
        "reading_messages": _make_messages(rng, readings),
        "reading_uploads": _make_uploads(rng),
        "dataset_lines": _make_dataset_lines(rng),
        "consumption": _make_consumption_rows(rng),
        "consumption_requests": [
            {**change, "body": _make_change_body(rng)} for change in changes
        ],
        "meters": [
            (meter_id, name, NEW_YEAR + timedelta(microseconds=meter_id * 1500))
            for meter_id, name in zip(
                (0, 1, 2, 3, 7, 50), ("a", "b", "e", "f", "g", "h")
            )
        ],
        "replay_requests": make_requests(
            40, meter_id=METER_IDS, dataset_id=(1, 1, 2, 3, 4, 99), **dates
        ),
        "analysis_requests": make_requests(
            400,
            kind=(
                "averages",
                "peaks",
                "categories",
                "daily",
                "readings",
                "readings",
                "Daily",
            ),
            meter_id=(*METER_IDS, None, None, 7, 404),
            page_limit=(None, 1, 7, 40, 40, 100_000, 0, 100_001),
            page_offset=(None, 0, 3, 50, 200, -1, 2**31 - 1),
            **dates,
        ),
        "reading_requests": make_requests(
            150,
            op=("fetch", "delete") * 12 + ("delete_by_meter", "drop"),
            reading_id=(None, *range(0, 240, 3), 1, 2),
            meter_id=(None, 0, 2, 404),
        ),
        "meter_requests": make_requests(
            60,
            op=("register", "rename") * 6 + ("delete", "merge"),
            meter_id=(*METER_IDS, None),
            meter_name=NAMES,
            requested_at=STARTS,
        ),
    }
    for spec in (*schemas.STORED_TABLES, *schemas.INCOMING_TABLES):
        write_table(data_dir, spec, tables[spec.name])
    return str(data_dir)
