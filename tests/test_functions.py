import csv
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from meterlake.days import DayRange
from meterlake.errors import InvalidArgument
from meterlake.functions import clock, dates, exact, text
from meterlake.schemas import TableSpec
from tests.building import apply_column_function, make_df


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_trimming_strips_only_unicode_whitespace(spark):
    cases = {
        "\t a  b\r\n": "a  b",
        "\N{NO-BREAK SPACE}a\N{IDEOGRAPHIC SPACE}\N{LINE SEPARATOR}\x85": "a",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        "  ": "",
        None: None,
    }
    assert_maps(spark, text.trimmed, cases)


def test_number_parsing(spark):
    valid = {"7": 7.0, "-.5": -0.5, "2.5e0": 2.5, " +3. ": 3.0, "1E-2": 0.01}
    invalid = dict.fromkeys(
        ["?", "NaN", "inf", "1,25", "2.5d", "1f", "0x10", "", ".", "1e", "1 2", None]
    )
    assert_maps(spark, text.number, valid | invalid)


def test_integer_parsing_preserves_64_bit_precision(spark):
    valid = {
        "17": 17,
        "17.0": 17,
        "1.7e1": 17,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(["17.5", str(2**63), "1e30", "1e999999999999", "m-17"])
    assert_maps(spark, text.whole_number, valid | invalid)


def test_csv_fields_match_standard_library(spark):
    rng = Random(1)
    lines = {"".join(rng.choices('ab ,,""', k=rng.randint(1, 12))) for _ in range(1500)}
    lines.add('"' + 'long ""text"", ' * 5000 + '",end')
    assert_maps(
        spark, text.csv_fields, {line: next(csv.reader([line])) for line in lines}
    )


def test_flexible_date_parsing(spark):
    valid = {
        "1/1/07": date(2007, 1, 1),
        "30/6/2007": date(2007, 6, 30),
        " 2007-1-5\t": date(2007, 1, 5),
        " 02/01/07 ": date(2007, 1, 2),
        "31/12/68": date(2068, 12, 31),
        "1/1/69": date(1969, 1, 1),
        "29/2/00": date(2000, 2, 29),
    }
    invalid = dict.fromkeys(
        ["31/2/2007", "1/13/07", "1/1/007", "2007/1/1", "2007-01-01 00:00", "", None]
    )
    assert_maps(spark, dates.flexible_date, valid | invalid)


def test_iso_date_rejects_surrounding_whitespace_and_invalid_dates(spark):
    invalid = dict.fromkeys(
        [" 2007-01-01", "2007-01-01\n", "2007-01", "0000-01-01", "2007-02-29"]
    )
    assert_maps(spark, dates.iso_date, {"2007-1-05": date(2007, 1, 5)} | invalid)


def test_time_parsing_ignores_session_timezone_dst_gap(spark):
    valid = {
        " 2:5:7 ": datetime(2007, 3, 11, 2, 5, 7),
        "23:59:59": datetime(2007, 3, 11, 23, 59, 59),
    }
    invalid = dict.fromkeys(["24:00:00", "1:60:00", "12:00", "12:00:00.5", "?"])
    day = clock.day_literal(date(2007, 3, 11))
    assert_maps(spark, lambda time: dates.combine_date_time(day, time), valid | invalid)


def test_timestamp_text_matches_python_isoformat(spark):
    timestamps = [
        datetime(2007, 3, 11, 2, 30, 0, micros) for micros in (0, 1, 500_000, 999_999)
    ]
    cases = {ts: ts.isoformat() for ts in timestamps}
    assert_maps(spark, dates.iso_timestamp_text, cases, "timestamp_ntz")


def test_slot_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    cases = {
        datetime(2007, 3, 11, 2, 15): datetime(2007, 3, 11, 2, 15),
        datetime(2007, 3, 11, 2, 14, 59, 999_999): datetime(2007, 3, 11, 2),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 45),
    }
    assert_maps(spark, lambda ts: clock.slot_start(ts, 15), cases, "timestamp_ntz")


def test_exact_means_match_decimal_arithmetic(spark):
    rng = Random(2)
    groups = [
        [2.00005],
        [-2.00005],
        [0.1] * 3,
        [0.1] * 7,
        [-1e-6],
        [999_999_999.999999] * 20_000,
    ]
    groups += [
        [round(rng.uniform(-3, 3), 4) for _ in range(2 + n % 3)] for n in range(300)
    ]
    spec = TableSpec("values", {"group": "bigint", "value": "double"})
    df = make_df(
        spark, spec, [(n, value) for n, values in enumerate(groups) for value in values]
    )
    total = exact.sum_millionths("value")
    count = F.count("*")
    means = df.groupBy("group").agg(
        exact.round_millionths(total, count).alias("mean"),
        exact.mean_sort_key(total, count).alias("rank"),
    )

    totals = [sum(Decimal(repr(value)) for value in values) for values in groups]
    order = sorted(
        range(len(groups)), key=lambda n: (Fraction(totals[n]) / len(groups[n]), n)
    )
    expected = [
        (
            n,
            float(
                (totals[n] / len(groups[n])).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            ),
        )
        for n in order
    ]
    assert [
        (row.group, row.mean) for row in means.orderBy("rank", "group").collect()
    ] == expected


def test_day_ranges_are_equal_across_date_formats():
    january = DayRange(date(2007, 1, 1), date(2007, 1, 31))
    assert DayRange.from_flexible("1/1/07", "31/1/2007") == january
    assert DayRange.from_flexible(" 2007-1-1", "2007-01-31") == january
    assert DayRange.from_flexible() == DayRange.from_iso("", None) == DayRange()


@pytest.mark.parametrize(
    "bounds", [("1/1/07", None), ("soon", "1/1/07"), ("2/1/07", "1/1/07")]
)
def test_flexible_day_range_rejects_partial_malformed_and_inverted_bounds(bounds):
    with pytest.raises(InvalidArgument):
        DayRange.from_flexible(*bounds)


def test_iso_day_range_rejects_non_iso_dates():
    with pytest.raises(InvalidArgument):
        DayRange.from_iso("1/1/07")
