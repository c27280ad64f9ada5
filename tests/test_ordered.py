from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from meterlake.errors import InvalidArgument
from meterlake.operators import ordered
from meterlake.operators.ordered import OrderedGroups, with_row_number
from meterlake.operators.pages import get_page
from meterlake.schemas import TableSpec
from tests.building import make_df, collect_tuples

ROWS = TableSpec(
    "rows", {"id": "bigint", "key": "string", "at": "bigint", "value": "bigint"}
)


def test_running_aggregates_are_exact_across_blocks(spark, as_if_large):
    rng = Random(5)
    rows = [
        (
            n,
            rng.choice("hhhhhiiijkl"),
            rng.randrange(4),
            rng.choice([n % 17] + [None] * 25),
        )
        for n in range(600)
    ]
    df = make_df(spark, ROWS, rows)
    groups = OrderedGroups.of(df, ["key"], ["at", "id"])
    assert len(groups.cuts) > 10
    aggregate_names = (
        "sum_before",
        "sum_after",
        "max_before",
        "min_after",
        "nearest_before",
        "nearest_after",
    )
    result = groups.running(
        df, **{name: getattr(ordered, name)(col("value")) for name in aggregate_names}
    )

    non_null_rows = sorted(
        (ts, n, key, value) for n, key, ts, value in rows if value is not None
    )
    expected = []
    for n, key, ts, _ in rows:
        preceding = [
            row[3] for row in non_null_rows if row[2] == key and row[:2] < (ts, n)
        ]
        following = [
            row[3] for row in non_null_rows if row[2] == key and row[:2] > (ts, n)
        ]
        extremes = max(preceding, default=None), min(following, default=None)
        nearest = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        expected.append((n, sum(preceding), sum(following), *extremes, *nearest))
    assert collect_tuples(result, "id", *aggregate_names) == expected


def test_hot_key_with_equal_timestamps_is_split_into_blocks(spark):
    row_count, id_col = 1_200_000, col("id")
    key = when(id_col % 3 == 0, -1).otherwise(id_col % 5000)
    df = spark.range(row_count).select("id", key.alias("key"), lit(0).alias("at"))
    groups = OrderedGroups.of(df, ["key"], ["at", "id"])
    block_sizes = groups.with_block(df, "block").groupBy("key", "block").count()
    assert block_sizes.agg(F.max("count")).first()[0] < row_count / 16
    assert len({boundary[0] for boundary in groups.cuts}) == 1


def test_query_planning_scales_to_many_block_boundaries(spark, as_if_large, configure):
    df = spark.range(30_000).withColumn("key", col("id") >= 0)
    configure("spark.sql.shuffle.partitions", 2_500)
    groups = OrderedGroups.of(df, ["key"], ["id"])
    configure("spark.sql.shuffle.partitions", 8)
    assert len(groups.cuts) > 2**13
    assert groups.numbered(df, "position").filter("position = id + 1").count() == 30_000


def test_global_row_numbers_are_consecutive(spark, as_if_large):
    numbered_df = with_row_number(spark.range(0, -1500, -3), [], ["id"], "position")
    assert [position for _, position in collect_tuples(numbered_df)] == list(
        range(1, 501)
    )


def test_pagination_has_no_overlaps_or_gaps(spark):
    pages = [
        get_page(spark.range(5), ["id"], 2, offset).collect() for offset in (0, 2, 4, 6)
    ]
    assert [[row.id for row in page] for page in pages] == [[0, 1], [2, 3], [4], []]


def test_pagination_handles_large_offset(spark):
    page = get_page(spark.range(300_000), ["id"], limit=2, offset=250_000)
    assert [row.id for row in page.collect()] == [250_000, 250_001]


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (100_001, 0), (1, -1)])
def test_pagination_rejects_invalid_limit_or_offset(spark, limit, offset):
    with pytest.raises(InvalidArgument):
        get_page(spark.range(5), ["id"], limit, offset)
