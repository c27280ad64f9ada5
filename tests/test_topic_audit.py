"""Tests for reconciling the topic against the store."""

from datetime import timedelta

import pytest

from meterlake.operators.joins import split_hot_keys
from meterlake.schemas import READINGS
from meterlake.session import TASK_ROWS
from tests.building import NEW_YEAR, compact, collect_tuples

LATER = NEW_YEAR + timedelta(microseconds=1)


def test_split_hot_keys_isolates_all_hot_rows_including_null_keys(spark, configure):
    configure(TASK_ROWS.key, 1000)
    key_expr = "CASE WHEN id < 2000 THEN -1 WHEN id >= 4000 THEN id DIV 2 END AS key"
    non_hot_df, hot_df = split_hot_keys(
        spark.range(10_000).selectExpr("id", key_expr), ["key"]
    )
    assert collect_tuples(hot_df.groupBy("key").count()) == [(None, 2000), (-1, 2000)]
    assert collect_tuples(non_hot_df, "id") == [(id_,) for id_ in range(4000, 10_000)]
