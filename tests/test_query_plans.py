"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from meterlake.analytics.fleet import top_consumers_monthly
from meterlake.analytics.listings import consumption_page
from meterlake.analytics.usage import daily_averages
from meterlake.operators.events import decode_valid_events
from meterlake.operators.joins import lookup_join, prefilter_by_keys, salted_join
from meterlake.operators.replay import replay_readings
from meterlake.schemas import CONSUMPTION, READING_MESSAGES, REPLAY_REQUESTS
from meterlake.session import TASK_ROWS
from meterlake.sources.inputs import read_input
from tests.building import NEW_YEAR, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(daily_averages(spark, sample_dir, meter_id=7))
    assert "EqualTo(meter_id,7)" in plan and "partial_sum" in plan
    assert (
        "struct<meter_id:bigint,reading_ts:timestamp_ntz,global_active_power:double>"
        in plan
    )
    page_plan = plan_of(consumption_page(spark, sample_dir, "1/1/07", "2/1/07"))
    assert (
        "LessThanOrEqual(rec_date,2007-01-02)" in page_plan
        and "TakeOrderedAndProject" in page_plan
    )


def test_messages_are_parsed_once_without_python_udfs(spark, sample_dir, plan_of):
    events = decode_valid_events(read_input(spark, sample_dir, READING_MESSAGES))
    plan = plan_of(events.filter("voltage > 0 AND meter_id > 0"))
    assert plan.count("from_json") == 1 and "Python" not in plan


@pytest.mark.parametrize("request_count", [1, 1000])
def test_replay_filters_unrequested_records_before_shuffle(
    spark, sample_dir, plan_of, as_if_large, request_count
):
    consumption = read_input(spark, sample_dir, CONSUMPTION)
    first_row = consumption.first()
    requests = [
        (n, n, first_row.dataset_id, str(first_row.rec_date), None)
        for n in range(request_count)
    ]
    replayed_df = replay_readings(
        make_df(spark, REPLAY_REQUESTS, requests), consumption
    )
    plan = plan_of(replayed_df)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
    assert re.search(r"BroadcastHashJoin LeftSemi.*\n.*Filter.*\n.*Scan parquet", plan)
    assert replayed_df.select("request_id").distinct().count() == request_count


@pytest.mark.parametrize("datasets", [100, 400])
def test_replay_partition_size_stays_bounded_for_skewed_date(
    spark, lake, configure, datasets
):
    configure(TASK_ROWS.key, 1000)
    records = [
        {
            "dataset_id": n // 10,
            "rec_date": NEW_YEAR.date(),
            "rec_time": f"0:{n % 10}:0",
        }
        for n in range(10 * datasets)
    ]
    lake.table(CONSUMPTION).append(make_df(spark, CONSUMPTION, records))
    requests = [(n, n, n // 10, None, None) for n in range(10 * datasets)]
    replayed_df = replay_readings(
        make_df(spark, REPLAY_REQUESTS, requests), lake.table(CONSUMPTION).read()
    )
    partition_sizes = [
        row["count"]
        for row in replayed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100 * datasets and max(partition_sizes) <= 2500


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(top_consumers_monthly(spark, sample_dir)),
    )


def test_non_broadcast_lookup_join_splits_skewed_partition(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    configure("spark.sql.shuffle.partitions", 40)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(300_000, numPartitions=8).withColumn("key", key)
    joined_df = lookup_join(df, df.groupBy("key").count(), "key").agg(
        F.sum(col("id") * col("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("how", "right_limit"), [("inner", 20), ("left", None)])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, how, right_limit
):
    key = (
        when(col("id") % 3 == 0, -1)
        .when(col("id") % 7 > 0, col("id") % 50)
        .alias("key")
    )
    left, right = (
        spark.range(600).select(key, col("id").alias(name)) for name in ("a", "b")
    )
    condition = (col("a") + col("b")) % 5 > 0
    salted_df = salted_join(left, right, ["key"], 4, right_limit, condition, how)

    unsalted_df = left.join(
        right.toDF("other", "b"), (col("key") == col("other")) & condition, how
    )
    assert_same_rows(salted_df, unsalted_df.drop("other"))
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_prefilter_uses_bounded_broadcast_for_any_key_count(spark, monkeypatch):
    df = spark.range(-5000, 5000)
    assert (
        prefilter_by_keys(
            df, spark.range(3).select(col("id").cast("int")), ["id"]
        ).count()
        == 3
    )
    monkeypatch.setattr("meterlake.operators.joins.KEY_BUCKETS", 100)
    filtered_df = prefilter_by_keys(df, spark.range(150), ["id"])
    assert (
        filtered_df.filter("id BETWEEN 0 AND 149").count()
        == 150
        < filtered_df.count()
        < df.count()
    )
