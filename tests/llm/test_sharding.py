from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from meterlake.errors import InvalidArgument
from meterlake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.building import apply_column_function, collect_tuples
from tests.llm import plainly
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    assert_other_columns_preserved,
    make_edge_case_documents,
)


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 24, 100_000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *[rng.getrandbits(64) - 2**63 for _ in range(500)],
    ]
    actual = apply_column_function(
        spark, lambda key: jump_hash(key, shards), keys, "bigint"
    )
    assert actual == [plainly.jump(key % 2**64, shards) for key in keys]


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    reassigned = collect_tuples(
        find_reassigned_rows(spark.range(30_000), 24, 30, key="id"), "new_shard"
    )
    assert {shard for (shard,) in reassigned} == set(range(24, 30))
    assert len(reassigned) == pytest.approx(30_000 * 6 / 30, rel=0.05)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumnRenamed("id", "doc_id")
    single_partition, multi_partition = (
        collect_tuples(assign_shards(df.repartition(n), 7), "shard", "slot", "doc_id")
        for n in (1, 9)
    )
    assert single_partition == multi_partition
    assert_contiguous_slots([row[:2] for row in single_partition])
    assert max(Counter(row[0] for row in single_partition).values()) < 1.1 * 20_000 / 7


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_assigns_all_edge_case_rows_and_colocates_equal_keys(spark, key):
    sharded_df = assign_shards(make_edge_case_documents(spark), 3, key)
    assert_other_columns_preserved(sharded_df, "shard", "slot")
    assignments = collect_tuples(sharded_df, "shard", "slot")
    assert len(assignments) == len(EDGE_CASE_DOCS)
    assert_contiguous_slots(assignments)
    assert len(set(collect_tuples(sharded_df, key, "shard"))) == len(
        set(collect_tuples(sharded_df, key))
    )


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(spark.range(100), str(tmp_path / "shards"), 4, key="id")
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert collect_tuples(shard_df) == collect_tuples(
        spark.range(100).filter(shard_for_key("id", 4) == 2)
    )
    with pytest.raises(InvalidArgument):
        jump_hash(lit(1), 0)
