"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. When
a shard is appended, it receives a proportional share of the rows, and no other row moves. Only
built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    concat_ws,
    count,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from meterlake.errors import InvalidArgument
from meterlake.functions.once import with_value
from meterlake.llm.corpus import unique_column_name

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. This many has probability below 1e-50 for any shard count.
_MAX_JUMPS = 128
# Slots are numbered in about this many blocks, or in one per shard if there are more shards.
_NUM_BLOCKS = 1 << 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a long key, interpreted as unsigned."""
    if not 0 < num_shards < 1 << 31:
        raise InvalidArgument("the number of shards has to be a positive int")
    # Use decimals because the generator's products would overflow a long.
    modulus, shift_divisor = (
        lit(str(1 << bits)).cast("decimal(20)") for bits in (64, 33)
    )

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.cast("decimal(20)").alias("state"),
            shard.cast("bigint").alias("shard"),
            target.cast("bigint").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            jump_factor = float(1 << 31) / (
                call_function("div", state, shift_divisor) + 1
            )
            return make_accumulator(
                state, acc["target"], floor((acc["target"] + 1) * jump_factor)
            )

        state = pmod(acc["state"] * _LCG_MULTIPLIER + 1, modulus)
        return when(acc["target"] < num_shards, with_value(state, advance)).otherwise(
            acc
        )

    initial = make_accumulator(pmod(key.cast("decimal(20)"), modulus), lit(0), lit(0))
    jumps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    # Make the result non-nullable so that joins don't recompute the shard for a null check.
    return zeroifnull(aggregate(jumps, initial, jump)["shard"].cast("int"))


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Equal keys share a shard, as do all null keys.

    The key is hashed as a string, so widening its column type doesn't change its shard.
    """
    return jump_hash(xxhash64(concat_ws("", key)), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Each shard is ordered by a hash of the full row, which gives a deterministic pseudo-random order
    and puts duplicate rows in consecutive slots. The hash range is split into blocks that are
    numbered in parallel, so no task holds an entire shard or all the rows of a hot key.

    Null keys share a shard, empty input produces empty output, and existing ``shard`` and ``slot``
    columns are overwritten.
    """
    block_col = unique_column_name(df, "block")
    offset_col = unique_column_name(df, "first")
    row_hash = xxhash64(to_json(struct("*")))
    block_bits = max(1, (_NUM_BLOCKS // max(num_shards, 1)).bit_length() - 1)
    partition_cols = {
        block_col: shiftright(row_hash, 64 - block_bits),
        "shard": shard_for_key(key, num_shards),
    }
    sharded = df.withColumns(partition_cols)

    block_sizes = sharded.groupBy("shard", block_col).agg(count("*").alias(offset_col))
    block_offset = F.sum(offset_col).over(
        Window.partitionBy("shard").orderBy(block_col)
    ) - col(offset_col)
    block_window = Window.partitionBy("shard", block_col).orderBy(row_hash)
    numbered = sharded.withColumn("slot", row_number().over(block_window) - 1)
    with_offsets = numbered.join(
        block_sizes.withColumn(offset_col, block_offset), ["shard", block_col]
    )
    output_cols = [
        numbered[f"`{name}`"]
        for name in numbered.columns
        if name not in (block_col, "slot")
    ]
    return with_offsets.select(
        *output_cols, (col("slot") + col(offset_col)).alias("slot")
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet to a new ``path``, with one ``shard=N`` partition per non-empty shard."""
    sharded = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
