"""Join strategies for skewed data."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterlake.session import TASK_ROWS, shuffle_partitions
from meterlake.sources.scratch import materialise_and_count

# A key with more requests than this is salted, as each request may match many rows.
REQUESTS_PER_SALT = 256
# Maximum number of hash bucket ids broadcast to filter a scan.
KEY_BUCKETS = 1 << 23
_SAMPLES_PER_TASK = 100


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: list[str]) -> DataFrame:
    """Return a superset of the rows whose key occurs in ``keys_df``, without shuffling ``df``.

    This is a semi-join on hash buckets of the key, so the broadcast is bounded for any number of
    keys. Bucket collisions cause false positives, so always follow it with an exact match.
    """
    bucket = pmod(F.hash(*on), lit(KEY_BUCKETS))
    keys = keys_df.select(
        *[col(key).try_cast(df.schema[key].dataType).alias(key) for key in on]
    )
    buckets = keys.select(bucket.alias("_bucket")).distinct()
    return df.join(broadcast(buckets), bucket == col("_bucket"), "left_semi")


def split_hot_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are safe to shuffle by ``keys`` and rows with hot keys.

    A key is hot if it would fill over half a task, so there are at most about two per task. Hot
    keys are detected by sampling, which only affects how the work is distributed: each row is in
    exactly one output, together with all other rows of its key.
    """
    task_rows = TASK_ROWS.of(df.sparkSession)
    key_hash = xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_TASK / task_rows)
    counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    hot_keys = [
        row.key
        for row in counts.filter(col("count") > task_rows * fraction / 2).collect()
    ]
    is_hot = key_hash.isin(hot_keys) if hot_keys else lit(False)
    return df.filter(~is_hot), df.filter(is_hot)


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join ``df`` to a table with one row per key, without shuffling a hot key to one task.

    Rows with hot keys use a broadcast join against their few matching lookup rows.
    ``df`` is read several times, so it should be cached.
    """
    regular, skewed = split_hot_keys(df, keys)
    hot_lookup = broadcast(prefilter_by_keys(lookup, skewed, keys))
    return regular.join(lookup, keys, "left").unionByName(
        skewed.join(hot_lookup, keys, "left")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to an aggregate with one row per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if its runtime size allows, and otherwise
    splits the skewed partitions of ``df``. It can't split them while the join reuses the
    aggregate's partitioning, so ``lookup`` is rebalanced to force a separate shuffle.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    left_limit: int,
    right_limit: int | None = None,
    condition: Column | None = None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run a many-to-many join, salting keys with too many rows on either side for one task.

    AQE detects skew by input size, so it misses tasks where a small input explodes into a huge
    output. Rows of a key that exceeds its side's limit are therefore distributed across as many
    salts as needed, and the matching rows on the other side are replicated for each salt. A left
    join requires a right side with few rows per key, and no ``right_limit``. Without hot keys, this
    is a regular join and Spark chooses the strategy. If the output size is known, pass ``tasks`` to
    set the minimum number of join tasks, with or without hot keys.
    """
    if right_limit and how != "inner":
        raise ValueError("only an inner join can repeat its left side")
    left_hot_keys = _find_hot_keys(left, on, left_limit)
    right_hot_keys = _find_hot_keys(right, on, right_limit) if right_limit else None

    salts = []
    if left_hot_keys is not None:
        salts.append("_left_salt")
        left, right = _add_salt(left, right, left_hot_keys, on, salts[-1])
    if right_hot_keys is not None:
        salts.append("_right_salt")
        right, left = _add_salt(right, left, right_hot_keys, on, salts[-1])
    if salts:
        tasks = max(tasks or 0, shuffle_partitions(left.sparkSession))
    if tasks:
        left, right = (
            side.repartition(tasks, *on, *salts).hint("merge") for side in (left, right)
        )

    right_aliases = {key: f"_other_{key}" for key in (*on, *salts)}
    join_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    join_conditions += [] if condition is None else [condition]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    return joined.drop(*right_aliases.values(), *salts)


def _find_hot_keys(df: DataFrame, on: list[str], limit: int) -> DataFrame | None:
    """Return keys with more than ``limit`` rows and their salt counts, or None if none exist."""
    num_salts = ceil(F.count("*") / limit).alias("_salts")
    hot_keys, count = materialise_and_count(
        df.groupBy(*on).agg(num_salts).filter(col("_salts") > 1)
    )
    return hot_keys if count else None


def _add_salt(
    df: DataFrame, other: DataFrame, hot_keys: DataFrame, on: list[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    num_salts = coalesce("_salts", lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    row_hash = xxhash64(*df.columns)
    has_key = reduce(and_, (col(key).isNotNull() for key in on))
    salt = when(has_key, pmod(row_hash, num_salts)).otherwise(row_hash)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        df.join(hot_keys, on, "left").withColumn(salt_col, salt).drop("_salts"),
        other.join(hot_keys, on, "left")
        .withColumn(salt_col, exploded_salts)
        .drop("_salts"),
    )


def join_date_ranges(
    ranges: DataFrame, daily: DataFrame, key: str, day_col: str, how: str = "inner"
) -> DataFrame:
    """Join ranges (``key``, ``first_day``, ``last_day``) to the rows of ``daily`` within them.

    ``daily`` has one row per key and ``day_col``, so comparisons per range are bounded by the
    number of calendar days, regardless of the key's data volume and even for open-ended ranges.
    """
    in_range = col(day_col).between(col("first_day"), col("last_day"))
    return salted_join(
        ranges, daily, [key], REQUESTS_PER_SALT, condition=in_range, how=how
    )
