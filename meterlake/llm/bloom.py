"""Bloom filters and exact filter cascades, built by aggregation and probed by column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    get,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from meterlake.functions.once import with_value
from meterlake.llm.text import array_literal
from meterlake.sources.scratch import materialise_and_count

# Filters are embedded in the query plan, so cap their size at the cost of more false positives.
MAX_FILTER_BYTES = 8 << 20

_NUM_HASHES = 4
_LATER_LEVEL_ERROR_RATE = 1 / 32


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that allows false positives (Bloom, 1970), stored as 64-bit ``words``."""

    words: list[int]
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, error_rate: float, seed: int = 0
    ) -> BloomFilter:
        """Build a filter from the ``num_keys`` values in the ``key`` column."""
        num_bits = (
            -_NUM_HASHES * num_keys / math.log1p(-(error_rate ** (1 / _NUM_HASHES)))
        )
        bloom = cls([0] * min(int(num_bits) // 64 + 1, MAX_FILTER_BYTES // 8), seed)
        word_index, bit_index = bloom._place(col("key"), col("salt"))
        salted = keys.select("key", explode(bloom._salts()).alias("salt"))
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        for index, value in salted.groupBy(word_index).agg(bit_or(mask)).collect():
            bloom.words[index] = value
        return bloom

    def may_hold(self, key: Column) -> Column:
        """Test membership: true for all inserted keys, and rarely for others of the same type."""
        return self._test(array_literal(self.words, "bigint"), key)

    def sieve(self, keys: Column) -> Column:
        """Filter an array of keys to those the Bloom filter might contain."""
        words = array_literal(self.words, "bigint")
        return with_value(
            words, lambda bitset: F.filter(keys, lambda key: self._test(bitset, key))
        )

    def _test(self, words: Column, key: Column) -> Column:
        def is_bit_set(salt: Column) -> Column:
            word_index, bit_index = self._place(key, salt)
            return getbit(get(words, word_index), bit_index) == 1

        return forall(self._salts(), is_bit_set)

    def _salts(self) -> Column:
        return array_literal(
            range(self.seed * _NUM_HASHES, (self.seed + 1) * _NUM_HASHES), "int"
        )

    def _place(self, key: Column, salt: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(salt, key)
        word_index = pmod(key_hash, lit(len(self.words)))
        return word_index.cast("int"), shiftrightunsigned(key_hash, 58).cast("int")


@dataclass(frozen=True)
class FilterCascade:
    """An exact membership test for keys in a known universe (Larisch et al., IEEE S&P 2017).

    The first level encodes the member keys, the second the non-members that pass the first, the
    third the members that pass the second, and so on until a level has no false positives.
    """

    levels: list[BloomFilter]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> FilterCascade:
        """Build the cascade from two DataFrames with a ``key`` column. Nulls are never members.

        The universe may contain duplicates. It is scanned, and only the few keys that pass the
        first level are shuffled. That level is sized for about one false positive per member.
        """
        encoded, count = materialise_and_count(
            members.select("key").dropna().distinct()
        )
        if not count:
            return cls([])
        universe_size = universe.agg(approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.of(
                encoded,
                count,
                min(count / (universe_size + 1), _LATER_LEVEL_ERROR_RATE),
            )
        ]
        candidates = (
            universe.filter(levels[0].may_hold(col("key"))).select("key").distinct()
        )
        false_positives, count = materialise_and_count(
            candidates.join(encoded, "key", "left_anti")
        )
        while count:
            levels.append(
                BloomFilter.of(
                    false_positives, count, _LATER_LEVEL_ERROR_RATE, seed=len(levels)
                )
            )
            candidates = encoded.filter(levels[-1].may_hold(col("key")))
            encoded = false_positives
            false_positives, count = materialise_and_count(candidates)
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Test membership. Exact within the universe; other keys may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member
