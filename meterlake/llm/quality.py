"""Document quality scoring with repetition rules and a hashed n-gram likelihood ratio.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted texts and one on the
raw corpus (Xie et al., NeurIPS 2023). A document's score is the mean log ratio of trusted to raw
probability over its n-grams. Only built-in functions are used; no text is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count_if,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterlake.functions.once import with_value
from meterlake.llm.corpus import unique_column_name
from meterlake.llm.text import (
    WORD,
    index_range,
    joined,
    find_matches,
    array_literal,
    or_empty,
    shingles,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Reject a document if its typical n-gram is over 20% less likely in trusted text than in the corpus.
MIN_LOG_RATIO = math.log(0.8)

_REPEAT_WINDOW_WORDS = 8
_SYMBOL = r"[#*$%&|<>]"
# Punctuation runs are separate tokens, so markup counts the same whichever word it is attached to.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"


@dataclass(frozen=True)
class LikelihoodRatio:
    """The natural log of the trusted-to-raw probability ratio for each hash bucket."""

    log_ratios: list[float]

    def score(self, text: Column | str) -> Column:
        """Return the mean log ratio of the text's n-grams, or 0 if it has none."""

        def mean_log_ratio(lookup: Column, tokens: Column) -> Column:
            def accumulate(acc: Column, idx: Column) -> Column:
                unigram, bigram = _buckets(tokens, idx, len(self.log_ratios))
                return acc + get(lookup, unigram) + get(lookup, bigram)

            total = aggregate(index_range(size(tokens)), lit(0.0), accumulate)
            return total / greatest(2 * size(tokens), lit(1))

        return with_value(
            array_literal(self.log_ratios, "double"),
            lambda lookup: with_value(
                find_matches(text, _TOKEN),
                lambda tokens: mean_log_ratio(lookup, tokens),
            ),
        )


def fit_likelihood_ratio(
    trusted_docs: DataFrame, raw_docs: DataFrame, num_buckets: int = 16_384
) -> LikelihoodRatio:
    """Fit log ratios from the ``text`` n-grams of both inputs. Only bucket totals are collected.

    Trusted counts are smoothed with ``num_buckets`` pseudo-counts that follow the corpus
    distribution. With little trusted text the ratios stay near one, and with none every document
    scores 0.
    """
    tokenized = [
        df.select(
            find_matches("text", _TOKEN).alias("tokens"),
            lit(is_trusted).alias("trusted"),
        )
        for df, is_trusted in ((trusted_docs, True), (raw_docs, False))
    ]
    positions = (
        tokenized[0]
        .union(tokenized[1])
        .withColumn("at", explode_outer(index_range(size("tokens"))))
    )
    ngram_buckets = array(*_buckets(col("tokens"), col("at"), num_buckets))
    ngrams = positions.filter("at IS NOT NULL").select(
        "trusted", explode_outer(ngram_buckets).alias("bucket")
    )
    counts = ngrams.groupBy("bucket").agg(
        count_if("trusted"), count_if(~col("trusted"))
    )

    trusted_counts = [0] * num_buckets
    raw_counts = [1] * num_buckets
    for bucket, trusted_count, raw_count in counts.collect():
        trusted_counts[bucket] += trusted_count
        raw_counts[bucket] += raw_count
    trusted_total = sum(trusted_counts) + num_buckets
    raw_total = sum(raw_counts)
    ratios = [
        (t * raw_total / r + num_buckets) / trusted_total
        for t, r in zip(trusted_counts, raw_counts)
    ]
    return LikelihoodRatio([round(math.log(ratio), 6) for ratio in ratios])


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add count statistics over each full text. All counts are 0 for null or empty texts.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by any eight-word window that occurs more than once.
    """
    words_col = unique_column_name(docs, "words")
    words = col(words_col)
    lines = F.filter(split(or_empty("text"), "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(or_empty("text"), lit(_SYMBOL)),
        "n_dup_lines": with_value(lines, _count_duplicates),
        "n_repeat_words": when(
            _has_duplicate_window_hash(words), _count_repeated_words(words)
        ).otherwise(0),
    }
    tokenized = docs.withColumn(words_col, find_matches("text", WORD))
    return tokenized.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    ).drop(words_col)


def score_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the ``add_text_stats`` columns, plus ``base_failed``, ``log_ratio`` and ``kept``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEAT_PERCENT`` percent repeated words. Other texts are kept if their
    log ratio is at least ``min_log_ratio``. Scoring is deterministic, so duplicates get the same
    result. Empty input produces empty output, and existing columns with the same names are
    overwritten.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    quality_cols = {"base_failed": base_failed, "log_ratio": model.score("text")}
    scored = add_text_stats(docs).withColumns(quality_cols)
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio)
    )


def _buckets(tokens: Column, idx: Column, num_buckets: int) -> tuple[Column, Column]:
    """Return the unigram and bigram hash buckets at ``idx``, padding the text's last bigram."""
    token = get(tokens, idx)
    next_token = or_empty(get(tokens, idx + 1))
    return pmod(F.hash(token), lit(num_buckets)), pmod(
        F.hash(token, next_token), lit(num_buckets)
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether two windows share a hash, so that most texts can skip the exact count."""

    def double_window(width: int, hashes: Column) -> Column:
        return with_value(
            hashes,
            lambda arr: zip_with(arr, F.slice(arr, width + 1, size(arr)), _pair_hash),
        )

    hashes = words
    for level in range(int(math.log2(_REPEAT_WINDOW_WORDS))):
        hashes = double_window(1 << level, hashes)
    return (size(words) > _REPEAT_WINDOW_WORDS) & (
        with_value(hashes, _count_duplicates) > 0
    )


def _pair_hash(one: Column, other: Column) -> Column:
    return xxhash64(one, other)


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            prev_run = get(sorted_windows, idx - 1)["run"]
            next_run = get(sorted_windows, idx + 1)["run"]
            return (window["run"] == prev_run) | (window["run"] == next_run)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, idx: get(starts, idx + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_REPEAT_WINDOW_WORDS))
        )

    windows = transform(
        shingles(words, _REPEAT_WINDOW_WORDS, joined),
        lambda shingle, start: struct(shingle.alias("run"), start.alias("start")),
    )
    return with_value(
        with_value(sort_array(windows), find_duplicate_starts), count_covered_words
    )
