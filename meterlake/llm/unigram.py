"""Baseline unigram language model with add-one smoothing over the full corpus vocabulary.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The
vocabulary grows with the corpus, so it stays in a table. Only a bounded set of frequent words is
sent to the tasks; these are exactly the hot keys that would skew a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from meterlake.llm.batches import (
    lengths_to_offsets,
    map_texts,
    to_struct_array,
    summarise_texts,
)
from meterlake.llm.corpus import unique_column_name
from meterlake.sources.scratch import materialise, materialise_and_count

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""


@dataclass(frozen=True)
class UnigramModel:
    """Training token ``counts`` (token, n), with the total token count and vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int

    def frequent(self, max_bytes: int) -> pa.Table:
        """Collect tokens whose corpus share is at least their entry's share of ``max_bytes``."""
        entry_bytes = octet_length("token") + 12
        return self.counts.filter(
            col("n") >= entry_bytes * (self.total / max_bytes)
        ).toArrow()


def fit_unigrams(docs: DataFrame) -> UnigramModel:
    """Count tokens in all texts, without truncation. Null and empty texts have only an end token."""

    def count_batch(texts: pa.Array) -> pa.RecordBatch:
        words, counts = pc.value_counts(_tokenize(texts)[0]).flatten()
        tokens = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
        return pa.record_batch({"token": tokens, "n": np.append(counts, len(texts))})

    partial = summarise_texts(
        docs, count_batch, "token string, n bigint", chunk_bytes=8 << 20
    )
    counts, vocab_size = materialise_and_count(
        partial.groupBy("token").agg(F.sum("n").alias("n"))
    )
    return UnigramModel(counts, counts.agg(F.sum("n")).first()[0] or 0, vocab_size)


def score_unigrams(
    docs: DataFrame, model: UnigramModel, max_lookup_bytes: int = 32 << 20
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``.

    The score is the sum over tokens of log10((count + 1) / (total + distinct + 1)), or 0 for an
    empty model. ``max_lookup_bytes`` caps the lookup table sent to tasks and doesn't affect results.
    """
    frequent = model.frequent(max_lookup_bytes).combine_chunks()
    end_count = (
        model.counts.filter(col("token") == _END_TOKEN).agg(F.sum("n")).first()[0] or 0
    )
    id_col, freq_col, rare_col = (
        unique_column_name(docs, name) for name in ("row", "part", "rest")
    )
    schema = "words bigint, known bigint, logs double, rare array<string>"
    frequent_stats = map_texts(
        "text", lambda texts: _lookup_frequent_words(texts, frequent), schema
    )
    without_text = docs.withColumn(freq_col, frequent_stats).drop("text")
    # Materialise the row ids before using them, so task retries can't change them.
    rows = materialise(without_text.withColumn(id_col, monotonically_increasing_id()))

    rare = rows.select(
        col(id_col).alias("row"), explode(col(freq_col)["rare"]).alias("token")
    )
    sums = struct(count("*").alias("known"), F.sum(log10(col("n") + 1)).alias("logs"))
    rare_stats = (
        rare.join(model.counts, "token").groupBy("row").agg(sums).toDF(id_col, rare_col)
    )

    n_tokens = col(freq_col)["words"] + 1
    n_known, log_sum = (
        col(freq_col)[f] + zeroifnull(col(rare_col)[f]) for f in ("known", "logs")
    )
    log_denominator = math.log10(model.total + model.distinct + 1)
    results = {
        "n_tokens": n_tokens,
        "n_known": n_known + int(end_count > 0),
        "base_score": log_sum + math.log10(end_count + 1) - n_tokens * log_denominator,
    }
    return (
        rows.join(rare_stats, id_col, "left")
        .withColumns(results)
        .drop(id_col, freq_col, rare_col)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the index of each word's source text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(words.flatten(), "")
    return (
        words.flatten().filter(non_empty),
        pc.list_parent_indices(words).filter(non_empty).to_numpy(),
    )


def _lookup_frequent_words(texts: pa.Array, frequent: pa.Table) -> pa.Array:
    """Return each text's aggregates for frequent words, plus a list of its remaining words."""
    words, text_indices = _tokenize(texts)
    token_ids = pc.fill_null(pc.index_in(words, frequent["token"]), -1).to_numpy()
    log_counts = np.append(np.log10(frequent["n"].to_numpy() + 1), 0)[token_ids]
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_rare = np.bincount(text_indices[token_ids < 0], minlength=len(texts))
    return to_struct_array(
        words=n_words,
        known=n_words - n_rare,
        logs=np.bincount(text_indices, log_counts, len(texts)).astype(float),
        rare=pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), words.filter(token_ids < 0)
        ),
    )
