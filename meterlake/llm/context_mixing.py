"""Score texts by their compressed size under logistic context mixing (Mahoney, 2005).

Each text is lower-cased, whitespace-normalised, terminated by an end marker and modelled bitwise:

1. For each context length from 0 to ``ORDER`` bytes, a hash table stores how often a 0 and a 1
   followed that context in the training texts.
2. A mixer computes a weighted sum of their log-odds. A gate selects the weights based on the bit
   position and the confidence level of the contexts.
3. An adaptive probability map, indexed by the preceding bits of the byte, refines the sum.
4. A final per-text mixer is updated online after each block is scored.

Steps 1 to 3 depend only on a byte and the ``ORDER`` bytes before it (an n-gram, or "gram"), so
training reduces the corpus to gram counts, and scoring runs them once per distinct gram in a chunk.

The number of contexts grows with the corpus, so only a bounded set of frequent ones is sent to
every task. The rest stay in a DataFrame and are joined in as needed by each text or training shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode_outer,
    floor,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from meterlake.errors import InvalidArgument
from meterlake.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    flatten_to_bytes,
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    to_struct_array,
    summarise_texts,
)
from meterlake.llm.corpus import unique_column_name
from meterlake.llm.logistic import sigmoid
from meterlake.llm.text import or_empty
from meterlake.operators.joins import lookup_join
from meterlake.sources.scratch import materialise_and_count

ORDER = 4

_END_MARKER = "\n"
_NUM_INPUTS = ORDER + 1
# The gate level is the number of seen contexts plus the thresholds the longest one's count reaches.
_COUNT_THRESHOLDS = (4, 32, 256)
_NUM_LEVELS = _NUM_INPUTS + 1 + len(_COUNT_THRESHOLDS)
# The probability map has a knot at each integer logit up to this magnitude.
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 1
_NUM_WEIGHTS = 8 * _NUM_LEVELS * _NUM_INPUTS
_NUM_PARAMETERS = _NUM_WEIGHTS + 256 * _NUM_KNOTS

_GRAMS_PER_LEARNER = 1 << 15
_GRAMS_PER_STEP = 256
_GRAMS_PER_BATCH = 1 << 10
_KEPT_GRAMS = 1 << 18
_CORPUS_LEARNING_RATE = 0.03
_FIXED_POINT_SCALE = 1 << 20
_BLOCK_BYTES = 128
_TEXTS_PER_BATCH = 32
_TEXT_RATE = 0.02

_COUNT_COLUMNS = ("context", "zeros", "ones")
_CODE_LENGTH_SCHEMA = "bits double, bytes bigint"


@dataclass(frozen=True)
class BitCounts:
    """A hash table mapping each context to its next-bit counts. Entries are never evicted.

    ``contexts`` holds full hashes in ascending order, so hashes with the same leading bits form a
    bucket. A trailing sentinel with zero counts terminates every probe.
    """

    contexts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> BitCounts:
        """Build the table from (context, zeros, ones) rows, which may contain duplicates."""
        contexts, *counts = (entries[name].to_numpy() for name in _COUNT_COLUMNS)
        order = np.argsort(contexts)
        padded = [np.pad(column[order], (0, 1)) for column in counts]
        return cls(
            np.append(contexts[order], np.iinfo(np.int64).max), np.column_stack(padded)
        )

    def after(self, contexts: np.ndarray) -> np.ndarray:
        """Look up the (zeros, ones) counts of each context, returning (0, 0) if it is missing."""
        keys = contexts.ravel()
        slots = self._starts.take(self._buckets(keys))
        slot_keys = self.contexts.take(slots)
        pending = np.flatnonzero(slot_keys < keys)
        while len(pending):
            slots[pending] += 1
            slot_keys[pending] = self.contexts.take(slots[pending])
            pending = pending[slot_keys[pending] < keys[pending]]
        slots[slot_keys != keys] = -1
        return self.counts.take(slots.reshape(contexts.shape), axis=0)

    def lacks(self, contexts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the contexts missing from the table."""
        return _is_unseen(self.after(contexts))

    def _buckets(self, contexts: np.ndarray) -> np.ndarray:
        bucket_bits = len(self.contexts).bit_length()
        return (contexts >> 64 - bucket_bits) + (1 << bucket_bits - 1)

    @cached_property
    def _starts(self) -> np.ndarray:
        bucket_sizes = np.bincount(self._buckets(self.contexts)).astype(np.int32)
        return np.cumsum(bucket_sizes, dtype=np.int32) - bucket_sizes

    def __getstate__(self) -> dict[str, object]:
        return {name: value for name, value in vars(self).items() if name != "_starts"}


class _JoinedCounts(NamedTuple):
    """Counts for frequent contexts, falling back to rare ones fetched for the current batch."""

    frequent: BitCounts
    fetched: BitCounts

    def after(self, contexts: np.ndarray) -> np.ndarray:
        counts = self.frequent.after(contexts)
        is_missing = _is_unseen(counts)
        counts[is_missing] = self.fetched.after(contexts[is_missing])
        return counts


class _Prediction(NamedTuple):
    """Per-bit input and output logits, with the indices and coefficients of the parameters used."""

    inputs: np.ndarray
    logits: np.ndarray
    used: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class ContextMixer:
    """A fitted model: bit counts and parameters (mixer weights, then probability map knots).

    ``rare`` holds the (context, zeros, ones) rows that do not fit in ``table``, if any.
    """

    table: BitCounts | _JoinedCounts
    parameters: np.ndarray
    rare: DataFrame | None = None

    def code_lengths(self, texts: pa.Array) -> pa.Array:
        """Return each text's code length in ``bits`` and its normalised size in ``bytes``."""
        if self.rare is not None:
            raise InvalidArgument(
                "the rare contexts are in a Spark table; use score_compression"
            )
        unique_grams, gram_ids, offsets = _index_grams(texts)
        lookup_logits = self._support_by_number(unique_grams)
        lengths = np.diff(offsets)
        nats = np.zeros(len(texts))
        longest_first = np.argsort(-lengths, kind="stable")
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = longest_first[start : start + _TEXTS_PER_BATCH]
            nats[batch] = _compute_adaptive_code_lengths(
                lookup_logits, gram_ids, offsets[batch], lengths[batch]
            )
        return to_struct_array(bits=nats / math.log(2), bytes=lengths)

    def _support_by_number(
        self, grams: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping indices into ``grams`` to their ``_support``, and -1 to zeros.

        Results for the first grams, which include the frequent ones, are cached. The rest are
        computed on demand to keep memory bounded for non-repetitive texts.
        """
        cached_grams = grams[:_KEPT_GRAMS]
        cache = np.zeros((len(cached_grams) + 1, 8, _NUM_INPUTS + 1), np.float32)
        for start in range(0, len(cached_grams), _GRAMS_PER_BATCH):
            batch = cached_grams[start : start + _GRAMS_PER_BATCH]
            cache[start : start + len(batch)] = self._support(batch)

        def lookup_logits(ids: np.ndarray) -> np.ndarray:
            logits = cache.take(np.minimum(ids, len(cached_grams)), 0)
            is_miss = ids >= len(cached_grams)
            if is_miss.any():
                logits[is_miss] = self._support(grams[ids[is_miss]])
            return logits

        return lookup_logits

    def _support(self, grams: np.ndarray) -> np.ndarray:
        """Return the observed bit's logits per gram, bit and input, with the mixer output first."""
        bits, prefixes, contexts = _compute_contexts(grams)
        prediction = _predict(self.parameters, self.table.after(contexts), prefixes)
        logits = np.concatenate(
            [prediction.logits[..., None], prediction.inputs], axis=2
        )
        return (logits * (2 * bits[..., None] - 1)).astype(np.float32)


def fit_context_mixer(docs: DataFrame, slot_bits: int = 22) -> ContextMixer:
    """Fit a model on every byte of the ``text`` column. An empty corpus gives a uniform model.

    At most ``2 ** slot_bits`` of the most frequent contexts are collected and sent to the tasks.
    The remaining counts stay in a DataFrame, so ``slot_bits`` doesn't affect results.
    """

    def count_grams(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(_extract_grams(texts)[0], return_counts=True)), ["gram", "n"]
        )

    partial_counts = summarise_texts(docs, count_grams, "gram bigint, n bigint")
    grams, num_grams = materialise_and_count(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    )
    table, rare = _split_by_frequency(
        *materialise_and_count(_count_bits(grams)), 1 << slot_bits
    )
    return ContextMixer(table, _fit_parameters(grams, num_grams, table, rare), rare)


def score_compression(docs: DataFrame, model: ContextMixer) -> DataFrame:
    """Add ``total_bits``, ``bits_per_byte`` and ``score`` (log10 probability) for each full text.

    Null or empty text is scored as just the end marker. The final mixer's state is per text, so
    scores are independent of other rows and duplicates get the same score. Empty input returns an
    empty DataFrame, and existing columns with these names are overwritten.
    """
    if model.rare is None:
        return _with_scores(
            docs, map_texts("text", model.code_lengths, _CODE_LENGTH_SCHEMA)
        )
    table, parameters = model.table, model.parameters

    def compute_code_lengths(texts: pa.Array, entries: pa.Array) -> pa.Array:
        rare_counts = BitCounts.of(pa.Table.from_struct_array(entries.flatten()))
        batch_model = ContextMixer(_JoinedCounts(table, rare_counts), parameters)
        return pa.concat_arrays(
            [
                batch_model.code_lengths(chunk)
                for chunk in iter_chunks(texts, CHUNK_BYTES)
            ]
        )

    # Hash collisions on the join key are harmless: colliding texts just receive extra contexts.
    text = make_valid_utf8(or_empty("text"))
    key_col = unique_column_name(docs, "key")
    entries_col = unique_column_name(docs, "entries")
    grams = map_texts(
        "text", lambda texts: _find_rare_grams(texts, table), "array<bigint>"
    )
    keyed_grams = docs.select(
        xxhash64(text).alias("key"), explode_outer(grams).alias("gram")
    )
    entries = _lookup_rare_contexts(keyed_grams.dropna().distinct(), table, model.rare)
    entries_by_key = (
        entries.groupBy("key")
        .agg(collect_set(struct(*_COUNT_COLUMNS)))
        .toDF(key_col, entries_col)
    )
    joined = lookup_join(
        docs.withColumn(key_col, xxhash64(text)), entries_by_key, key_col, "left"
    )
    code_length = arrow_udf(compute_code_lengths, _CODE_LENGTH_SCHEMA)(
        text, entries_col
    )
    return _with_scores(joined, code_length).drop(key_col, entries_col)


def _with_scores(docs: DataFrame, code_length: Column) -> DataFrame:
    return docs.withColumns(
        {
            "score": -code_length["bits"] * math.log10(2),
            "total_bits": code_length["bits"],
            "bits_per_byte": code_length["bits"] / code_length["bytes"],
        }
    )


def _extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed gram per byte (that byte most significant) and the per-text offsets."""
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast("str")))
    )
    padded = pc.binary_join_element_wise(
        _END_MARKER * ORDER, pc.binary_join(words, " "), _END_MARKER, ""
    )
    data, offsets = flatten_to_bytes(padded)
    windows = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=(1,))
    is_within_text = np.ones(len(data), bool)
    is_within_text[concat_ranges(offsets[1:] - ORDER, np.full(len(texts), ORDER))] = (
        False
    )
    grams = windows[is_within_text]
    grams &= (1 << 8 * _NUM_INPUTS) - 1
    return grams, offsets - ORDER * np.arange(len(offsets))


def _index_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode grams into distinct values, an index per byte and per-text offsets."""
    grams, offsets = _extract_grams(texts)
    encoded = pa.array(grams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets


def _find_rare_grams(texts: pa.Array, frequent: BitCounts) -> pa.Array:
    """Return each text's distinct grams that have a context missing from ``frequent``."""
    unique_grams, gram_ids, offsets = _index_grams(texts)
    is_rare = np.zeros(len(unique_grams), bool)
    for start in range(0, len(unique_grams), _GRAMS_PER_BATCH):
        batch = slice(start, start + _GRAMS_PER_BATCH)
        # A gram's rarest context is the longest context of its last bit, so check only that one.
        is_rare[batch] = frequent.lacks(
            _compute_contexts(unique_grams[batch])[2][:, -1, -1]
        )
    positions = np.flatnonzero(is_rare[gram_ids])
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    text_ids, rare_ids = np.divmod(
        pd.unique(text_ids * len(unique_grams) + gram_ids[positions]), len(unique_grams)
    )
    lengths = np.bincount(text_ids, minlength=len(texts))
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), unique_grams[rare_ids])


def _compute_contexts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bit value, bit prefix (with a leading 1) and context hashes per gram and bit."""
    partial_bytes = (grams >> 8 * ORDER | 0x100)[:, None] >> np.arange(7, -1, -1)
    bits = partial_bytes & 1
    prefixes = partial_bytes >> 1
    lengths = np.arange(_NUM_INPUTS)
    history = (grams & (1 << 8 * ORDER) - 1)[:, None] >> 8 * (ORDER - lengths)
    keys = ((history << 3 | lengths)[:, None, :] << 8 | prefixes[..., None]).view(
        np.uint64
    )
    # SplitMix64 multipliers. Each step is invertible, so hashes never collide.
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        keys *= np.uint64(multiplier)
        keys ^= keys >> np.uint64(31)
    return bits, prefixes, keys.view(np.int64)


def _is_unseen(counts: np.ndarray) -> np.ndarray:
    return counts[..., 0] + counts[..., 1] == 0


def _predict(
    parameters: np.ndarray, counts: np.ndarray, prefixes: np.ndarray
) -> _Prediction:
    zeros, ones = counts[..., 0], counts[..., 1]
    inputs = np.log((ones + 0.4) / (zeros + 0.4))
    totals = zeros + ones
    levels = np.count_nonzero(totals, axis=2) + np.searchsorted(
        _COUNT_THRESHOLDS, totals[..., -1], "right"
    )
    weight_indices = ((levels * 8 + np.arange(8)) * _NUM_INPUTS)[..., None] + np.arange(
        _NUM_INPUTS
    )
    logits = np.einsum("gbi,gbi->gb", parameters[weight_indices], inputs)

    position = np.clip(logits + _MAX_LOGIT, 0, _NUM_KNOTS - 1.001)
    frac = position - np.floor(position)
    knot = _NUM_WEIGHTS + prefixes * _NUM_KNOTS + position.astype(np.int64)
    refined_logits = (
        logits + (1 - frac) * parameters[knot] + frac * parameters[knot + 1]
    )
    param_indices = np.dstack([weight_indices, knot, knot + 1])
    return _Prediction(
        inputs, refined_logits, param_indices, np.dstack([inputs, 1 - frac, frac])
    )


def _count_bits(grams: DataFrame) -> DataFrame:
    """Aggregate gram counts into one (context, zeros, ones) row per context."""

    def aggregate_by_context(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, _, contexts = _compute_contexts(batch["gram"].to_numpy())
            context_ids, unique_contexts = pd.factorize(contexts.ravel())
            bit_counts = [
                batch["n"].to_numpy()[:, None] * (bits == value) for value in (0, 1)
            ]
            sums = [
                np.bincount(context_ids, np.repeat(counts, _NUM_INPUTS))
                for counts in bit_counts
            ]
            yield pa.record_batch(
                [unique_contexts, *np.int64(sums)], ["context", "zeros", "ones"]
            )

    # Sorting co-locates grams that share contexts, so each batch can pre-aggregate them.
    partial_counts = grams.sort("gram").mapInArrow(
        aggregate_by_context, "context bigint, zeros bigint, ones bigint"
    )
    return partial_counts.groupBy("context").sum("zeros", "ones").toDF(*_COUNT_COLUMNS)


def _split_by_frequency(
    contexts: DataFrame, count: int, capacity: int
) -> tuple[BitCounts, DataFrame | None]:
    """Split contexts into at most ``capacity`` frequent ones and the rest, keeping ties together."""
    columns = ["context", *[col(name).cast("float") for name in ("zeros", "ones")]]
    if count <= capacity:
        return BitCounts.of(contexts.select(columns).toArrow()), None
    # Eight log-scale buckets per doubling limit the histogram to a few hundred rows for any corpus.
    bucket = floor(8 * log2(col("zeros") + col("ones")))
    buckets, sizes = zip(
        *sorted(contexts.groupBy(bucket).count().collect(), reverse=True)
    )
    is_rare = bucket <= buckets[np.searchsorted(np.cumsum(sizes), capacity, "right")]
    frequent, rare = (
        contexts.where(condition).select(columns) for condition in (~is_rare, is_rare)
    )
    return BitCounts.of(frequent.toArrow()), rare


def _lookup_rare_contexts(
    keyed_grams: DataFrame, frequent: BitCounts, rare: DataFrame
) -> DataFrame:
    """Join (key, gram) rows to their rare contexts, returning (key, context, zeros, ones) rows."""

    def find_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _GRAMS_PER_BATCH):
                chunk = batch.slice(start, _GRAMS_PER_BATCH)
                _, _, contexts = _compute_contexts(chunk["gram"].to_numpy())
                missing_indices = np.nonzero(frequent.lacks(contexts))
                keys = chunk["key"].take(missing_indices[0])
                yield pa.record_batch(
                    {"key": keys, "context": contexts[missing_indices]}
                )

    contexts = keyed_grams.select("key", "gram").mapInArrow(
        find_missing_contexts, "key bigint, context bigint"
    )
    return contexts.join(rare, "context").select("key", *_COUNT_COLUMNS)


def _fit_parameters(
    grams: DataFrame, num_grams: int, table: BitCounts, rare: DataFrame | None
) -> np.ndarray:
    """Hash-partition grams into fixed-size shards, train online on each and average the results."""
    initial = _initial_parameters()

    def train_shard(shard: pa.Table, counts: BitCounts | _JoinedCounts) -> pa.Table:
        shard = shard.sort_by("gram")
        delta = (
            _train_adagrad_epoch(
                initial, counts, shard["gram"].to_numpy(), shard["n"].to_numpy()
            )
            - initial
        )
        # Use fixed-point integers so the sum doesn't depend on aggregation order.
        return pa.table(
            {
                "at": np.arange(_NUM_PARAMETERS),
                "change": np.int64(delta * _FIXED_POINT_SCALE),
            }
        )

    num_shards = max(1, math.ceil(num_grams / _GRAMS_PER_LEARNER))
    schema = "at bigint, change bigint"
    sharded = grams.withColumn("key", pmod(xxhash64("gram"), lit(num_shards)))
    gram_groups = sharded.repartition(num_shards, "key").groupBy("key")
    if rare is None:
        deltas = gram_groups.applyInArrow(
            lambda shard: train_shard(shard, table), schema
        )
    else:
        rare_groups = (
            _lookup_rare_contexts(sharded, table, rare)
            .repartition(num_shards, "key")
            .groupBy("key")
        )
        deltas = gram_groups.cogroup(rare_groups).applyInArrow(
            lambda shard, entries: train_shard(
                shard, _JoinedCounts(table, BitCounts.of(entries))
            ),
            schema,
        )
    sums = deltas.groupBy("at").agg(F.sum("change").alias("change")).toArrow()
    total_delta = np.bincount(
        sums["at"].to_numpy(), sums["change"].to_numpy(), _NUM_PARAMETERS
    )
    return (initial + total_delta / _FIXED_POINT_SCALE / num_shards).astype(np.float32)


def _initial_parameters() -> np.ndarray:
    """Return initial weights on the two longest seen contexts and an identity probability map."""
    weights = np.zeros((_NUM_LEVELS, 8, _NUM_INPUTS))
    for level in range(1, _NUM_LEVELS):
        longest = min(level, _NUM_INPUTS) - 1
        weights[level, :, longest] += 0.75
        weights[level, :, max(longest - 1, 0)] += 0.25
    return np.pad(weights.ravel(), (0, _NUM_PARAMETERS - _NUM_WEIGHTS))


def _train_adagrad_epoch(
    initial: np.ndarray,
    table: BitCounts | _JoinedCounts,
    grams: np.ndarray,
    frequencies: np.ndarray,
) -> np.ndarray:
    """Run one AdaGrad epoch over the grams, oversampling the frequent ones."""
    repeats = np.ceil(frequencies / frequencies.mean()).astype(np.int64)
    shuffled_ids = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(grams)), repeats)
    )
    sample_weights = frequencies / repeats / frequencies.mean()
    parameters = initial.copy()
    grad_sq_sum = np.ones(_NUM_PARAMETERS)
    for start in range(0, len(shuffled_ids), _GRAMS_PER_STEP):
        batch = shuffled_ids[start : start + _GRAMS_PER_STEP]
        bits, prefixes, contexts = _compute_contexts(grams[batch])
        # Leave-one-out: exclude each bit's own count to match how unseen text is scored.
        counts = np.maximum(table.after(contexts) - np.eye(2)[bits][:, :, None], 0)
        prediction = _predict(parameters, counts, prefixes)
        errors = (bits - sigmoid(prediction.logits)) * sample_weights[batch, None]
        grad_terms = prediction.factors * errors[..., None]
        gradient = np.bincount(
            prediction.used.ravel(), grad_terms.ravel(), _NUM_PARAMETERS
        )
        grad_sq_sum += gradient**2
        parameters += _CORPUS_LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return parameters


def _compute_adaptive_code_lengths(
    lookup_logits: Callable[[np.ndarray], np.ndarray],
    gram_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute code lengths in nats with a per-text online mixer. Texts must be sorted longest first.

    Each block is scored before it updates the weights. A text's last block is padded with bytes
    whose logits are all zero, so each has no gradient and costs exactly 8 bits, which are subtracted.
    """
    weights = np.zeros((len(starts), _NUM_INPUTS + 1, 1), np.float32)
    weights[:, 0] = 1
    grad_sq_sum = np.full_like(weights, 8 * _BLOCK_BYTES)
    nats = -(-lengths % _BLOCK_BYTES) * 8 * math.log(2)
    for offset in range(0, lengths[0], _BLOCK_BYTES):
        active = slice(np.count_nonzero(lengths > offset))
        positions = offset + np.arange(_BLOCK_BYTES)
        block_gram_ids = gram_ids.take(starts[active, None] + positions, mode="clip")
        block_gram_ids[positions >= lengths[active, None]] = -1
        inputs = lookup_logits(block_gram_ids).reshape(
            len(block_gram_ids), -1, _NUM_INPUTS + 1
        )

        odds_against = np.exp(np.minimum(-(inputs @ weights[active]), 60))
        nats[active] += np.log1p(odds_against).sum(axis=(1, 2), dtype=np.float64)
        gradient = inputs.transpose(0, 2, 1) @ (odds_against / (1 + odds_against))
        grad_sq_sum[active] += gradient**2
        weights[active] += _TEXT_RATE * gradient / np.sqrt(grad_sq_sum[active])
    return nats
