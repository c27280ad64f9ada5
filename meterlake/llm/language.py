"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory 39, 1993).

A text is parsed into the longest phrases that occur in a sample of each language. Encoding a phrase
costs log2(sample length) bits, so the phrase count times that cost, per byte of text, estimates
the cross entropy. The language with the lowest cross entropy is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_like,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from meterlake.errors import InvalidArgument
from meterlake.llm.batches import flatten_to_bytes, map_texts, to_struct_array
from meterlake.llm.suffix_automaton import SuffixAutomaton

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_RESULT_FIELDS = {"lang_pred": "string", "score": "double", "cross_entropy": "double"}


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one suffix automaton per language, sorted by name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the columns that ``identify_language`` adds."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items())
        normalized = when(_has_letter(text), _normalize_text(text))
        # Large chunks let the automata vectorize over many texts at once.
        return map_texts(normalized, self._predict, schema, chunk_bytes=32 << 20)

    def _predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        lengths = np.maximum(np.diff(offsets), 1)
        is_undetermined = (np.diff(offsets) == 0) | (not self.automata)
        automata = self.automata or {UNDETERMINED: SuffixAutomaton.of(b"")}

        phrase_counts = np.array(
            [automaton.count_phrases(data, offsets) for automaton in automata.values()]
        )
        phrase_bits = np.log2(
            [automaton.sample_bytes + 2 for automaton in automata.values()]
        )
        bits = phrase_counts * phrase_bits[:, None]
        best_idx = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        confidence = 1 / np.exp((min_bits - bits) / phrase_bits.mean()).sum(axis=0)
        match_ratio = 1 - phrase_counts[best_idx, np.arange(len(texts))] / lengths
        languages = pa.array([*automata, UNDETERMINED])
        return to_struct_array(
            lang_pred=languages.take(
                np.where(is_undetermined, len(automata), best_idx)
            ),
            score=np.where(is_undetermined, 0.0, confidence * match_ratio),
            cross_entropy=pa.array(min_bits / lengths, mask=is_undetermined),
        )


def fit_language_model(
    docs: DataFrame, max_passages: int = 256, passage_chars: int = 256
) -> LanguageModel:
    """Fit a model on each non-null ``lang`` in ``docs`` that has a text containing a letter.

    Each language's sample has up to ``max_passages`` passages of ``passage_chars`` characters, each
    from a different text. Sampling is by text hash, so duplicates count once and the result doesn't
    depend on partitioning. Raises ``InvalidArgument`` for more than ``MAX_LANGUAGES`` languages,
    because the model is shipped to every task.
    """
    text_hash = xxhash64("text")
    start = pmod(
        shiftright(text_hash, 24), greatest(length("text") - passage_chars, lit(1))
    )
    candidates = docs.filter(col("lang").isNotNull() & _has_letter("text")).select(
        col("lang").cast("string"),
        pmod(text_hash, lit(max_passages)).alias("seat"),
        struct(
            text_hash, substring("text", start + 1, passage_chars).alias("text")
        ).alias("passage"),
    )
    # Grouping by hash bucket ("seat") spreads even the most common language across many tasks.
    passages = candidates.groupBy("lang", "seat").agg(F.min("passage").alias("passage"))
    sample_text = _normalize_text(
        array_join(sort_array(collect_list("passage"))["text"], " ")
    )
    samples = (
        passages.groupBy("lang")
        .agg(sample_text)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(samples) > MAX_LANGUAGES:
        raise InvalidArgument(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageModel(
        {lang: SuffixAutomaton.of(text.encode()) for lang, text in samples}
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``cross_entropy`` (bits per byte), using the full text.

    The score ranges from 0 to 1. It is the predicted language's softmax probability, where each
    phrase saved is worth a factor of e, times the fraction of bytes that continue a phrase. It is
    therefore low for both ambiguous texts and texts unlike any sample. Ties are broken
    alphabetically.

    Null texts, empty texts and texts without letters get ``und`` with score 0, as does every text
    if the model has no languages. Duplicate rows are each scored, empty input produces empty
    output, and existing columns with the same names are overwritten.
    """
    prediction = model.predict("text")
    return docs.withColumns({name: prediction[name] for name in _RESULT_FIELDS})


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged.

    A model with no languages can't score texts, so every text containing a letter is kept.
    """
    if not model.automata:
        return docs.filter(_has_letter("text"))
    return docs.filter(model.predict("text")["score"] >= min_score)


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _normalize_text(text: Column | str) -> Column:
    """Lowercase the text and replace each run of non-letters with a single space."""
    return regexp_replace(lower(text), r"(?! \p{L})[^\p{L}\p{M}]+", " ")
