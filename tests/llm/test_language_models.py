import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meterlake.errors import InvalidArgument
from meterlake.llm import context_mixing
from meterlake.llm.context_mixing import (
    ORDER,
    ContextMixer,
    fit_context_mixer,
    score_compression,
)
from meterlake.llm.logistic import sigmoid
from meterlake.llm.unigram import fit_unigrams, score_unigrams
from tests.building import collect_tuples
from tests.llm import plainly
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

TRAINING_TEXTS = [generate_text(n, 200) for n in range(100, 300)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixer(make_documents(spark, TRAINING_TEXTS), slot_bits=20)


def bits_per_byte(model, text):
    (code_length,) = model.code_lengths(pa.array([text])).to_pylist()
    return code_length["bits"] / code_length["bytes"]


def encode_ngram(text: bytes):
    return int.from_bytes(text[-ORDER - 1 :], "little")


def test_bits_per_byte_is_near_entropy_only_for_in_distribution_text(model):
    text = generate_text(1, 5000)
    # Each word has 4 possible lengths (2 bits) and each syllable has 8 possible values (3 bits).
    entropy = sum(2 + 3 * len(word) // 2 for word in text.split()) / len(text)
    assert 0.98 * entropy < bits_per_byte(model, text) < 1.15 * entropy
    shuffled = "".join(Random(1).sample(text, len(text)))
    assert all(
        bits_per_byte(model, outlier) > 2 * entropy
        for outlier in (shuffled, generate_text(1, 99, "bb"))
    )


@pytest.mark.parametrize("context", [b"kalo", b" ka ", b"\n\n\n\n", b"qqqq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array([encode_ngram(context + bytes([byte])) for byte in range(256)])
    probabilities = sigmoid(model._support(ngrams)[..., 0].astype(float)).prod(axis=1)
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_count_table_covers_all_training_texts(model):
    _, _, contexts = context_mixing._compute_contexts(
        np.array([encode_ngram(b"kalo ")])
    )
    first_bit_counts = model.table.after(contexts)[0, 0].sum(axis=1)
    corpus = "".join(f"{text}\n" for text in TRAINING_TEXTS)
    assert first_bit_counts.tolist() == [
        len(corpus),
        *[corpus.count("kalo"[-n:]) for n in range(1, 5)],
    ]


def test_bit_counts_are_exact_per_context(model):
    padded = [b"\n" * ORDER + text.encode() + b"\n" for text in TRAINING_TEXTS]
    ngrams = Counter(
        encode_ngram(data[: i + 1]) for data in padded for i in range(ORDER, len(data))
    )
    bits, _, contexts = context_mixing._compute_contexts(np.array(list(ngrams)))
    frequencies, expected = list(ngrams.values()), {}
    for (row, bit_index, _), context in np.ndenumerate(contexts):
        expected.setdefault(context, [0, 0])[bits[row, bit_index]] += frequencies[row]
    assert model.table.after(np.array(list(expected))).tolist() == list(
        expected.values()
    )


@pytest.mark.parametrize("slot_bits", [0, 10])
def test_scores_are_independent_of_lookup_table_size(spark, model, slot_bits):
    small_model = fit_context_mixer(make_documents(spark, TRAINING_TEXTS), slot_bits)
    scored_dfs = [
        score_compression(make_edge_case_documents(spark), mixer)
        for mixer in (small_model, model)
    ]
    actual, expected = (collect_tuples(df, "doc_id", "total_bits") for df in scored_dfs)
    assert [bits for _, bits in actual] == pytest.approx(
        [bits for _, bits in expected], rel=1e-9
    )
    assert (
        len(actual) == len(EDGE_CASE_DOCS)
        and scored_dfs[0].columns == scored_dfs[1].columns
    )
    assert np.array_equal(small_model.parameters, model.parameters)
    assert len(small_model.table.contexts) - 1 <= 1 << slot_bits
    with pytest.raises(InvalidArgument):
        small_model.code_lengths(pa.array(["ka lo"]))


def test_training_and_online_adaptation_improve_compression(model, monkeypatch):
    untrained = ContextMixer(model.table, context_mixing._initial_parameters())
    assert bits_per_byte(model, generate_text(2, 5000)) < bits_per_byte(
        untrained, generate_text(2, 5000)
    )
    foreign_text = generate_text(1, 3000, "bb")
    adaptive_bits_per_byte = bits_per_byte(model, foreign_text)
    monkeypatch.setattr(context_mixing, "_TEXT_RATE", 0.0)
    assert adaptive_bits_per_byte < 0.9 * bits_per_byte(model, foreign_text)


@pytest.mark.parametrize("kept_grams", [20, 10_000])
def test_code_lengths_match_bit_by_bit_reference(model, monkeypatch, kept_grams):
    monkeypatch.setattr(context_mixing, "_KEPT_GRAMS", kept_grams)
    texts = ["", " Ka\tLO \n", generate_text(7, 90), generate_text(7, 70, "bb")]
    for text, actual in zip(texts, model.code_lengths(pa.array(texts)).to_pylist()):
        data = b"\n" * ORDER + " ".join(plainly.lower_words(text)).encode() + b"\n"
        weights = np.eye(ORDER + 2)[0]
        grad_sq_sum = 1024.0
        grad = 0.0
        bits = 0.0
        for bytes_read in range(1, len(data) - ORDER + 1):
            for inputs in model._support(
                np.array([encode_ngram(data[: ORDER + bytes_read])])
            )[0]:
                bits -= math.log2(sigmoid(inputs @ weights))
                grad = grad + inputs * sigmoid(-inputs @ weights)
            if bytes_read % 128 == 0:
                grad_sq_sum = grad_sq_sum + grad**2
                weights = weights + context_mixing._TEXT_RATE * grad / grad_sq_sum**0.5
                grad = 0.0
        assert actual == pytest.approx(
            {"bits": bits, "bytes": len(data) - ORDER}, rel=1e-3
        )


def test_edge_case_rows_score_the_same_batched_and_individually(spark, model):
    scored_df = score_compression(make_edge_case_documents(spark), model)
    assert_other_columns_preserved(scored_df, "score")
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        assert row.bits_per_byte == pytest.approx(
            bits_per_byte(model, row.text or ""), rel=1e-4
        )
        assert (
            row.score == pytest.approx(-row.total_bits * math.log10(2))
            and row.score < 0
        )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_model = fit_context_mixer(make_documents(spark, []), slot_bits=10)
    assert bits_per_byte(empty_model, "any text") == pytest.approx(8, rel=1e-4)


@pytest.mark.parametrize("frequent_bytes", [1, 2000, 1 << 30])
def test_unigram_scores_match_for_lookup_and_join(spark, frequent_bytes):
    training_texts = EDGE_CASE_TEXTS[::2]
    unigrams = fit_unigrams(make_documents(spark, training_texts))
    docs = make_edge_case_documents(spark).selectExpr("*", "text AS copy")
    scored_df = score_unigrams(docs, unigrams, frequent_bytes)
    assert_other_columns_preserved(scored_df, "n_tokens")
    rows = collect_tuples(scored_df, "copy", "n_tokens", "n_known", "base_score")
    reference_scorer = plainly.unigram_scorer(training_texts)
    assert len(rows) == len(EDGE_CASE_DOCS)
    for text, *actual in rows:
        assert actual == pytest.approx(reference_scorer(text), rel=1e-9)
