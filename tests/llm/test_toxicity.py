"""Test the classifier chain. All texts and abusive words are synthetic."""

from random import Random

import numpy as np
import pytest

from meterlake.llm import toxicity
from meterlake.llm.logistic import Feature, fit_logistic, sigmoid
from meterlake.llm.toxicity import classify, drop_flagged, fit_chain
from tests.building import collect_tuples
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    assert_other_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

CUES = {
    "insult": ["blorf", "Gnurk", "zibbet"],
    "threat": ["wrathum", "SMOTE", "dreggle"],
}
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 1200 documents, training labels for the first 900, and ground truth for all."""
    rng, texts, ground_truth = Random(1), [], []
    for doc_id in range(1200):
        flags = [rng.random() < 0.15 for _ in CUES]
        cues = [
            cue
            for words, flag in zip(CUES.values(), flags)
            for cue in rng.sample(words, 2 * flag)
        ]
        texts.append(f"{generate_text(doc_id, rng.randint(5, 80))}, {', '.join(cues)}.")
        ground_truth.append((doc_id, *flags, any(flags)))
    labels = spark.createDataFrame(ground_truth[:900], ["doc_id", *CATEGORIES])
    return make_documents(spark, texts), labels, ground_truth


@pytest.fixture(scope="module")
def chain(corpus):
    return fit_chain(*corpus[:2], CATEGORIES)


def test_chain_predicts_held_out_labels_and_uses_upstream_predictions(corpus, chain):
    docs, _, ground_truth = corpus
    assert (
        collect_tuples(classify(docs, chain), "doc_id", *CATEGORIES)[900:]
        == ground_truth[900:]
    )
    assert [len(classifier.earlier) for classifier in chain.links.values()] == [0, 1, 2]
    assert (chain.links["toxic"].earlier > 1).all()


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    rng, correlations = Random(2), []
    random_labels = [rng.random() < 0.5 for _ in range(200)]
    labels = spark.createDataFrame(
        [(n, y, y) for n, y in enumerate(random_labels)], ["doc_id", "a", "b"]
    )
    original_fit = toxicity._TrainingSample.fit

    def spy_on_fit(sample, targets, used, earlier):
        classifier, probabilities = original_fit(sample, targets, used, earlier)
        correlations.append(
            np.corrcoef(targets, earlier[0] if earlier else probabilities)[0, 1]
        )
        return classifier, probabilities

    monkeypatch.setattr(toxicity._TrainingSample, "fit", spy_on_fit)
    fit_chain(
        make_documents(spark, [generate_text(n, 300) for n in range(200)]),
        labels,
        ["a", "b"],
    )
    in_sample_corr, *_, out_of_fold_corr = correlations
    assert in_sample_corr > 0.6 and abs(out_of_fold_corr) < 0.25


def test_edge_case_rows_are_not_flagged_and_trailing_cues_are_detected(spark, chain):
    classified_df = classify(make_edge_case_documents(spark), chain)
    assert collect_tuples(classified_df, "toxic") == [(False,)] * len(EDGE_CASE_DOCS)
    assert_other_columns_preserved(classified_df, "toxic", "toxic_probability")
    long_docs = make_documents(
        spark, [generate_text(1, 50_000) + " blorf gnurk", generate_text(1, 50_000)]
    )
    assert collect_tuples(drop_flagged(long_docs, chain, "toxic"), "doc_id") == [(1,)]


@pytest.mark.parametrize(
    "rows", [[], [(3, 1)], [(0, None), (None, 1), (3, 0), (3, 0), (999, 1)]]
)
def test_flags_nothing_without_examples_of_both_classes(spark, rows):
    docs = make_edge_case_documents(spark)
    chain = fit_chain(
        docs, spark.createDataFrame(rows, "doc_id long, toxic int"), ["toxic"]
    )
    assert drop_flagged(docs, chain, "toxic").count() == len(EDGE_CASE_DOCS)


@pytest.mark.parametrize(("max_docs", "max_terms"), [(50, 10**6), (900, 2000)])
def test_training_sample_respects_size_limits(corpus, max_docs, max_terms):
    sample = toxicity._TrainingSample.draw(*corpus[:2], CATEGORIES, max_docs, max_terms)
    assert 10 < len(sample.labels) <= max_docs and len(sample.rows) <= max_terms


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(3)
    inputs = rng.random((20_000, 4)) < 0.3
    targets = (rng.random(20_000) < sigmoid(inputs @ [2.0, -1.0, 0.0, 0.5] - 1)).astype(
        float
    )
    features = [
        Feature(np.flatnonzero(column), np.ones(column.sum())) for column in inputs.T
    ]
    weights, bias = fit_logistic(features, targets, np.ones(20_000, bool), 0.1, 0.1)
    np.testing.assert_allclose([*weights, bias], [2.0, -1.0, 0.0, 0.5, -1.0], atol=0.12)
