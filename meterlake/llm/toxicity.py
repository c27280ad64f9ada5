"""Multi-label toxicity prediction with a classifier chain (Read et al., Machine Learning 85, 2011).

Each category has a linear model over the text's terms and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so their weights reflect
how reliable they will be on unseen texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, xxhash64

from meterlake.errors import InvalidArgument
from meterlake.llm.batches import lengths_to_offsets, map_texts
from meterlake.llm.corpus import sample_labelled_docs
from meterlake.llm.logistic import Feature, fit_logistic, sigmoid
from meterlake.sources.scratch import materialise

_TERM = re.compile(r"\w+|[^\w\s]+")
_STEM_LENGTHS = (4, 6)
# A term is selected as a feature if its G-test against the category is significant at p = 0.01.
_MIN_ASSOCIATION = 6.63
_MAX_INPUT_TERMS = 4096
_L1, _L2 = 0.3, 0.05


@dataclass(frozen=True)
class CategoryClassifier:
    """Linear model for one category: term weights, weights for preceding categories, and a bias."""

    terms: dict[str, float]
    earlier: np.ndarray
    bias: float


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers, in the order they are applied."""

    links: dict[str, CategoryClassifier]

    def probabilities(self, text: Column | str) -> dict[str, Column]:
        """Predict each category's probability. Texts without terms get the bias-driven baseline."""
        models = list(self.links.values())

        def predict(texts: pa.Array) -> pa.Array:
            probs = np.zeros((len(texts), len(models)))
            for row, terms in enumerate(map(_extract_terms, texts.to_pylist())):
                probs[row] = [
                    sum(
                        sorted(model.terms[term] for term in model.terms.keys() & terms)
                    )
                    for model in models
                ]
            for i, model in enumerate(models):
                chain_logits = probs[:, :i] @ model.earlier
                probs[:, i] = sigmoid(probs[:, i] + chain_logits + model.bias)
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(models), probs.ravel()
            )

        predictions = map_texts(text, predict, "array<double>")
        return {category: predictions[i] for i, category in enumerate(self.links)}


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 5,
    max_docs: int = 20_000,
    max_terms: int = 6_000_000,
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has a ``doc_id`` and a 0/1 column per category.

    The training sample is capped at ``max_docs`` labelled documents and ``max_terms`` total terms.
    Texts are deduplicated, keeping the maximum of each label. A null label excludes the row from
    that category only. A category without both positive and negative examples is never predicted.
    """
    if folds < 2 or not categories:
        raise InvalidArgument("a chain needs at least one category and two folds")
    sample = _TrainingSample.draw(docs, labels, categories, max_docs, max_terms)
    fold = np.arange(len(sample.labels)) % folds
    models, oof_probs = {}, []
    for category, targets in zip(categories, sample.labels.T):
        has_label = ~np.isnan(targets)
        models[category], _ = sample.fit(targets, has_label, oof_probs)
        if len(models) < len(categories):
            probs = [
                sample.fit(targets, has_label & (fold != k), oof_probs)[1]
                for k in range(folds)
            ]
            oof_probs.append(np.array(probs)[fold, np.arange(len(fold))])
    return ClassifierChain(models)


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a boolean ``<category>`` flag and a ``<category>_probability`` column per category.

    Texts are not truncated, and null or empty texts contribute no terms. A flag is set when the
    probability is at least ``threshold``. Duplicate rows are each classified, empty input gives
    empty output, and existing columns with the same names are overwritten.
    """
    columns = {}
    for category, prob in chain.probabilities("text").items():
        columns |= {category: prob >= threshold, f"{category}_probability": prob}
    return docs.withColumns(columns)


def drop_flagged(
    docs: DataFrame, chain: ClassifierChain, category: str, threshold: float = 0.5
) -> DataFrame:
    """Drop rows that ``classify`` would flag for ``category``, leaving the rest unchanged."""
    return docs.filter(chain.probabilities("text")[category] < threshold)


def _extract_terms(text: str) -> set[str]:
    """Extract words and punctuation runs, plus prefix stems to match inflected forms."""
    words = set(_TERM.findall(text.lower()))
    return words | {
        f"{word[:n]}-" for n in _STEM_LENGTHS for word in words if len(word) >= n
    }


@dataclass(frozen=True)
class _TrainingSample:
    """Labelled texts stored as an inverted index from terms to rows."""

    labels: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_docs: int,
        max_terms: int,
    ) -> _TrainingSample:
        def list_terms(texts: pa.Array) -> pa.Array:
            return pa.array(
                [sorted(_extract_terms(t)) for t in texts.to_pylist()],
                pa.list_(pa.string()),
            )

        names = [f"label_{i}" for i in range(len(categories))]
        flags = [
            col(category).cast("boolean").cast("double") for category in categories
        ]
        labelled = (
            labels.select("doc_id", *flags)
            .toDF("doc_id", *names)
            .dropna("all", None, names)
        )
        texts = (
            sample_labelled_docs(docs, labelled, max_docs).groupBy("text").max(*names)
        )
        sample = materialise(
            texts.toDF("text", *names).select(
                xxhash64("text").alias("lot"),
                map_texts("text", list_terms, "array<string>").alias("terms"),
                *names,
            )
        )
        sizes = (
            sample.select("lot", size("terms").alias("size"), *names)
            .toArrow()
            .sort_by("lot")
        )
        cutoff = np.searchsorted(np.cumsum(sizes["size"]), max_terms, "right")
        if cutoff < len(sizes):
            sample = sample.filter(col("lot") < sizes["lot"][cutoff].as_py())

        # Keep only the dictionary-encoded terms, so the strings are never in memory twice.
        terms = pc.list_flatten(
            sample.sort("lot").toArrow()["terms"]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        terms, sizes = terms.combine_chunks(), sizes[:cutoff]
        term_ids = terms.indices.to_numpy()
        rows = np.repeat(
            np.arange(len(sizes), dtype=np.int32), sizes["size"].to_numpy()
        )
        return cls(
            labels=np.column_stack([sizes[name].to_numpy() for name in names]),
            vocabulary=terms.dictionary,
            starts=lengths_to_offsets(np.bincount(term_ids)),
            rows=rows[np.argsort(term_ids, kind="stable")],
        )

    def fit(
        self, targets: np.ndarray, train_mask: np.ndarray, oof_probs: list[np.ndarray]
    ) -> tuple[CategoryClassifier, np.ndarray]:
        """Fit on the ``train_mask`` rows; return the model and its probabilities for all rows."""
        # Training on positive examples alone would classify every text as positive.
        train_mask = train_mask & (targets[train_mask] == 0).any()
        term_ids = self._cues(train_mask & (targets == 1), train_mask)
        postings = [self.rows[self.starts[i] : self.starts[i + 1]] for i in term_ids]
        features = [Feature(np.arange(len(targets)), probs) for probs in oof_probs]
        # Term weights must be non-negative, or padding a text with benign terms would evade the filter.
        features += [Feature(rows, np.ones(len(rows)), floor=0.0) for rows in postings]
        weights, bias = fit_logistic(features, targets, train_mask, _L1, _L2)

        logits = np.full(len(targets), bias)
        for i in np.flatnonzero(weights):
            logits[features[i].rows] += weights[i] * features[i].values
        terms = zip(
            self.vocabulary.take(term_ids).to_pylist(),
            weights[len(oof_probs) :].tolist(),
        )
        term_weights = {term: weight for term, weight in terms if weight}
        return CategoryClassifier(
            term_weights, weights[: len(oof_probs)], bias
        ), sigmoid(logits)

    def _cues(self, positive_mask: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
        """Select ids of terms significantly more common in positive rows, ranked by G statistic."""

        def entropy(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
            class_counts = positives, total - positives
            return -sum(
                n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
                for n in class_counts
            )

        pos_freq, doc_freq = (
            np.add.reduceat(mask[self.rows], self.starts[:-1], dtype=np.int64)
            for mask in (positive_mask, train_mask)
        )
        n_pos = positive_mask.sum()
        n_docs = train_mask.sum()
        candidates = np.flatnonzero(
            (pos_freq > 1) & (pos_freq * n_docs > doc_freq * n_pos)
        )
        pos_freq = pos_freq[candidates]
        doc_freq = doc_freq[candidates]
        absent_entropy = entropy(n_pos - pos_freq, n_docs - doc_freq)
        g_statistic = 2 * (
            entropy(n_pos, n_docs) - entropy(pos_freq, doc_freq) - absent_entropy
        )
        top_indices = np.argsort(-g_statistic, kind="stable")[:_MAX_INPUT_TERMS]
        return candidates[top_indices[g_statistic[top_indices] >= _MIN_ASSOCIATION]]
