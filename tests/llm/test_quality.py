import math
from collections import Counter
from random import Random

import pytest

from meterlake.llm.quality import fit_likelihood_ratio, score_quality, add_text_stats
from tests.building import collect_tuples
from tests.llm import plainly
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    assert_other_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def assert_counts_match_reference(rows):
    for row in rows:
        expected = plainly.text_counts(row.text)
        assert {name: row[name] for name in expected} == expected, row.text


def test_text_stats_handle_overlapping_repeats(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "a ", "b\n"], k=n % 60)) for n in range(400)
    ]
    assert_counts_match_reference(
        add_text_stats(make_documents(spark, texts)).collect()
    )


def test_edge_case_rows_get_stats_and_only_base_rules_apply_without_trusted_texts(
    spark,
):
    docs = make_edge_case_documents(spark)
    scored_df = score_quality(docs, fit_likelihood_ratio(docs.limit(0), docs))
    assert_other_columns_preserved(scored_df, "kept", "n_words")
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert_counts_match_reference(rows)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert (row.kept, row.log_ratio) == (not row.base_failed, 0)


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, [*words[1:], ""])]

    trusted = ["a b a " * 900]
    raw = ["a b a " * 900, "c c b " * 5000]
    buckets = 4096
    trusted_counts, raw_counts = (
        Counter(g for text in texts for g in extract_ngrams(text))
        for texts in (trusted, raw)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (trusted_counts[ngram] + buckets * raw_prob)
            / (trusted_counts.total() + buckets)
            / raw_prob
        )

    model = fit_likelihood_ratio(
        make_documents(spark, trusted), make_documents(spark, raw), buckets
    )
    for row in score_quality(make_documents(spark, [*raw, "b c new"]), model).collect():
        ratios = [log_ratio(ngram) for ngram in extract_ngrams(row.text)]
        assert row.log_ratio == pytest.approx(sum(ratios) / len(ratios), abs=1e-5)


def test_drops_boilerplate_and_keeps_unlabelled_prose(spark):
    clean = [generate_text(n, 150) for n in range(300)]
    # Deliberately corrupted to resemble a navigation bar.
    boilerplate = [generate_text(n, 150).replace(" ", " | ") for n in range(300, 330)]
    docs = make_documents(spark, clean + boilerplate)
    scored_df = score_quality(
        docs, fit_likelihood_ratio(docs.filter("doc_id < 150"), docs)
    )
    assert collect_tuples(scored_df.filter("kept"), "doc_id") == [
        (n,) for n in range(300)
    ]
