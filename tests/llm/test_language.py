from random import Random

import pyarrow as pa
import pytest
import regex

from meterlake.llm.batches import flatten_to_bytes
from meterlake.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from meterlake.llm.suffix_automaton import SuffixAutomaton
from tests.building import collect_tuples
from tests.llm import plainly
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    assert_other_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n in range(100, 140)
        for lang in SYLLABLES
    ]
    return fit_language_model(
        table(spark, "documents", [*rows, (1, "12", "cc"), (2, "xyz", None)])
    )


@pytest.mark.parametrize("count", [1, 24, 25, 300])
def test_phrase_counts_match_naive_search(count):
    rng = Random(count)
    for sample in (b"", b"aaaa", bytes(rng.choices(b"abc", k=400)), bytes(range(256))):
        texts = [
            bytes(rng.choices(b"aaabbcz", k=rng.randrange(90))) for _ in range(count)
        ]
        actual = SuffixAutomaton.of(sample).count_phrases(
            *flatten_to_bytes(pa.array(texts))
        )
        assert actual.tolist() == [
            plainly.count_phrases(text, sample) for text in texts
        ]


def test_predicts_from_full_text_and_drops_unknown_scripts(spark, model):
    texts = [
        generate_text(1, 20).upper(),
        f"{generate_text(2, 2000)} {generate_text(2, 6000, 'bb')}",
        "漢字かな交じり文",
        None,
    ]
    docs = make_documents(spark, texts)
    predictions = collect_tuples(identify_language(docs, model), "doc_id", "lang_pred")
    assert predictions[:2] == [(0, "aa"), (1, "bb")]
    assert collect_tuples(drop_unidentified(docs, model), "doc_id") == [(0,), (1,)]


def test_only_texts_without_a_letter_are_undetermined(spark, model):
    predictions = identify_language(make_edge_case_documents(spark), model)
    assert_other_columns_preserved(predictions, "lang_pred", "score")
    rows = predictions.collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        assert row.lang_pred in (
            SYLLABLES if regex.search(r"\p{L}", row.text or "") else ["und"]
        )
        assert 0 <= row.score <= 1


def test_tie_breaks_alphabetically_with_low_score(spark):
    same_text_docs = table(
        spark,
        "documents",
        [(1, generate_text(1, 20), "zz"), (2, generate_text(1, 20), "mm")],
    )
    row = identify_language(same_text_docs, fit_language_model(same_text_docs)).first()
    assert row.lang_pred == "mm" and row.score < 0.5


def test_samples_are_bounded_and_do_not_depend_on_partitioning(spark):
    docs = table(
        spark, "documents", [(n, generate_text(n, 200), "aa") for n in range(100)]
    )
    single_partition, multi_partition = (
        fit_language_model(docs.repartition(n), 8, 50).automata["aa"] for n in (1, 5)
    )
    assert (
        single_partition.sample_bytes <= 8 * 51
        and (single_partition.edges == multi_partition.edges).all()
    )


def test_empty_model_keeps_all_texts_containing_letters(spark):
    model = fit_language_model(make_documents(spark, []))
    docs = make_documents(spark, ["word", "1", None])
    assert (
        collect_tuples(identify_language(docs, model), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert collect_tuples(drop_unidentified(docs, model), "text") == [("word",)]
