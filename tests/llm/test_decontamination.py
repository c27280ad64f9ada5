"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from random import Random

import pytest

from meterlake.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from tests.building import collect_tuples
from tests.llm import plainly
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    assert_other_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (3, 100), (2, 55)])
def test_matches_brute_force_for_full_truncated_and_edited_items(spark, width, percent):
    rng = Random(width)
    sizes = [1, 3, 5, 6, 9, 14, 20, 21, 36, 60, 130, 400]
    items = [
        (n, f"which of the following is {generate_text(n, size)}")
        for n, size in enumerate(sizes * 3)
    ]
    items += [
        (90, "ka lo"),
        (91, None),
        (92, "?!"),
        (None, generate_text(93, 12)),
        items[5],
    ]
    texts = [
        "Ka, lo!",
        "which of the following is",
        f"{generate_text(500, 30_000)} {items[4][1].upper()}",
    ]
    for seed in range(1000, 1300):
        words = (rng.choice(items)[1] or "").split()
        prefix = words[: round(len(words) * rng.uniform(0.7, 1.1))]
        edited = [word if rng.random() < 0.98 else "other" for word in prefix]
        texts.append(
            f"{generate_text(seed, seed % 50)} {', '.join(edited)} {generate_text(-seed, seed % 7)}"
        )

    rule = ContainmentRule(percent / 100, width)
    actual = find_contained_items(
        make_documents(spark, texts), table(spark, "benchmark", items), rule
    )
    expected = plainly.contained_items(enumerate(texts), items, width, percent)
    assert len(expected) > 50 and sorted(collect_tuples(actual), key=repr) == sorted(
        expected, key=repr
    )


def test_items_shorter_than_a_shingle_are_found_inside_longer_documents(spark):
    items = list(
        enumerate(
            ["zebra", "red fox", "one two three", "to be or not", generate_text(79, 20)]
        )
    )
    rows = [
        (n, f"{generate_text(n, 40)} {text.upper()}! {generate_text(n + 9, n)}")
        for n, text in items
    ]
    rows += [(8, "zebras and a fox, red, one two or three, to be or"), (9, "a red fox")]
    docs = table(spark, "documents", rows)
    benchmark = table(spark, "benchmark", items)
    expected = [*[(n, n, 1.0) for n, _ in items], (9, 1, 1.0)]
    assert collect_tuples(find_contained_items(docs, benchmark)) == expected
    assert collect_tuples(drop_contaminated(docs, benchmark), "doc_id") == [(8,)]


def test_rows_with_null_or_duplicate_ids_are_flagged_independently(spark):
    item = generate_text(77, 14)
    text_at_threshold = " ".join(item.split()[:-2])
    rows = [
        (None, item),
        (None, "clean"),
        (1, item),
        (1, item),
        (1, "clean"),
        (2, text_at_threshold),
    ]
    docs = with_clashing_columns(table(spark, "documents", rows))
    benchmark = table(spark, "benchmark", [(8, item), (7, item), (7, item)])

    flagged_df = flag_contaminated(docs, benchmark)
    assert collect_tuples(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "containment"
    ) == [
        (None, False, 0, None, 0.0),
        (None, True, 2, 7, 1.0),
        (1, False, 0, None, 0.0),
        *[(1, True, 2, 7, 1.0)] * 2,
        (2, True, 2, 7, 0.8),
    ]
    assert_other_columns_preserved(flagged_df, "contaminated", "item_id")
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_tuples(clean_df, "doc_id", "text") == [(None, "clean"), (1, "clean")]
    assert clean_df.columns == docs.columns


@pytest.mark.parametrize(
    "items", [[], [(1, None), (2, ""), (3, generate_text(78, 20))]]
)
def test_edge_case_documents_are_not_dropped(spark, items):
    clean_df = drop_contaminated(
        make_edge_case_documents(spark), table(spark, "benchmark", items)
    )
    assert clean_df.count() == len(EDGE_CASE_DOCS)
