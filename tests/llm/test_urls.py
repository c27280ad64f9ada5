"""Test URL classification. All hosts are fictitious."""

import pytest
from pyspark.sql.functions import col, concat, lit

from meterlake.llm.bloom import FilterCascade
from meterlake.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tests.building import collect_tuples
from tests.llm.odd_corpus import (
    assert_other_columns_preserved,
    table,
    with_clashing_columns,
)

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "a.test", "/x"),
    UrlRule(BLOCK, "test", "/x/y"),
]
ENTRIES = ["Bad.test", "bad.test", " spam.example.net ", "ok.test/Page", None, ""]
CASES = {
    None: ("", "", None, ALLOW),
    "bad.test/no-scheme": ("", "", None, ALLOW),
    "http://": ("", "", None, ALLOW),
    "HTTP://WWW.BAD.TEST/A?b#c": ("www.bad.test", "/A", None, BLOCK),
    "http://user@bad.test.:80": ("user@bad.test.:80", "", None, BLOCK),
    "http://notbad.test/?u=http://bad.test/": ("notbad.test", "/", None, ALLOW),
    "http://bad.test.org/": ("bad.test.org", "/", None, ALLOW),
    "http://ok.test/Page#top": ("ok.test", "/Page", None, BLOCK),
    "http://ok.test/page": ("ok.test", "/page", None, ALLOW),
    "http://É.net": ("É.net", "", None, ALLOW),
    "http://x.net/\nen": ("x.net", "/\nen", "net/", BLOCK),
    "http://planet/": ("planet", "/", None, ALLOW),
    "http://spam.example.net/en/1": (
        "spam.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "http://a.test/x/y": ("a.test", "/x/y", "test/x/y", BLOCK),
    f"http://{'a.' * 50_000}bad.test/": (f"{'a.' * 50_000}bad.test", "/", None, BLOCK),
}


@pytest.mark.parametrize("entries_per_cascade", [100, 2])
def test_rules_and_blocklist_on_edge_case_urls(spark, entries_per_cascade):
    pages = with_clashing_columns(
        table(spark, "pages", [(None, url) for url in CASES] * 2)
    )
    blocklist = table(spark, "blocklist", zip(ENTRIES))
    classified_df = classify_urls(pages, blocklist, RULES, entries_per_cascade)
    rows = collect_tuples(classified_df, "url", "host", "path", "rule", "verdict")
    assert len(rows) == 2 * len(CASES) and {row[0]: row[1:] for row in rows} == CASES
    assert_other_columns_preserved(
        classified_df, "host", "path", "rule", "verdict", "listed"
    )


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(100_000).select(concat(lit("site"), "id").alias("key"), "id")
    cascade = FilterCascade.of(
        universe.filter("id % 20 = 0"), universe.union(universe.limit(9))
    )
    assert len(cascade.levels) >= 4
    assert universe.filter(cascade.levels[0].may_hold(col("key"))).count() > 5000
    matched_ids = collect_tuples(universe.filter(cascade.holds(col("key"))), "id")
    assert matched_ids == [(n,) for n in range(0, 100_000, 20)]
    assert sum(len(level.words) for level in cascade.levels) * 64 < 20 * 5000


def test_handles_empty_pages_and_empty_blocklist(spark):
    pages = table(spark, "pages", [(1, "http://bad.test/")])
    blocklist = table(spark, "blocklist", zip(ENTRIES))
    assert classify_urls(pages.limit(0), blocklist).isEmpty()
    assert collect_tuples(classify_urls(pages, blocklist.limit(0)), "verdict") == [
        (ALLOW,)
    ]


def test_plan_has_no_join_shuffle_or_python_udf(spark, sample_dir, capsys):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    classify_urls(pages, table(spark, "blocklist", zip(ENTRIES)), RULES).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Join", "Exchange", "Python"))
