"""Allowing and blocking pages by their URL, with a few rules and a blocklist of any length.

The blocklist becomes a filter cascade over all the keys that the pages can ask for. So it is exact,
and the pages are never joined or shuffled, however many of them share a host. Only built-in
functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    col,
    concat,
    exists,
    explode_outer,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from meterlake.errors import InvalidArgument
from meterlake.functions.once import with_value
from meterlake.llm.bloom import FilterCascade
from meterlake.llm.text import ascii_lower, index_range, or_empty
from meterlake.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
# This many entries fit a first level of the greatest size with about 3 errors in 100,000.
ENTRIES_PER_CASCADE = 1_250_000

_URL = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    entries_per_cascade: int = ENTRIES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``listed``, ``rule`` and ``verdict`` for each row's ``url``.

    The host follows the first ``://``, with A to Z in lower case, and the path runs from there to
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``, which is allowed.

    The longest rule that fits decides; of equally long ones, one that blocks. Without a rule, a
    page is blocked if it is listed. An ``entry`` of the blocklist is a domain, which covers its
    subdomains, or ``host/path`` for one page. Users, ports and a closing dot don't hide a listed
    host. Null, empty and repeated entries do no harm. Repeated pages are each judged, an empty
    table stays empty, and columns with the name of a result are replaced.

    A cascade goes to every task, so a longer list than ``entries_per_cascade`` is applied in parts.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise InvalidArgument(f"the verdict of a rule is {ALLOW} or {BLOCK}")
    host, path = _split_url(col("url"))
    parsed = pages.withColumns({"host": host, "path": path, "listed": lit(False)})

    rule = lit(None).cast("string")
    verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    for one in sorted(
        rules, key=lambda one: (len(one.name), one.verdict == BLOCK, one.name)
    ):
        fits = one.fits(col("host"), col("path"))
        rule = when(fits, one.name).otherwise(rule)
        verdict = when(fits, one.verdict).otherwise(verdict)
    marked = _flag_blocklisted(parsed, blocklist, entries_per_cascade)
    return marked.withColumns({"rule": rule, "verdict": verdict})


def _flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, entries_per_cascade: int
) -> DataFrame:
    host, path = _split_url(concat(lit("://"), trim("entry")))
    entries = (
        blocklist.select(_extract_domain(host), path)
        .toDF("domain", "path")
        .filter("domain != ''")
    )
    count, depth = entries.agg(F.count("*"), F.max(_label_count(col("domain")))).first()
    listed = entries.select(concat("domain", "path").alias("key"))

    keys = _blocklist_keys(col("host"), col("path"), depth or 0)
    universe = pages.select(explode_outer(keys).alias("key"))
    parts = math.ceil(count / entries_per_cascade)
    for part in range(parts):
        own = listed.filter(pmod(xxhash64("key"), lit(parts)) == part)
        cascade = FilterCascade.of(own, universe)
        # Writing the pages between two parts keeps all but one cascade out of each plan.
        pages = materialise(pages) if part else pages
        pages = pages.withColumn("listed", col("listed") | exists(keys, cascade.holds))
    return pages


def _split_url(url: Column) -> tuple[Column, Column]:
    host, path = (regexp_extract(or_empty(url), _URL, group) for group in (1, 2))
    return ascii_lower(host), path


def _extract_domain(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _label_count(domain: Column) -> Column:
    return regexp_count(domain, lit(r"\.")) + 1


def _blocklist_keys(host: Column, path: Column, depth: int) -> Column:
    """The entries that would list a page, if no listed domain has more than ``depth`` labels."""

    def of(domain: Column) -> Column:
        labels = index_range(least(_label_count(domain), lit(depth)))
        parents = transform(
            labels,
            lambda at: call_function("substring_index", domain, lit("."), -1 - at),
        )
        return array_append(parents, concat(domain, path))

    return with_value(_extract_domain(host), of)
