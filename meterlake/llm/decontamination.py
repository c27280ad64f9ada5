"""Detect short benchmark items in long documents using MinHash containment search.

A document contains an item if it has at least a given fraction of the item's distinct word
shingles. Fixed-length sketches can't detect this: a 15-word item is a thousandth of a long document
and would rarely contribute one of its minimum hashes. The search is therefore partitioned by size:

1. Items are grouped into size classes by rounding their size up to a power of two. An item's sketch
   holds its smallest shingle hashes, more of them than a match in that class is allowed to miss.
   A document that contains the item is therefore guaranteed to have some of them.
2. A document's sketch also holds its smallest hashes, up to the largest hash required by any class
   whose items it is large enough to contain. A Bloom filter drops hashes that appear in no item
   sketch, so clean documents are filtered out during the scan, before any shuffle.
3. A document and an item whose sketches share enough hashes form a candidate pair, which is then
   verified against the actual shingles.

Items shorter than a shingle get their own classes, and documents are also shingled at those
widths. The result is exact. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from meterlake.errors import InvalidArgument
from meterlake.functions.once import select_without_inlining, with_value
from meterlake.llm.bloom import BloomFilter
from meterlake.llm.corpus import unique_column_name
from meterlake.llm.text import joined, find_matches, shingles
from meterlake.sources.scratch import materialise, materialise_and_count

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Extra hashes beyond those that guarantee one hit, so a common phrase doesn't create a candidate.
_EXTRA_SKETCH_HASHES = 2
_FILTER_ERROR_RATE = 1e-6


@dataclass(frozen=True)
class ContainmentRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Words are lowercased runs of letters and digits, so matching ignores case and punctuation. A
    text with fewer than ``shingle_words`` words is a single shingle, and such an item matches any
    document that has its words consecutively. Documents and items without words never match.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise InvalidArgument(
                "containment needs a threshold in (0, 1] and at least one word"
            )

    def needed(self, size: Column) -> Column:
        """Return how many of an item's shingles must match. The threshold is inclusive."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return ceil(size.cast("bigint") * ratio.numerator / ratio.denominator).cast(
            "int"
        )

    def shingles(self, text: str) -> Column:
        return with_value(
            _tokenize(text), lambda words: shingles(words, self.shingle_words, joined)
        )


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each item (item_id, text) found in each document.

    Duplicate documents and items produce a single row. Null ids are treated like any other id.
    """
    return (
        _find_containment_matches(docs, benchmark, rule)
        .select("doc_id", "item_id", "containment")
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the best match.

    Ties on containment are broken by the lowest item id. Clean rows get a null item id and a
    containment of 0. Each row is evaluated on its own text, even if its id is null or duplicated.
    Null and empty texts are clean, as is every text if the benchmark is empty. Empty input produces
    empty output, and existing columns with the same names are overwritten.
    """
    best_match = F.min(struct((-col("containment")).alias("negated"), "item_id"))
    summary = struct(count("*").alias("items"), best_match.alias("best"))
    key_col = unique_column_name(docs, "key")
    summary_col = unique_column_name(docs, "found")
    matches = _find_containment_matches(docs, benchmark, rule).distinct()
    summaries = materialise(
        matches.groupBy("key").agg(summary).toDF(key_col, summary_col)
    )
    result_cols = {
        "contaminated": col(summary_col).isNotNull(),
        "n_items": zeroifnull(col(summary_col)["items"]),
        "item_id": col(summary_col)["best"]["item_id"],
        "containment": zeroifnull(-col(summary_col)["best"]["negated"]),
    }
    enriched = docs.withColumn(key_col, _row_key()).join(summaries, key_col, "left")
    return enriched.withColumns(result_cols).drop(key_col, summary_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = materialise(
        _find_containment_matches(docs, benchmark, rule)
        .select(col("key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, _row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _find_containment_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return verified matches as (key, doc_id, item_id, containment) rows."""
    items = _sketch_items(benchmark, rule)
    index, num_entries = materialise_and_count(
        items.select("item", "min_hits", explode("sketch").alias("hash"))
    )
    bloom_filter = BloomFilter.of(
        index.select(col("hash").alias("key")), num_entries, _FILTER_ERROR_RATE
    )
    min_thresholds = [F.min(name).alias(name) for name in ("needed", "min_hits")]
    max_hash = F.max(array_max("sketch")).alias("depth")
    size_classes = (
        items.groupBy("width", "size_class").agg(*min_thresholds, max_hash).collect()
    )
    widths = sorted({row.width for row in size_classes}) or [rule.shingle_words]

    def sketch_shingles(doc_shingles: Column, width: int) -> Column:
        width_classes = [row for row in size_classes if row.width == width]
        cutoffs = [
            when(F.size(doc_shingles) >= row.needed, lit(row.depth))
            for row in width_classes
        ]
        null_hash = lit(None).cast("bigint")
        hashes = transform(doc_shingles, _hash_shingle)
        return with_value(
            greatest(null_hash, null_hash, *cutoffs),
            lambda cutoff: bloom_filter.sieve(F.filter(hashes, lambda x: x <= cutoff)),
        )

    def sketch_words(words: Column, width: int) -> Column:
        return with_value(
            shingles(words, width, joined),
            lambda doc_shingles: sketch_shingles(doc_shingles, width),
        )

    hashes = array_distinct(_flat_map_widths(widths, sketch_words))
    sketched = select_without_inlining(docs, ["doc_id", "text"], {"sketch": hashes})
    has_min_hits = F.size("sketch") >= min(
        (row.min_hits for row in size_classes), default=1
    )
    candidate_docs = materialise(
        sketched.filter(has_min_hits).withColumn("key", _row_key())
    )

    hits = (
        candidate_docs.select("key", explode("sketch").alias("hash"))
        .distinct()
        .join(index, "hash")
    )
    candidate_pairs = (
        hits.groupBy("key", "item", "min_hits").count().filter("count >= min_hits")
    )
    return _verify_candidates(
        candidate_pairs.select("key", "item"), candidate_docs, items, widths
    )


def _sketch_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    shingle_cols = {
        "shingles": array_distinct(rule.shingles("text")),
        "width": least(F.size(_tokenize("text")), lit(rule.shingle_words)),
    }
    items = select_without_inlining(
        benchmark.select("item_id", "text").distinct(), ["item_id"], shingle_cols
    )
    size = F.size("shingles")
    size_class = col("size_class")
    sketch_length = size_class - rule.needed(size_class) + 1 + _EXTRA_SKETCH_HASHES
    return materialise(
        items.filter(size > 0)
        .withColumn("size_class", F.pow(2, ceil(log2(size))).cast("int"))
        .withColumn("needed", rule.needed(size))
        .withColumn(
            "sketch",
            F.slice(sort_array(transform("shingles", _hash_shingle)), 1, sketch_length),
        )
        .withColumn("min_hits", F.size("sketch") - (size - col("needed")))
        .withColumn("item", monotonically_increasing_id())
    )


def _verify_candidates(
    candidate_pairs: DataFrame,
    candidate_docs: DataFrame,
    items: DataFrame,
    widths: Sequence[int],
) -> DataFrame:
    """Verify pairs by exact shingle overlap, shingling each document once for all of its pairs."""
    candidate_items = candidate_pairs.join(
        items.select("item", "item_id", "needed", "shingles"), "item"
    )
    items_by_doc = candidate_items.groupBy("key").agg(
        collect_list(struct("item_id", "needed", "shingles")).alias("items")
    )

    def count_overlaps(shared_shingles: Column) -> Column:
        return transform(
            "items",
            lambda item: struct(
                item["item_id"].alias("item_id"),
                item["needed"].alias("needed"),
                F.size(item["shingles"]).alias("size"),
                F.size(array_intersect(shared_shingles, item["shingles"])).alias(
                    "shared"
                ),
            ),
        )

    doc_shingles = _flat_map_widths(
        widths, lambda words, width: shingles(words, width, joined)
    )
    shared_shingles = array_intersect(doc_shingles, flatten("items.shingles"))
    overlaps = candidate_docs.join(items_by_doc, "key").select(
        "key", "doc_id", inline_outer(with_value(shared_shingles, count_overlaps))
    )
    return overlaps.filter("shared >= needed").select(
        "key", "doc_id", "item_id", (col("shared") / col("size")).alias("containment")
    )


def _flat_map_widths(
    widths: Sequence[int], func: Callable[[Column, int], Column]
) -> Column:
    """Tokenize a row's text and concatenate the arrays ``func(words, width)`` for all widths."""
    return with_value(
        _tokenize("text"),
        lambda words: concat(*[func(words, width) for width in widths]),
    )


def _tokenize(text: str) -> Column:
    return find_matches(lower(text), _WORD)


def _hash_shingle(shingle: Column) -> Column:
    return xxhash64(shingle)


def _row_key() -> Column:
    """Build a join key from the text hash and id. The id prevents skew from duplicate texts."""
    return concat_ws(":", xxhash64("text"), "doc_id")
