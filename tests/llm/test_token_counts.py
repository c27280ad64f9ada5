import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterlake.errors import InvalidArgument
from meterlake.llm.corpus import resolve_tokenizer_path
from meterlake.llm.token_counts import (
    commit_deltas,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
    read_token_totals,
    tokenizer_version,
)
from meterlake.sources.table import Batch
from tests.building import collect_tuples
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    make_documents,
    make_edge_case_documents,
)


def counts(spark, *rows):
    return spark.createDataFrame(
        rows, "source string, lang string, tokenizer string, n_tokens int"
    )


def test_token_counts_match_reference_tokenizers(spark):
    paths = [
        resolve_tokenizer_path(name)
        for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    ]
    byte_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encoders = byte_tokenizer.encode, SentencePieceProcessor(model_file=paths[1]).encode
    expected = [
        (doc_id, source, lang, tokenizer_version(path), len(encode(text or "")))
        for doc_id, text, lang, source, _ in EDGE_CASE_DOCS
        for path, encode in zip(paths, encoders)
    ]
    actual = collect_tuples(count_tokens(make_edge_case_documents(spark), paths))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert count_tokens(make_documents(spark, []), paths).isEmpty()


def test_counts_tokens_in_long_runs_of_repeated_characters(spark):
    texts = [" " * 1_100_000 + "x", "a" * 1_100_000]
    byte_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    counts_df = count_tokens(
        make_documents(spark, texts), [resolve_tokenizer_path("byte_bpe_50k.tiktoken")]
    )
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(byte_tokenizer.encode(text))) for doc_id, text in enumerate(texts)
    ]


def test_insert_update_and_delete_deltas_are_applied_idempotently(spark, lake):
    web = ("web", "en", "v1", 10)
    unknown = (None, None, "v1", None)
    book = ("book", "de", "v2", 7)
    batches = [
        build_insert_deltas(counts(spark, web, web, unknown, book)),
        build_update_deltas(counts(spark, ("web", "en", "v1", 4)), lit(10)).union(
            build_delete_deltas(counts(spark, book))
        ),
        build_insert_deltas(counts(spark)),
    ]
    batch_ids = [0, 0, 1, 0, 2, 1]
    committed = [
        commit_deltas(lake, batches[batch_id], Batch("crawl", batch_id))
        for batch_id in batch_ids
    ]
    assert committed == [True, False, True, False, True, False]
    assert collect_tuples(read_token_totals(lake)) == [
        (None, None, "v1", 1, 0),
        ("web", "en", "v1", 2, 14),
    ]


def test_rejects_out_of_order_batch_and_delete_exceeding_totals(spark, lake):
    counts_df = counts(spark, ("web", "en", "v1", 10))
    with pytest.raises(InvalidArgument, match="batch 0 first"):
        commit_deltas(lake, build_insert_deltas(counts_df), Batch("crawl", 1))
    with pytest.raises(InvalidArgument, match="don't fit"):
        commit_deltas(lake, build_delete_deltas(counts_df), Batch("crawl", 0))
    assert read_token_totals(lake).isEmpty()
    assert commit_deltas(lake, build_insert_deltas(counts_df), Batch("crawl", 0))
