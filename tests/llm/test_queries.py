"""Test the built-in queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from meterlake.llm import queries
from meterlake.llm.corpus import resolve_tokenizer_path
from meterlake.plain_sql import load_statement
from meterlake.sources.scratch import materialise
from tests.building import collect_tuples
from tests.comparing import assert_same_rows
from tests.llm import plainly
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCS,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)

QUERIES = [
    queries.document_toxicity,
    queries.document_languages,
    queries.document_quality,
    queries.near_duplicate_documents,
    queries.document_likelihoods,
    queries.document_pieces,
    queries.benchmark_contamination,
    queries.document_shards,
]


@pytest.fixture(scope="module")
def docs(sample_dir):
    return {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}


@pytest.fixture
def run(spark, sample_dir, docs):
    """Return a function that runs a query and pairs each result row with its source document."""

    def run_query(query):
        rows = query(spark, sample_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(docs)
        return [(row, docs[row.doc_id]) for row in rows]

    return run_query


def expected_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_toxicity(run, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    outcomes = [
        (labels.get(row.doc_id), row.toxic) for row, _ in run(queries.document_toxicity)
    ]
    assert (
        outcomes.count((1, True)) >= 0.9 * sum(labels.values())
        and outcomes.count((0, True)) <= 1
    )


def test_languages(run):
    pairs = run(queries.document_languages)
    assert all(row.held_out == (expected_fold(row.doc_id, 4) == 2) for row, _ in pairs)
    correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_quality(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(load_statement("text_counts")))
    scored_df = materialise(queries.document_quality(spark, sample_dir))
    assert_same_rows(scored_df.select(*expected.column_names), expected)
    labelled_df = scored_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    outcomes = collect_tuples(labelled_df.filter("NOT base_failed"), "quality", "kept")
    assert outcomes.count((1, False)) == 0 and outcomes.count((0, True)) <= 2


def test_near_duplicates(run):
    pairs = run(queries.near_duplicate_documents)
    for row, doc in pairs[::10]:
        assert row.fingerprint == f"{plainly.simhash(doc['text']):016x}"
    expected = plainly.connected_components(
        {row.doc_id: int(row.fingerprint, 16) for row, _ in pairs}, 3
    )
    assert {row.doc_id: row.component_id for row, _ in pairs} == expected


def test_likelihoods(run):
    pairs = run(queries.document_likelihoods)
    training_texts = [
        doc["text"] for _, doc in pairs if expected_fold(doc["doc_id"], 7) != 2
    ]
    reference_scorer = plainly.unigram_scorer(training_texts)
    train_tokens = sum(row.n_tokens for row, _ in pairs if not row.held_out)
    for row, doc in pairs:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference_scorer(doc["text"])
        )
        assert row.train_tokens == train_tokens and row.score < 0
    held_out_scores = sorted(row.bits_per_byte for row, _ in pairs if row.held_out)
    assert held_out_scores[len(held_out_scores) // 2] < 2.5


def test_pieces(run):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    for row, doc in run(queries.document_pieces):
        ids = processor.encode(doc["text"])
        texts = ",".join(map(str, ids)), processor.decode(ids)
        assert row[1:] == (
            len(ids),
            *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
        )


def test_contamination(run, sample_dir):
    pairs = run(queries.benchmark_contamination)
    items = [
        (item["item_id"], item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    expected = plainly.contained_items(
        [(doc["doc_id"], doc["text"]) for _, doc in pairs], items
    )
    assert {row.doc_id for row, _ in pairs if row.contaminated} == {
        row[0] for row in expected
    }


def test_shards(run):
    for row, doc in run(queries.document_shards):
        text = doc["text"].encode()
        key = xxhash.xxh64_intdigest(str(row.doc_id).encode(), 42)
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 8,
            zlib.crc32(text),
            "key",
        )
        assert (row.shard, row.grown_shard) == (
            plainly.jump(key, 24),
            plainly.jump(key, 25),
        )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS], ids=["empty", "odd"])
def test_queries_preserve_row_count(spark, tmp_path, rows):
    labels = (
        [(0, None, None), (3, 1, 0), (3, 1, 0), (14, 0, 1), (None, 1, 1)]
        if rows
        else []
    )
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    with ThreadPoolExecutor(4) as pool:
        pipeline_future = pool.submit(
            lambda: corpus_pipeline.run(spark, data_dir).collect()
        )
        results = pool.map(lambda query: query(spark, data_dir).collect(), QUERIES)
        assert [len(result) for result in results] == [len(rows)] * len(QUERIES)
    assert bool(pipeline_future.result()) == bool(rows)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    data_dir = write_corpus(tmp_path)
    *filtered_dfs, encoded_df = [
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    assert all(df.collect() and df.dtypes == docs.dtypes for df in filtered_dfs)
    assert len(encoded_df.collect()) == len(EDGE_CASE_DOCS)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The abusive words and the benchmark item are synthetic.
    benchmark_text = generate_text(999, 25)
    texts = {
        n: generate_text(n, 300) + (" blorf gnurk" if n < 20 else "")
        for n in range(100)
    }
    texts |= {
        100: "1 2 3",
        101: "漢字かな交じり文",
        102: f"Blorf! {generate_text(102, 300)} gnurk.",
    }
    texts |= {
        103: texts[50].upper(),
        104: f"{generate_text(104, 300)} {benchmark_text}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "aa" if n < 100 else None) for n, text in texts.items()],
        labels=[(n, 1, int(n < 20)) for n in range(80)],
        benchmark=[(1, benchmark_text)],
    )
    result = collect_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "lossless")
    assert result == [(n, True) for n in range(20, 100)]
