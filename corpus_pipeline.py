"""Five-stage preprocessing pipeline that converts raw documents to token ids.

Each stage is a function of ``(spark, docs, sf_dir)``. It receives the full output of the previous
stage and fits any models it needs on those rows and the ``labels`` and ``benchmark`` tables. All
stages but the last only filter rows and preserve any extra columns. Empty input produces empty
output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from meterlake.llm.corpus import read_documents, read_table, resolve_tokenizer_path
from meterlake.llm.decontamination import drop_contaminated
from meterlake.llm.language import drop_unidentified, fit_language_model
from meterlake.llm.pieces import PieceModel, round_trip
from meterlake.llm.queries import PIECE_MODEL, fit_moderation_chain
from meterlake.llm.simhash import drop_near_duplicates
from meterlake.llm.text import or_empty
from meterlake.llm.toxicity import drop_flagged
from meterlake.sources.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or don't confidently match a ``lang`` value.

    Rows with a null ``lang`` are excluded from training but are still classified by their text.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier chain flags as toxic. No-op if there are no toxic examples."""
    return drop_flagged(
        docs, fit_moderation_chain(docs, read_table(spark, sf_dir, "labels")), "toxic"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text).

    Null text is treated as empty and produces no token ids.
    """
    encoded = round_trip(docs, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL)))
    with_counts = encoded.withColumn("n_tokens", size("ids").cast("bigint"))
    return with_counts.withColumn("lossless", col("decoded") == or_empty("text")).drop(
        "decoded"
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
