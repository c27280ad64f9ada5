"""Helpers for reading corpus tables and sampling training data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from meterlake.errors import InvalidArgument
from meterlake.sources.inputs import repartition_small_input

_SAMPLE_HASH_BUCKETS = 1 << 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all task slots."""
    return repartition_small_input(
        read_table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidArgument(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``labels`` and join each to its document's ``text``.

    The ids with the lowest hashes are selected, so the sample doesn't depend on partitioning. Only
    ids are shuffled, and only the sample is broadcast.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_BUCKETS))
    # Pre-filter to keep the sort small regardless of the number of input partitions.
    fraction = min(1.0, (2 * limit + 100) / max(1, matched_labels.count()))
    sample = (
        matched_labels.filter(bucket < fraction * _SAMPLE_HASH_BUCKETS)
        .orderBy(bucket, *labels.columns)
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
