"""Helpers for processing Arrow batches of text within a task, in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from meterlake.llm.text import or_empty

CHUNK_BYTES = 4 << 20
# Spark's default suits small outputs, but a text batch can produce several times its input size.
BATCH_BYTES = 12 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning one result per text.

    ``func`` receives complete texts as valid UTF-8, with nulls replaced by empty strings.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return results

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(_to_valid_utf8(text))


def summarise_texts(
    docs: DataFrame,
    summarise: Callable[[pa.Array], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``summarise`` to each chunk of texts, returning partial aggregates to merge in Spark."""

    def summarise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(summarise, iter_chunks(batch["text"], chunk_bytes))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(_to_valid_utf8("text").alias("text")).mapInArrow(
        summarise_chunks, schema
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes without splitting any text."""
    _, offsets = flatten_to_bytes(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, end - start)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _to_valid_utf8(text: Column | str) -> Column:
    return make_valid_utf8(or_empty(text))
