"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

A corpus is tokenized once. Later inserts, deletes and updates become deltas, and each batch of
deltas is applied to the stored totals without rescanning the corpus.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, zeroifnull

from meterlake.errors import InvalidArgument
from meterlake.llm.batches import map_texts
from meterlake.llm.pieces import PieceModel
from meterlake.schemas import TableSpec
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached
from meterlake.sources.table import Batch

GROUP_KEYS = ("source", "lang", "tokenizer")
TOKEN_TOTALS = TableSpec(
    "token_totals",
    {**dict.fromkeys(GROUP_KEYS, "string"), "n_docs": "bigint", "n_tokens": "bigint"},
    key=GROUP_KEYS,
)
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Equivalent pattern that matches whitespace in chunks, so long runs can't overflow the regex stack.
_SAFE_PATTERN = BYTE_BPE_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{256})*\s+(?!\S)")


def tokenizer_version(path: str) -> str:
    """Return the vocabulary file's stem and content hash, e.g. ``bpe@1a2b3c4d``."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:8]}"
    )


def count_tokens(docs: DataFrame, vocab_paths: Sequence[str]) -> DataFrame:
    """Return (doc_id, source, lang, tokenizer, n_tokens) for each input row and vocabulary file.

    Each file holds byte-level BPE ranks (``.tiktoken``) or a SentencePiece model (``.model``).
    Texts are encoded without truncation or special tokens. Null and empty texts have zero tokens.
    Duplicate rows are each counted, other columns are dropped, and empty input gives empty output.
    """
    counts = [
        struct(
            lit(tokenizer_version(path)).alias("tokenizer"),
            _token_count_column(path).alias("n_tokens"),
        )
        for path in vocab_paths
    ]
    metadata_cols = ["doc_id", "source", "lang"]
    with_counts = docs.select(*metadata_cols, array(*counts).alias("counts"))
    return with_counts.select(*metadata_cols, inline("counts"))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for inserted documents. All delta builders treat null counts as zero."""
    return _build_deltas(counts, 1, zeroifnull("n_tokens"))


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents from their most recent token counts."""
    return _build_deltas(counts, -1, -zeroifnull("n_tokens"))


def build_update_deltas(counts: DataFrame, previous: Column) -> DataFrame:
    """Build deltas for documents whose token count changed from ``previous`` to ``n_tokens``.

    If a document's source or language changes, use a delete and an insert instead.
    """
    return _build_deltas(counts, 0, zeroifnull("n_tokens") - zeroifnull(previous))


def commit_deltas(lake: Lake, deltas: DataFrame, batch: Batch) -> bool:
    """Atomically apply a batch of deltas to the totals. Return False if it was already committed.

    Each writer numbers its batches from 0, as ``foreachBatch`` does. The batch number is stored in
    the same commit as the totals, so retries are idempotent. Raises ``InvalidArgument`` if the
    batch skips a number or would make a total negative.

    A null source or language is a valid group key, and duplicate deltas are all applied. An empty
    batch only advances the batch number. Groups whose totals reach zero are removed.
    """
    table = lake.table(TOKEN_TOTALS)
    if table.has(batch):
        return False
    last = table.last_batch(batch.writer)
    expected = 0 if last is None else last + 1
    if batch.number != expected:
        raise InvalidArgument(f"{batch.writer} has to commit batch {expected} first")

    combined = table.read().unionByName(deltas.select(*TOKEN_TOTALS.columns))
    sums = combined.groupBy(*GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    )
    with cached(sums.filter("n_docs != 0 OR n_tokens != 0")) as totals:
        if invalid_row := totals.filter("n_docs <= 0 OR n_tokens < 0").first():
            raise InvalidArgument(
                f"the deltas don't fit the totals, and would leave {invalid_row}"
            )
        table.overwrite(totals, batch)
    return True


def read_token_totals(lake: Lake) -> DataFrame:
    """Read the latest committed totals: source, lang, tokenizer, n_docs and n_tokens."""
    return lake.table(TOKEN_TOTALS).read()


def _build_deltas(counts: DataFrame, doc_delta: int, token_delta: Column) -> DataFrame:
    return counts.select(
        *GROUP_KEYS,
        lit(doc_delta).cast("bigint").alias("n_docs"),
        token_delta.cast("bigint").alias("n_tokens"),
    )


def _token_count_column(path: str) -> Column:
    if path.endswith(".model"):
        model = PieceModel.load(path)
        count = map_texts(
            "text", lambda texts: pc.list_value_length(model.encode(texts)), "int"
        )
        return count.cast("bigint")
    if not path.endswith(".tiktoken"):
        raise InvalidArgument(f"{path} is neither a .tiktoken nor a .model file")
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    def count_bpe_tokens(texts: pa.Array) -> pa.Array:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=_SAFE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return pa.array(
            [len(encoding.encode_ordinary(text)) for text in texts.to_pylist()], "i8"
        )

    return map_texts("text", count_bpe_tokens, "bigint", chunk_bytes=16 << 20)
