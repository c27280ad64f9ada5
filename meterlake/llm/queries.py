"""Predefined queries that run the operators over the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from meterlake.llm.context_mixing import fit_context_mixer, score_compression
from meterlake.llm.corpus import (
    in_fold,
    sample_labelled_docs,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from meterlake.llm.decontamination import flag_contaminated
from meterlake.llm.language import fit_language_model, identify_language
from meterlake.llm.pieces import PieceModel, round_trip
from meterlake.llm.quality import fit_likelihood_ratio, score_quality
from meterlake.llm.sharding import assign_shards, shard_for_key
from meterlake.llm.simhash import group_near_duplicates
from meterlake.llm.text import or_empty
from meterlake.llm.toxicity import ClassifierChain, classify, fit_chain
from meterlake.llm.unigram import fit_unigrams, score_unigrams
from meterlake.sources.scratch import materialise

PIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 24
MAX_TRUSTED_DOCS = 50_000


def fit_moderation_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain that predicts ``spam`` (a ``quality`` label of 0), then ``toxic``."""
    targets = labels.select("doc_id", (col("quality") == 0).alias("spam"), "toxic")
    return fit_chain(docs, targets, ["spam", "toxic"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction, with its toxic and spam probabilities."""
    docs = read_documents(spark, data_dir)
    predictions = classify(
        docs, fit_moderation_chain(docs, read_table(spark, data_dir, "labels"))
    )
    return predictions.select(
        "doc_id", "toxic", "toxic_probability", "spam_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality filter result.

    The trusted sample has up to ``MAX_TRUSTED_DOCS`` documents labelled as high quality.
    """
    docs = read_documents(spark, data_dir)
    trusted_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    model = fit_likelihood_ratio(
        sample_labelled_docs(docs, trusted_ids, MAX_TRUSTED_DOCS), docs
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(docs, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "log_ratio"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline.

    One seventh of the documents is held out from the training of both models.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    train_docs = docs.filter("NOT held_out")
    unigram_model = fit_unigrams(train_docs)
    scored = score_unigrams(
        score_compression(docs, fit_context_mixer(train_docs)), unigram_model
    )
    return scored.select(
        *["doc_id", "held_out", "n_tokens", "n_known"],
        lit(unigram_model.total).cast("bigint").alias("train_tokens"),
        *["base_score", "score", "total_bits", "bits_per_byte"],
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = PieceModel.load(model_path or resolve_tokenizer_path(PIECE_MODEL))
    return round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "containment", "n_items", "item_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of ``NUM_SHARDS`` shards, with each document's shard if one more is added.

    Record size is the text's byte length plus 8 bytes for the id. The ``law`` value ``key`` means
    that shard assignment depends only on the id and the shard count.
    """
    text_bytes = or_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(materialise(records), NUM_SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))
