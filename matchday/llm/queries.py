"""The corpus operators bound to a folder of tables: each query takes the session and the
folder, applies one operator with production parameters to the whole table, and returns one
row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (
    byte_pairs, byte_repeats, decontamination, filter_audit, languages, line_runs, near_duplicates, packing, passages, quality_rules, secrets, token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and of which items."""
    found = decontamination.find_phrases(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left of each document without strings of 200 bytes that occur again anywhere."""
    left = byte_repeats.remove_repeated_bytes(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document without passages of 35 words that occur again anywhere."""
    left = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled four fifths; the others are
    marked as held out, so that accuracy can be measured on them."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.fit(documents.where(~held_out))
    return model.predict(documents.select("doc_id", "text", held_out.alias("held_out"))).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-pair tokens, and of the text they decode to."""
    vocabulary = byte_pairs.read_ranks(ranks or byte_pairs.default_ranks())
    coded = byte_pairs.encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return coded.select("doc_id", "n_tokens", _sha256(F.col("ids")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left of each document without later copies of repeated runs of lines."""
    left = line_runs.delete_repeated_lines(_table(spark, folder, "documents"), report=True)
    return left.select("doc_id", "n_lines", "n_deleted", _sha256(F.coalesce("kept", F.lit(""))).alias("kept_sha256"))


def unigram_token_counts(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """Number of tokens of each document under a unigram vocabulary."""
    vocabulary = token_counts.read_pieces(pieces or token_counts.default_pieces())
    return token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).select("doc_id", "n_tokens")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and which documents pass them."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials or strings that look like them."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    counts = [F.size(F.expr(f"filter(base, x -> x.kind = '{kind}')")).cast("bigint").alias(f"n_{kind}") for kind, *_ in secrets.KNOWN]
    return found.select("doc_id", *counts, _sha256(secrets.joined(F.col("base"))).alias("base_sha256"), secrets.joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """The place of each piece of a document in training sequences of 2048 tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(documents, byte_pairs.read_ranks(ranks or packing.default_ranks()))
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each language's documents, in all their orders."""
    failed = filter_audit.failed_filters(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return filter_audit.audit(failed, _table(spark, folder, "labels")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
