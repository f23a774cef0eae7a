"""A corpus pipeline: from raw documents to tokenised training text.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables, and returns documents with the same columns; the last one adds their tokens. ``run``
applies them in order and writes every result to the shared checkpoint folder, so a lost
executor never goes back further than one stage. What a stage stores on the way is removed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import byte_pairs, decontamination, languages, line_runs, near_duplicates
from matchday.session import freeze, freeze_result

#: Least share of the predicted language among all known ones.
LEAST_SCORE = 0.4
#: Hundredths of their shingles that near duplicates share.
SIMILAR = 80


def _with_text(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Without documents that have lost all their text; the length follows the text."""
    left = documents.where(F.col("text").rlike(r"\S"))
    if "n_chars" in columns:
        left = left.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return left.select(*columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without text in a known language."""
    predicted = languages.fit(docs).predict(docs, prefix="_")
    return predicted.where((F.col("_lang_pred") != languages.UNKNOWN) & (F.col("_score") >= LEAST_SCORE)).select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes later copies of repeated runs of lines, and documents that were nothing else."""
    return _with_text(line_runs.delete_repeated_lines(docs), docs.columns)


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that of the least id. Texts under one
    id are told apart by their hash, and of rows equal in both the first is kept."""
    named = docs.withColumn("_name", F.struct("doc_id", F.xxhash64("text").alias("text")))
    found = near_duplicates.near_duplicates(named.select("_name", "text"), id_column="_name", percent=SIMILAR)
    kept = freeze(found.where("kept").groupBy(F.col("doc_id").alias("_name")).agg(F.count("*").alias("n")), "near")
    once = named.join(kept.where("n = 1"), "_name", "left_semi")
    repeated = named.join(kept.where("n > 1"), "_name", "left_semi").dropDuplicates(["_name"])
    return once.unionByName(repeated).select(*docs.columns)


def benchmark_phrases(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts."""
    return _with_text(decontamination.cut_phrases(docs, spark.read.parquet(f"{folder}/benchmark.parquet")), docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the byte-pair tokens of each text, and whether they decode to it."""
    coded = byte_pairs.encode(docs, byte_pairs.read_ranks(byte_pairs.default_ranks()))
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.withColumn("decodes", same).drop("decoded")


STAGES = [
    ("language", known_language),
    ("line_dedup", repeated_lines),
    ("near_dedup", near_duplicate),
    ("decontamination", benchmark_phrases),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = freeze_result(spark, partial(stage, spark, docs, folder), name)
    return docs
