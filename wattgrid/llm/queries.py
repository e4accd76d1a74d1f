"""Corpus queries over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import boilerplate, decontaminate, language, licenses, packing, paragraphs, quality, shards, simhash, stretches
from wattgrid.storage import materialize, run_dir, table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ranks_path() -> str:
    """The rank file of the byte-level BPE vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    judged = quality.quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select(
        F.col("carried.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "severity",
        "level",
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = shards.balanced_shards(table(spark, folder, "documents"), 16)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 1024, with a checksum of each piece."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), ranks_path())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").withColumnRenamed("id", "doc_id")
    return packing.best_fit(materialize(spark, pieces, run_dir(spark, "packing")))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark found in documents, edited copies included."""
    found = decontaminate.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return boilerplate.drop_boilerplate(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What several documents repeat, and which copies go: similar paragraphs, and equal passages anywhere in a text."""
    docs = table(spark, folder, "documents")
    found = paragraphs.repeated_paragraphs(docs).unionByName(stretches.repeated_stretches(docs), allowMissingColumns=True)
    return found.withColumnsRenamed({"id": "doc_id", "kept_id": "kept_doc_id"})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    found = language.identify_languages(docs, docs.filter(third != 1).select("text", "lang"))
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    return found.select(F.col("id").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with how much of the template each covers."""
    return licenses.find_licenses(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
