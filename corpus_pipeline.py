"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, documents so far, folder of tables). Its result is written
and read again before the next stage, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import boilerplate, decontaminate, packing, quality, simhash
from wattgrid.llm.queries import ranks_path, table
from wattgrid.storage import materialize, run_dir


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.quality_verdicts(docs, table(spark, sf_dir, "labels"), carry=docs.columns)
    return judged.filter("kept").select("carried.*")


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines."""
    clean = boilerplate.drop_boilerplate(docs).drop("n_lines_dropped")
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def _without(spark: SparkSession, rows: DataFrame, extra: DataFrame, name: str) -> DataFrame:
    """The rows whose ``_row`` isn't in ``extra``."""
    extra = materialize(spark, extra, f"{run_dir(spark, name)}/removed")
    return rows.join(extra, "_row", "left_anti").drop("_row")


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    # Numbers of their own, written so that they stay, also tell apart rows without an id.
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = materialize(spark, rows, f"{run_dir(spark, 'near-duplicates')}/rows")
    groups = simhash.simhash_groups(rows, shingle=3, radius=2, id_col="_row").withColumnRenamed("id", "_row")
    ids = groups.join(rows.select("_row", "doc_id"), "_row")
    ids = materialize(spark, ids.select("_row", "doc_id", "component_id"), f"{run_dir(spark, 'near-duplicates')}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row"))
    kept = ids.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return _without(spark, rows, ids.select("_row").join(kept, "_row", "left_anti"), "near-duplicates")


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    rows = docs.withColumn("_row", F.xxhash64("text"))  # whether a document leaks depends on its text alone
    found = decontaminate.benchmark_passages(rows, table(spark, sf_dir, "benchmark"), id_col="_row")
    return _without(spark, rows, found.select(F.col("id").alias("_row")).distinct(), "leaks")


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, ranks_path()).withColumnRenamed("id", "doc_id")
    return packing.best_fit(materialize(spark, pieces, run_dir(spark, "pieces")))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_stage),
    ("line_dedup", line_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; returns the packed pieces."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
