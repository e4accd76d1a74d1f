"""Contiguous shards of near equal bytes from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.storage import materialize, run_dir


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts the documents, in id order, into ``shards`` runs of near equal bytes.

    Returns ``id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard`` and
    ``slot`` (position in the shard, gapless from 0).

    Rows are range-partitioned into blocks; the totals of the blocks, a few numbers each,
    give every block its offset, and a running sum within the block completes the global
    prefix sum. A document goes to the shard that holds its middle byte, so a shard misses
    its target by at most half a document at either end.

    NULL ids come first; a NULL text counts as empty, with checksum 0. Rows that share an id
    follow each other by checksum, and equal rows are interchangeable. An empty table gives
    an empty result. Only the id and text columns are read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "shards")
    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    sizes = docs.select(
        docs[id_col].alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    # The texts are read once; everything after works on three numbers per document.
    sizes = materialize(spark, sizes, f"{folder}/sizes")
    order = ["id", "text_crc32", "size"]
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = sizes.repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id())
    ranged = materialize(spark, ranged, f"{folder}/blocks")

    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (
        ranged.groupBy("block")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "block",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(everything).alias("total"),
        )
    )
    offsets = materialize(spark, offsets, f"{folder}/offsets")  # one row per block

    within = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("bytes_before") + F.sum("size").over(within)
    placed = ranged.join(F.broadcast(offsets), "block").select(
        *order,
        (F.col("rows_before") + F.count("*").over(within) - 1).alias("row"),
        end.alias("end"),
        "total",
    )
    middle = F.col("end") - F.col("size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("total"))).cast("int")
    placed = materialize(spark, placed.select(*order, "row", shard.alias("shard")), f"{folder}/placed")
    starts = F.broadcast(placed.groupBy("shard").agg(F.min("row").alias("first_row")))  # one row per shard
    return placed.join(starts, "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
