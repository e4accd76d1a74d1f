"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.storage import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node``, ``component``.

    ``edges`` has two columns of one orderable type; self-links and NULL ends are ignored.
    Nodes without a link don't appear. The number of steps grows with the logarithm of the
    graph, not with the length of its chains. Each step is written under ``folder``, which
    keeps lineage short and lets lost tasks restart from there.
    """
    spark = edges.sparkSession
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    links = materialize(spark, links, f"{folder}/links-0")
    before, step = None, 0
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()) != before:
        before, step = now, step + 1
        lowest = links.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("lowest"))
        # Large star: higher neighbours move on to the lowest neighbour.
        large = links.join(lowest, "lo", "left").select("hi", F.coalesce("lowest", "lo").alias("lo")).distinct()
        large = materialize(spark, large, f"{folder}/large-{step}")
        # Small star: lower neighbours do the same, and the node itself.
        lowest = large.groupBy("hi").agg(F.min("lo").alias("lowest"))
        ends = F.explode(F.array("hi", "lo")).alias("hi")
        small = large.join(lowest, "hi").select(ends, F.col("lowest").alias("lo")).filter("hi != lo").distinct()
        links = materialize(spark, small, f"{folder}/links-{step}")
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
