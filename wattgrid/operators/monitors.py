"""Approximate monitors: sketches that merge map-side, so no group is gathered whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import day_label


def approx_price_percentiles(price: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th price percentile per zone (rank error below n / accuracy)."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (
        price.groupBy("bzn")
        .agg(F.count("price").alias("n_prices"), q.alias("_q"))
        .select(
            "bzn",
            "n_prices",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def approx_distinct_timestamps(power_staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact staged rows and approximate distinct timestamps per country and UTC day."""
    return (
        power_staged.where(F.col("timestamp").isNotNull())
        .withColumn("date", day_label("timestamp"))
        .groupBy("country", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("timestamp", rsd).alias("distinct_timestamps"),
        )
    )
