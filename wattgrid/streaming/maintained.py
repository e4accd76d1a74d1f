"""Streams that keep a keyed table and marts over it current.

``upsert``: staged production rows are upserted into the current table, the
newest load winning per (country, timestamp, production_type).

``aggregates``: staged rows are reduced to the latest row per key in a
day-partitioned table; each micro-batch then recomputes the mart rows of the
UTC days it touched from that table and rewrites only those days. Late rows
simply touch older days again. The mart is therefore always the aggregate of
the latest row per key over everything that has arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import interval_start
from wattgrid.schemas import DatasetSpec
from wattgrid.storage import in_partitions, materialize, overwrite_partitions, path_exists, run_dir
from wattgrid.streaming import latest


def start_upsert(
    spark: SparkSession,
    staged: DataFrame,
    current: DataFrame,
    spec: DatasetSpec,
    table_path: str,
    checkpoint: str,
):
    """Starts upserting a stream of staged rows into the table at ``table_path``."""
    latest.seed(spark, current, spec, table_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest.upsert_latest(spark, batch, batch_id, table_path, spec, spec.scoped_keys, append_null_keys=True)

    return (
        staged.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_upserted(spark: SparkSession, table_path: str, spec: DatasetSpec) -> DataFrame:
    return latest.read_latest(spark, table_path, spec).select(*spec.columns)


def start_aggregate(
    spark: SparkSession,
    staged: DataFrame,
    spec: DatasetSpec,
    latest_path: str,
    mart_path: str,
    aggregate: Callable[[DataFrame], DataFrame],
    checkpoint: str,
):
    """Starts maintaining ``aggregate`` (grouping that includes ``p_day``) of the latest rows.

    Rows without a timestamp are dropped; other NULL key parts group together.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("timestamp").isNotNull())
        days = latest.upsert_latest(spark, rows, batch_id, latest_path, spec, spec.scoped_keys, append_null_keys=False)
        if not path_exists(spark, latest_path):
            return
        touched = latest.read_latest(spark, latest_path, spec).where(in_partitions("p_day", days))
        saved = run_dir(spark, "mart-days") + f"/batch-{batch_id}"
        fresh = materialize(spark, aggregate(touched), saved)
        overwrite_partitions(fresh, saved, mart_path, ["p_day"], [fresh.columns[0]])

    return (
        staged.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def production_30min_by_day(rows: DataFrame) -> DataFrame:
    """30-minute mean production per country and type, with its UTC day ``p_day``."""
    return (
        rows.withColumn("interval_start", interval_start("timestamp"))
        .groupBy("country", "interval_start", "production_type", "p_day")
        .agg(F.avg("value").alias("avg_production"))
    )


def daily_avg_price_by_day(rows: DataFrame) -> DataFrame:
    """Mean and count of prices per zone and UTC day, with ``p_day``."""
    return (
        rows.withColumn("date", F.col("p_day").cast("string"))
        .groupBy("bzn", "date", "p_day")
        .agg(F.avg("price").alias("avg_price"), F.count("price").alias("n_prices"))
    )
