"""Stream-maintained tables keyed by the latest staged row.

``upsert_latest`` applies one micro-batch of staged rows to a table that holds,
per key, the latest staged row (latest ``loaded_at``, then greatest
``request_id``, then greatest measure, then smallest remaining columns). The
table is partitioned by UTC day (``p_day``); a batch reads and rewrites only the
days it touches. Re-applying a batch changes nothing, because a row never beats
itself, so replays after a failure are harmless.

Optionally the table starts from a current table: such rows are kept until a
staged row with their key arrives, which then replaces all of them. Staged rows
with a NULL key part are appended as they are, tagged with their batch id so
that a replayed batch replaces its own appends instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import utc_date
from wattgrid.operators.dedup import keep_first, latest_staged_order
from wattgrid.schemas import CURRENT_SCHEMAS, DatasetSpec
from wattgrid.storage import (
    any_null,
    by_keys,
    distinct_values,
    in_partitions,
    is_written,
    materialize,
    finish_overwrite,
    overwrite_partitions,
    path_exists,
    run_dir,
    tasks_for,
    with_groups,
    write_table,
)

ORIGIN_CURRENT = "current"
ORIGIN_STAGED = "staged"
ORIGIN_APPENDED = "appended"


def table_schema(spec: DatasetSpec) -> T.StructType:
    schema = T.StructType(list(CURRENT_SCHEMAS[spec.name].fields))
    schema.add("loaded_at", T.TimestampType()).add("request_id", T.LongType())
    schema.add("_origin", T.StringType()).add("_batch", T.LongType()).add("p_day", T.DateType())
    return schema


def seed(spark: SparkSession, current: DataFrame, spec: DatasetSpec, path: str) -> None:
    """Writes the starting table from a current table, unless that has been done already."""
    if is_written(spark, path):
        return
    rows = current.select(*spec.columns).select(
        "*",
        F.lit(None).cast("timestamp").alias("loaded_at"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(ORIGIN_CURRENT).alias("_origin"),
        F.lit(None).cast("bigint").alias("_batch"),
        utc_date("timestamp").alias("p_day"),
    )
    write_table(rows, path, ["p_day"], spec.scoped_keys, tasks_for(current))


def read_latest(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    return spark.read.schema(table_schema(spec)).parquet(path)


def upsert_latest(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    path: str,
    spec: DatasetSpec,
    keys: Sequence[str],
    append_null_keys: bool,
) -> list:
    """Applies one micro-batch; returns the touched days (``p_day``) as written."""
    columns = [*spec.columns, "loaded_at", "request_id"]
    rows = batch.select(*columns)
    if append_null_keys:
        appended = rows.where(any_null(list(keys)))
        rows = rows.where(~any_null(list(keys)))
    else:
        appended = rows.limit(0)
    fresh = keep_first(rows, keys, latest_staged_order(spec, keys), tasks_for(batch)).select(
        *columns, F.lit(ORIGIN_STAGED).alias("_origin"), F.lit(None).cast("bigint").alias("_batch")
    )
    appended = appended.select(*columns, F.lit(ORIGIN_APPENDED).alias("_origin"), F.lit(batch_id).cast("bigint").alias("_batch"))
    incoming = fresh.unionByName(appended).withColumn("p_day", utc_date("timestamp"))

    work = run_dir(spark, f"latest-{spec.name}") + f"/batch-{batch_id}"
    incoming = materialize(spark, incoming, f"{work}/incoming")
    days = distinct_values(incoming, "p_day")

    finish_overwrite(spark, path)
    if not path_exists(spark, path):  # the batch is the table
        overwrite_partitions(incoming, f"{work}/incoming", path, ["p_day"], list(keys))
        return days
    existing = read_latest(spark, path, spec).where(in_partitions("p_day", days))
    # A replayed batch replaces the rows it appended before.
    existing = existing.where(~((F.col("_origin") == ORIGIN_APPENDED) & (F.col("_batch") == batch_id)))

    # No staged row can replace these, so they stay out of the window over the keys.
    aside = F.col("_origin") == ORIGIN_APPENDED
    if append_null_keys:
        aside = aside | any_null(list(keys))
    keep_appended = existing.where(aside).unionByName(
        incoming.where(F.col("_origin") == ORIGIN_APPENDED)
    )
    keyed = existing.where(~aside).unionByName(
        incoming.where(F.col("_origin") == ORIGIN_STAGED)
    )
    keyed, groups = with_groups(keyed, keys)
    keyed = by_keys(keyed, groups, tasks_for(existing, incoming))
    # Staged rows come first, the latest one at the top; without any, all rows of the key stay.
    same = [F.col(k) for k in dict.fromkeys([*groups, *keys])]
    by_age = Window.partitionBy(*same).orderBy(F.col("_origin").desc(), *latest_staged_order(spec, keys))
    ranked = keyed.withColumn("_first", F.first("_origin").over(by_age)).withColumn("_rank", F.row_number().over(by_age))
    kept = ranked.where((F.col("_first") == ORIGIN_CURRENT) | (F.col("_rank") == 1)).drop("_first", "_rank", "_day")
    new_days = materialize(spark, kept.unionByName(keep_appended), f"{work}/days")
    overwrite_partitions(new_days, f"{work}/days", path, ["p_day"], list(keys))
    return days
