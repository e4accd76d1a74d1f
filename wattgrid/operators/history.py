"""Versions of staged values over time, for reproducing what was known at any moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.schemas import DatasetSpec
from wattgrid.storage import any_null, by_keys, tasks_for


def revision_history(staged: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One row per version of each key's measure, with the time from and to which it was valid.

    Of several rows of a key in one load, the greatest request id counts, then the greatest
    measure (NULL lowest). A load that repeats the value before it starts no version. NULL key
    parts group like any value.

    Rows with a complete key are shuffled once, before anything is sorted, so that no task sorts more of a
    large table than its share. The others may be many of one key: each task first reduces its own.
    """
    keys = spec.scoped_keys
    incomplete = any_null(keys)
    complete = by_keys(staged.where(~incomplete), keys, tasks_for(staged))
    return _versions(complete, spec).unionByName(_versions(staged.where(incomplete), spec))


def _versions(staged: DataFrame, spec: DatasetSpec) -> DataFrame:
    keys, measure = spec.scoped_keys, spec.measure
    loads = staged.groupBy(*keys, "loaded_at").agg(F.max(F.struct("request_id", measure))[measure].alias(measure))
    by_load = Window.partitionBy(*keys).orderBy("loaded_at")
    starts = (
        loads.withColumn("_first", F.row_number().over(by_load) == 1)
        .withColumn("_same", F.col(measure).eqNullSafe(F.lag(measure).over(by_load)))
        .where("_first or not _same")
    )
    return starts.select(
        *keys,
        F.row_number().over(by_load).cast("long").alias("version"),
        measure,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_load).alias("valid_to"),
    )


def known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were valid at ``moment``: at most one per key."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
