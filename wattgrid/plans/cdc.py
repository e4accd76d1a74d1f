"""Change data capture: merge staged rows into a current table and write it back.

Current tables written here are partitioned by a value derived from the key
that never changes for a row: the UTC day of ``timestamp`` (``p_day``) for
production and prices, the ``year`` (``p_year``) for capacity. A merge into an
existing table reads only the partitions the batch touches, materializes the
merged rows of those partitions once (cutting lineage) and rewrites only the
partitions that received an insert or an update, with dynamic partition
overwrite. Everything else on disk stays as it was.

Parquet has no multi-partition transaction: the job assumes one writer per
table. If a write-back is cut short, the next merge first repeats it from the
materialized merge result under the run folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import utc_date
from wattgrid.operators.dedup import latest_staged
from wattgrid.operators.merge import merge_pruned, merge_rows
from wattgrid.schemas import CAPACITY, CURRENT_SCHEMAS, DatasetSpec
from wattgrid.storage import (
    distinct_values,
    finish_overwrite,
    in_partitions,
    is_written,
    materialize,
    overwrite_partitions,
    run_dir,
    tasks_for,
    write_table,
)

CHANGED_ACTIONS = ["inserted", "updated"]


def partition_column(spec: DatasetSpec) -> str:
    return "p_year" if spec.name == CAPACITY else "p_day"


def partition_value(spec: DatasetSpec) -> Callable[[Column], Column]:
    """Maps the partition source column to its partition value."""
    if spec.partition_source == "timestamp":
        return utc_date
    return lambda c: c


def with_partition(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    return df.withColumn(partition_column(spec), partition_value(spec)(F.col(spec.partition_source)))


def read_partitioned(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """Reads a current table written by this module, with its partition column."""
    part_type = T.LongType() if spec.name == CAPACITY else T.DateType()
    schema = T.StructType(list(CURRENT_SCHEMAS[spec.name].fields)).add(partition_column(spec), part_type, True)
    return spark.read.schema(schema).parquet(path)


def read_current(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """Reads a current table written by this module, as its six columns."""
    return read_partitioned(spark, path, spec).select(*spec.columns)


def write_current(df: DataFrame, path: str, spec: DatasetSpec) -> None:
    """Creates or replaces a current table from its six columns."""
    write_table(with_partition(df.select(*spec.columns), spec), path, [partition_column(spec)], spec.keys, tasks_for(df))


@dataclass
class MergeRun:
    """Outcome of one merge: its rows with ``action``, action counts and changed partitions."""

    result: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    table_path: str = ""
    changed: list = field(default_factory=list)


def _counts(done: DataFrame) -> dict[str, int]:
    rows = done.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {a: 0 for a in ("inserted", "updated", "unchanged", "retained")}
    counts.update({r["action"]: int(r["n"]) for r in rows})
    return counts


def _changed_partitions(done: DataFrame, part: str) -> list:
    return distinct_values(done.where(F.col("action").isin(CHANGED_ACTIONS)), part)


def merge_keys(spec: DatasetSpec, scoped: bool) -> tuple[list[str], list[str]]:
    """Merge key and compared columns, with or without the region scope."""
    if scoped:
        return spec.scoped_keys, spec.scoped_compare
    return spec.keys, spec.compare


def initial_rows(staged: DataFrame, spec: DatasetSpec, scoped: bool = False) -> DataFrame:
    """The deduplicated batch that becomes a table that does not exist yet."""
    keys = spec.scoped_keys if scoped else spec.initial_keys
    return latest_staged(staged, spec, keys)


def run_merge(
    spark: SparkSession,
    staged: DataFrame,
    table_path: str,
    spec: DatasetSpec,
    *,
    scoped: bool = False,
    null_safe: bool = False,
    target: DataFrame | None = None,
    source: DataFrame | None = None,
) -> MergeRun:
    """Merges staged rows into the current table at ``table_path``.

    * ``target`` given: it is the current table (read from elsewhere); the merge
      result replaces ``table_path`` whole.
    * no ``target`` and a table at ``table_path``: incremental merge that
      rewrites only changed partitions.
    * no table yet: the deduplicated batch becomes the table (initial load).

    ``source`` overrides the deduplicated staged rows (one row per key of ``staged``).
    """
    keys, compare = merge_keys(spec, scoped)
    work = run_dir(spark, f"merge-{spec.name}")
    part = partition_column(spec)

    if target is None:
        finish_overwrite(spark, table_path)
    if target is None and not is_written(spark, table_path):
        first = source if source is not None else initial_rows(staged, spec, scoped)
        rows = first.select(*spec.columns).withColumn("action", F.lit("inserted"))
        done = materialize(spark, rows, f"{work}/result")
        write_current(done, table_path, spec)
        return MergeRun(done, _counts(done), table_path, _changed_partitions(with_partition(done, spec), part))

    source = latest_staged(staged, spec, keys) if source is None else source
    if target is not None:
        merged = merge_pruned(
            target, source, keys, spec.columns, compare, spec.assign, null_safe, partition_value(spec), spec.partition_source,
            touch_rows=staged,
        )
        done = materialize(spark, merged, f"{work}/result")
        write_current(done, table_path, spec)
        return MergeRun(done, _counts(done), table_path, _changed_partitions(with_partition(done, spec), part))

    # Written once: the touched partitions and the merge both read it, and staging isn't read again.
    source = materialize(spark, source.select(*spec.columns), f"{work}/source")
    touched = distinct_values(source.select(partition_value(spec)(F.col(spec.partition_source)).alias(part)), part)
    inside = read_partitioned(spark, table_path, spec).where(in_partitions(part, touched))
    tasks = tasks_for(inside, source)
    merged = merge_rows(inside, source, keys, spec.columns, compare, spec.assign, null_safe, tasks)
    done = materialize(spark, with_partition(merged, spec), f"{work}/result")
    changed = _changed_partitions(done, part)
    rows = done.where(in_partitions(part, changed)).drop("action")
    overwrite_partitions(rows, f"{work}/result", table_path, [part], spec.keys)
    # Read anew after the write-back: untouched partitions kept their files.
    untouched = read_partitioned(spark, table_path, spec).where(~in_partitions(part, touched))
    retained = untouched.select(*spec.columns, F.lit("retained").alias("action"))
    return MergeRun(done.drop(part).unionByName(retained), _counts(done), table_path, changed)
