"""Merging a deduplicated source into a current table (type-1 upsert).

The result has one row per target row and one per unmatched source row, with
an ``action`` of ``inserted``, ``updated``, ``unchanged`` or ``retained``:

* keys match with ``=``, so a NULL key part matches nothing: such target rows
  are retained and such source rows inserted, without entering the join;
* a matched target row is updated when any compared column differs. By
  default ``!=`` is three-valued, so a comparison with NULL is no difference;
  with ``null_safe`` a NULL against a value differs and NULL equals NULL;
* an update copies only the ``assign`` columns; the others keep the target's
  values;
* several target rows with one key are each handled alone.

Plan: target and source rows are shuffled together once and compared in a window over the key. Rows
with a NULL key are dealt out by a hash of their row, so they cannot pile up in one task. Large tables
are merged in as many tasks as their rows need. With
``merge_pruned``, rows whose partition (UTC day or year) the source does not
touch are retained without a shuffle: the touched partitions form a list
bounded by the calendar, broadcast after a size check, and only target rows
in them meet the source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.storage import any_null, by_keys, fits, tasks_for, with_groups

# Largest number of touched partitions that is broadcast to prune the target.
MAX_BROADCAST_PARTITIONS = 200_000


def changed(t: Callable[[str], Column], s: Callable[[str], Column], compare: Sequence[str], null_safe: bool) -> Column:
    """Whether a matched pair differs on ``compare``; NULL results count as no change."""
    if null_safe:
        terms = [~t(c).eqNullSafe(s(c)) for c in compare]
    else:
        terms = [t(c) != s(c) for c in compare]
    cond = terms[0]
    for term in terms[1:]:
        cond = cond | term
    return F.coalesce(cond, F.lit(False))


def touched_partitions(
    source: DataFrame,
    partition_of: Callable[[Column], Column],
    partition_source: str,
    max_partitions: int = MAX_BROADCAST_PARTITIONS,
) -> DataFrame | None:
    """Distinct partition values (``_part``) of ``source``, marked for broadcast.

    None when there are more than ``max_partitions`` of them.
    """
    touched = source.select(partition_of(F.col(partition_source)).alias("_part")).distinct()
    if not fits(touched, max_partitions):
        return None
    return F.broadcast(touched)


def split_touched(
    target: DataFrame,
    source: DataFrame,
    partition_of: Callable[[Column], Column],
    partition_source: str,
    max_partitions: int = MAX_BROADCAST_PARTITIONS,
) -> tuple[DataFrame, DataFrame] | None:
    """Splits ``target`` into rows of partitions that ``source`` touches and the rest.

    A partition is the value of ``partition_of(partition_source)``: a UTC day or
    a year, so the list of touched partitions is bounded by the calendar. It is
    counted first and broadcast only when it has at most ``max_partitions``
    entries; otherwise None is returned and callers join the whole target.
    NULL partitions (rows without a time) match each other.
    """
    touched = touched_partitions(source, partition_of, partition_source, max_partitions)
    if touched is None:
        return None
    tagged = target.withColumn("_tpart", partition_of(F.col(partition_source)))
    cond = tagged["_tpart"].eqNullSafe(touched["_part"])
    inside = tagged.join(touched, cond, "left_semi").drop("_tpart")
    outside = tagged.join(touched, cond, "left_anti").drop("_tpart")
    return inside, outside


def _in_tasks(target: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Shuffles a large ``target`` for a join on ``keys``, which then brings the other side into as many tasks."""
    return by_keys(target, list(keys), tasks) if tasks else target


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    compare: Sequence[str],
    assign: Sequence[str],
    null_safe: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Merges ``source`` (at most one row per non-NULL key) into ``target``.

    ``tasks``, from ``tasks_for``, is the number of tasks for large tables.
    """
    columns = list(columns)
    rows = target.select(*columns, F.lit(False).alias("_new")).unionByName(source.select(*columns, F.lit(True).alias("_new")))
    incomplete = any_null(list(keys))
    # Rows with a NULL key match nothing and are dealt out.
    rows = rows.withColumn("_spread", F.when(incomplete, F.xxhash64(*columns)).otherwise(0))
    rows, groups = with_groups(rows, keys)
    rows = by_keys(rows, [*groups, "_spread"], tasks)
    # The source row of a key comes first, and alone if the target has none.
    w = Window.partitionBy(*dict.fromkeys([*groups, *keys, "_spread"])).orderBy(F.col("_new").desc())
    rows = rows.withColumn("_s", F.first(F.when(F.col("_new"), F.struct(*columns))).over(w))
    rows = rows.withColumn("_next", F.lead("_new").over(w))
    rows = rows.where(~F.col("_new") | F.col("_next").isNull() | incomplete)

    matched = F.col("_s").isNotNull() & ~incomplete
    is_changed = changed(F.col, lambda c: F.col("_s")[c], compare, null_safe)
    update = ~F.col("_new") & matched & is_changed
    out = [F.when(update, F.col("_s")[c]).otherwise(F.col(c)).alias(c) if c in assign else F.col(c) for c in columns]
    action = (
        F.when(F.col("_new"), "inserted")
        .when(~matched, "retained")
        .when(is_changed, "updated")
        .otherwise("unchanged")
        .alias("action")
    )
    return rows.select(*out, action)


def merge_pruned(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    compare: Sequence[str],
    assign: Sequence[str],
    null_safe: bool = False,
    partition_of: Callable[[Column], Column] | None = None,
    partition_source: str | None = None,
    touch_rows: DataFrame | None = None,
) -> DataFrame:
    """``merge_rows`` where target partitions the source does not touch skip the join.

    ``touch_rows`` (for example the staged rows before deduplication, which
    cover the same partitions) gives the touched partitions more cheaply than
    ``source`` itself.
    """
    split = None
    touching = touch_rows if touch_rows is not None else source
    tasks = tasks_for(target, touching)
    if partition_of is not None and partition_source is not None:
        split = split_touched(target, touching, partition_of, partition_source)
    if split is None:
        return merge_rows(target, source, keys, columns, compare, assign, null_safe, tasks)
    inside, outside = split
    merged = merge_rows(inside, source, keys, columns, compare, assign, null_safe, tasks)
    return merged.unionByName(outside.select(*columns).withColumn("action", F.lit("retained")))


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unconditional upsert: a key match replaces the whole target row with the source row."""
    columns = list(columns)
    t_all = target.select(*columns)
    s_all = source.select(*columns)
    t_nullkey = t_all.where(any_null(list(keys)))
    s_nullkey = s_all.where(any_null(list(keys)))
    t = _in_tasks(t_all.where(~any_null(list(keys))), keys, tasks_for(target)).withColumn("_in_t", F.lit(True)).alias("t")
    s = s_all.where(~any_null(list(keys))).withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_s = F.col("s._in_s").isNotNull()
    out = [F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    return joined.select(*out).unionByName(t_nullkey).unionByName(s_nullkey)


def detect_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Matched target/source pairs that differ, with ``old_*`` and ``new_*`` columns."""
    t = _in_tasks(target.where(~any_null(list(keys))), keys, tasks_for(target)).alias("t")
    s = source.where(~any_null(list(keys))).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    pairs = t.join(s, cond, "inner")
    diff = changed(lambda c: F.col(f"t.{c}"), lambda c: F.col(f"s.{c}"), compare, null_safe)
    cols = [F.col(f"t.{k}").alias(k) for k in keys]
    for c in compare:
        if c in keys:
            continue
        cols += [F.col(f"t.{c}").alias(f"old_{c}"), F.col(f"s.{c}").alias(f"new_{c}")]
    return pairs.where(diff).select(*cols)


def action_counts(merged: DataFrame, dataset: str) -> DataFrame:
    """Rows per merge action of one merge output, all four actions always present."""
    spark = merged.sparkSession
    actions = spark.createDataFrame([(a,) for a in ("inserted", "updated", "unchanged", "retained")], "action string")
    counts = merged.groupBy("action").agg(F.count(F.lit(1)).alias("n"))
    return (
        actions.join(F.broadcast(counts), "action", "left")
        .select(F.lit(dataset).alias("dataset"), "action", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )
