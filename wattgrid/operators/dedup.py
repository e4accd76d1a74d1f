"""Deduplication: keep one row per key by an explicit order.

The surviving row is fully determined: latest load first, then the greatest
request id, then the greatest measure (NULL lowest), then the smallest
remaining columns in table order with NULL first. Exact copies are
interchangeable, so the result does not depend on partitioning.

Plan: ``row_number() = 1`` over a window partitioned by the key. Rows with a complete key are
shuffled unsorted and sorted once, in tasks that hold a bounded number of rows. Sorting them before
the shuffle as well would drop few, as a key has one row per load, and would take as much memory as a
split of the scan holds: of well compressed files, many times the split's size. Rows with a NULL in
their key may be many of one group, so each input partition sorts them and passes on one per key
(``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.schemas import DatasetSpec
from wattgrid.storage import any_null, by_keys, tasks_for, with_groups


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tasks: int | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULLs grouping together): the first by ``order``.

    ``tasks``, from ``tasks_for``, is the number of tasks for a large ``df``.
    """
    rows, groups = with_groups(df, keys)
    w = Window.partitionBy(*[F.col(k) for k in dict.fromkeys([*groups, *keys])]).orderBy(*order)
    incomplete = any_null(list(keys))
    parts = [by_keys(rows.where(~incomplete), groups, tasks), rows.where(incomplete)]
    first, rest = (p.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1) for p in parts)
    return first.unionByName(rest).select(*df.columns)


def tie_break(columns: Sequence[str], skip: Sequence[str]) -> list[Column]:
    """Remaining columns in table order, ascending with NULL first."""
    return [F.col(c).asc_nulls_first() for c in columns if c not in skip]


def latest_staged_order(spec: DatasetSpec, keys: Sequence[str]) -> list[Column]:
    """Order for 'latest staged row': loaded_at, request_id, measure, then the rest."""
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("request_id").desc_nulls_last(),
        F.col(spec.measure).desc_nulls_last(),
        *tie_break(spec.columns, [*keys, spec.measure]),
    ]


def latest_staged(staged: DataFrame, spec: DatasetSpec, keys: Sequence[str]) -> DataFrame:
    """The latest row per ``keys`` of a staged table, reduced to the table's columns."""
    return keep_first(staged, keys, latest_staged_order(spec, keys), tasks_for(staged)).select(*spec.columns)
