"""Quality checks of staged rows: how many rows of each country or zone fail which check.

Rows are shuffled once, by request and key; finding repeated rows and finding conflicting
values both use that layout. A group holds what one response said about one key, so none grows
with the table. Everything after that works on counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import day_label
from wattgrid.schemas import CAPACITY, PRICE, DatasetSpec
from wattgrid.storage import any_null, by_keys, tasks_for


def failed_checks(staged: DataFrame, spec: DatasetSpec, known_types: DataFrame | None = None) -> DataFrame:
    """Rows (dataset, scope, check_name, n_rows, n_failed), also for checks that nothing fails.

    * ``null_key``: a key column is NULL; ``null_value``: the measure is NULL.
    * ``repeated_row``: the row equals another in all columns; one of the equal rows passes.
    * ``conflicting_value``: one request gives a complete key different measures.
    * ``outside_window`` (not capacity): the UTC day lies outside the requested window.
    * ``unknown_type`` (not prices): the type is missing from the ``production_type`` column of
      ``known_types``.
    """
    keys, measure = spec.scoped_keys, spec.measure
    scope = "bzn" if spec.name == PRICE else "country"
    types = [] if spec.name == PRICE else ["production_type"]
    outside = F.lit(False)
    if spec.name != CAPACITY:
        day = day_label("timestamp")
        outside = F.coalesce(day < F.col("start"), F.lit(False)) | F.coalesce(day > F.col("end"), F.lit(False))

    n, request = F.col("_n"), ["request_id", *keys]
    distinct = by_keys(staged, request, tasks_for(staged)).groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(*request).agg(
        F.sum(n).alias("n_rows"),
        F.sum(n - 1).alias("repeated_row"),
        F.sum(F.when(F.col(measure).isNull(), n).otherwise(0)).alias("null_value"),
        F.sum(F.when(outside, n).otherwise(0)).alias("outside_window"),
        (F.min(measure) < F.max(measure)).alias("_differ"),
    )
    incomplete = any_null(keys)
    counts = (
        per_key.withColumn("null_key", F.when(incomplete, F.col("n_rows")).otherwise(0))
        .withColumn("conflicting_value", F.when(~incomplete & F.col("_differ"), F.col("n_rows")).otherwise(0))
    )
    names = ["null_key", "null_value", "repeated_row", "conflicting_value"]
    if spec.name != CAPACITY:
        names.append("outside_window")
    counts = counts.groupBy(F.col(scope).alias("scope"), *types).agg(*[F.sum(c).alias(c) for c in ["n_rows", *names]])
    if types:
        known = known_types.select("production_type").distinct().withColumn("_known", F.lit(True))
        unknown = F.col("production_type").isNotNull() & F.col("_known").isNull()
        counts = counts.join(known, "production_type", "left").withColumn(
            "unknown_type", F.when(unknown, F.col("n_rows")).otherwise(0)
        )
        names.append("unknown_type")
    totals = counts.groupBy("scope").agg(*[F.sum(c).alias(c) for c in ["n_rows", *names]])
    checks = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("n_failed")) for c in names]))
    return totals.select("scope", "n_rows", checks.alias("c")).select(
        F.lit(spec.name).alias("dataset"), "scope", "c.check_name", "n_rows", "c.n_failed"
    )
