"""Replaying staged load batches, in load order, through the scoped merge.

A batch is the staged rows of one ``request_id``; batches apply in ascending
``loaded_at``, then ``request_id``. Applying them one by one would be one Spark
job per batch. Instead the replay is computed per key: the merge rule only
ever looks at one key at a time, so the final row of a key is a left fold of
that key's batch rows, in load order, starting from its current row(s):

* no current row: the first batch row is inserted;
* a current row: each later batch row replaces the assigned columns when a
  compared column differs (``!=``, so a comparison with NULL is no change).

Each key's batch rows are gathered in load order with ``collect_list`` and
folded with the SQL ``aggregate`` higher-order function, JVM-side. The list
holds one entry per batch that touched the key (its revisions), not the rows
of the batch. Rows with a NULL key part never match, so they skip the fold and
are appended once per batch.

Progress: the keys are split into steps by the year of their time. Each
step applies every batch, in load order, to its keys and writes its slice of
the final table with a progress row naming the last batch it applied; a
restart continues with the first incomplete step and reaches the same final
table. Every row is written once, whatever the number of steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import day_label
from wattgrid.operators.dedup import keep_first, tie_break
from wattgrid.schemas import CURRENT_SCHEMAS, DatasetSpec
from wattgrid.storage import any_null, by_keys, path_exists, tasks_for


def batch_rows(staged: DataFrame, spec: DatasetSpec, keys: Sequence[str]) -> DataFrame:
    """One row per batch and key: the greatest measure (NULL lowest), then smallest other columns."""
    order = [F.col(spec.measure).desc_nulls_last(), *tie_break(spec.columns, [*keys, spec.measure])]
    return keep_first(staged, ["request_id", *keys], order, tasks_for(staged))


def _changed(state: Column, row: Column, compare: Sequence[str]) -> Column:
    cond = None
    for c in compare:
        term = state[c] != row[c]
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def fold_batches(
    target: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    compare: Sequence[str],
    assign: Sequence[str],
) -> DataFrame:
    """Applies ``batches`` (one row per batch and key, with loaded_at and request_id) to ``target``."""
    columns = list(columns)
    keyed = batches.where(~any_null(list(keys)))
    appended = batches.where(any_null(list(keys))).select(*columns)

    # A key has few rows in a step, so they are gathered after the shuffle only.
    history = by_keys(keyed, list(keys), tasks_for(target, batches)).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("loaded_at", "request_id", *columns))).alias("_hist")
    )
    t_keyed = target.where(~any_null(list(keys))).select(*columns).withColumn("_in_t", F.lit(True))
    t_nullkey = target.where(any_null(list(keys))).select(*columns)

    joined = t_keyed.join(history, list(keys), "full_outer")
    init = F.struct(
        F.coalesce(F.col("_in_t"), F.lit(False)).alias("_exists"),
        *[F.col(c).alias(c) for c in columns],
    )

    def step(state: Column, row: Column) -> Column:
        take_row = ~state["_exists"]
        update = _changed(state, row, compare)
        fields = [F.lit(True).alias("_exists")]
        for c in columns:
            if c in assign:
                value = F.when(take_row | update, row[c]).otherwise(state[c])
            else:
                value = F.when(take_row, row[c]).otherwise(state[c])
            fields.append(value.alias(c))
        return F.struct(*fields)

    final = F.when(F.col("_hist").isNull(), init).otherwise(F.aggregate(F.col("_hist"), init, step))
    folded = joined.select(final.alias("_s")).select(*[F.col(f"_s.{c}").alias(c) for c in columns])
    return folded.unionByName(t_nullkey).unionByName(appended)


def key_step(spec: DatasetSpec) -> Column:
    """The step of a row: the UTC year of its key's time (capacity: its year), or 'none'."""
    if spec.partition_source == "timestamp":
        label = F.substring(day_label("timestamp"), 1, 4)
    else:
        label = F.col("year").cast("string")
    return F.coalesce(label, F.lit("none"))


BATCH = ["loaded_at", "request_id"]


def _by_step(df: DataFrame, spec: DatasetSpec, path: str) -> None:
    """Writes shuffled rows by step. There are few steps, so each task may write to all of them."""
    df.withColumn("step", key_step(spec)).write.mode("overwrite").partitionBy("step").parquet(path)


def _read(spark: SparkSession, spec: DatasetSpec, path: str, first: Sequence[T.StructField] = ()) -> DataFrame:
    fields = [*first, *CURRENT_SCHEMAS[spec.name].fields, T.StructField("step", T.StringType())]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def _batches(spark: SparkSession, spec: DatasetSpec, folder: str) -> DataFrame:
    first = (T.StructField("loaded_at", T.TimestampType()), T.StructField("request_id", T.LongType()))
    return _read(spark, spec, f"{folder}/batches", first)


def _again(staged: DataFrame, new: DataFrame, start: DataFrame, table: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """What to fold, and onto what, so that ``new`` batches take their place among those already in ``table``.

    Every key that a new batch touches starts again from ``start`` with all its batches. NULL keys
    match nothing: the table keeps such rows and gets those of the new batches.
    """
    touched = new.where(~any_null(keys)).select(*keys).distinct()
    rows = staged.join(touched, keys, "left_semi").select(staged.columns)
    onto = table.join(touched, keys, "left_anti").select(table.columns)
    return rows.unionByName(new.where(any_null(keys))), onto.unionByName(start.join(touched, keys, "left_semi").select(table.columns))


def replay(spark: SparkSession, staged: DataFrame, start: DataFrame, spec: DatasetSpec, out_dir: str) -> DataFrame:
    """Replays all staged batches onto ``start``; resumable from ``out_dir``.

    A run that finds earlier work under ``out_dir`` finishes it, then applies the batches that have been
    staged since, late ones in their place in load order. Both arguments are the whole tables each time.
    Returns the final table (six columns), as written.
    """
    keys, start = spec.scoped_keys, start.select(*spec.columns)
    folder, later, table, applied = out_dir, 0, None, None
    while True:
        if not path_exists(spark, f"{folder}/batches/_SUCCESS"):
            rows, onto = staged, start
            if applied is not None:
                new = staged.join(applied, BATCH, "left_anti").select(staged.columns)
                if new.isEmpty():
                    return table
                rows, onto = _again(staged, new, start, table, keys)
            # Both are written by step, so that each step reads its own part only.
            _by_step(by_keys(onto, spec.columns, tasks_for(start)), spec, f"{folder}/start")
            _by_step(batch_rows(rows, spec, keys).select(*BATCH, *spec.columns), spec, f"{folder}/batches")
        table = _fold_steps(spark, spec, folder, f"{out_dir}/progress")
        done = _batches(spark, spec, folder).select(*BATCH).distinct()
        applied = done if applied is None else applied.union(done)
        folder, later = f"{out_dir}/later-{later}", later + 1


def _fold_steps(spark: SparkSession, spec: DatasetSpec, folder: str, progress_path: str) -> DataFrame:
    """Folds the batches of ``folder`` onto its starting table.

    The fold of a key only involves that key's rows, so the work is split into
    steps by the year of the key (``key_step``): each step folds every batch
    for its keys and writes its own slice of the result. The table is written
    once in total, and a restart skips the slices already complete.
    """
    rows, start = _batches(spark, spec, folder), _read(spark, spec, f"{folder}/start")
    # Step labels are years (bounded by the calendar) plus 'none'.
    labels = {r["step"] for df in (rows, start) for r in df.select("step").distinct().collect()}
    for label in sorted(labels):
        slice_path = f"{folder}/table/step={label}"
        if path_exists(spark, f"{slice_path}/_SUCCESS"):
            continue
        batch, current = (df.where(F.col("step") == label).drop("step") for df in (rows, start))
        folded = fold_batches(current, batch, spec.scoped_keys, spec.columns, spec.scoped_compare, spec.assign)
        folded.write.mode("overwrite").parquet(slice_path)
        last = batch.agg(F.max(F.struct(*BATCH)).alias("m"))
        progress = last.select(
            F.lit(label).alias("step"),
            F.lit(slice_path).alias("slice_path"),
            F.col("m.loaded_at").alias("last_loaded_at"),
            F.col("m.request_id").alias("last_request_id"),
        )
        progress.write.mode("append").parquet(progress_path)
    return _read(spark, spec, f"{folder}/table").select(*spec.columns)
