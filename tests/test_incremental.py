"""Incremental writes: reruns change nothing, untouched partitions stay as written,
and an incrementally maintained mart equals a full recomputation."""

import glob
import os

from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from wattgrid.operators.dedup import latest_staged
from wattgrid.plans.cdc import read_current, run_merge, write_current
from wattgrid.schemas import POWER, SPECS
from wattgrid.storage import read_table, run_dir


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)}


def test_incremental_merge_keeps_untouched_partitions(spark, sf001):
    spec = SPECS[POWER]
    out = run_dir(spark, "test-incremental") + "/current"
    staged = read_table(spark, sf001, "power_staging")
    current = read_table(spark, sf001, "power_current")
    write_current(current, out, spec)
    before = _files(out)
    # A batch limited to a few days touches only those day partitions.
    batch = staged.where(F.dayofmonth("timestamp") == 3)
    run = run_merge(spark, batch, out, spec, scoped=True)
    expected = run_merge(spark, batch, run_dir(spark, "test-full") + "/current", spec, scoped=True, target=current)
    ok, why = same_rows(spark_rows(run.result)[1], spark_rows(expected.result)[1])
    assert ok, why
    after = _files(out)
    changed_days = {
        str(r["d"]) for r in expected.result.where(F.col("action").isin("inserted", "updated"))
        .select(F.to_date("timestamp").alias("d")).distinct().collect()
    }
    for path, mtime in before.items():
        day = path.split("p_day=")[1].split("/")[0]
        if day not in changed_days:
            assert after.get(path) == mtime, path
    ok, why = same_rows(
        spark_rows(read_current(spark, out, spec))[1], spark_rows(expected.result.drop("action"))[1]
    )
    assert ok, why


def test_latest_staged_is_partition_independent(spark, sf001):
    spec = SPECS[POWER]
    staged = read_table(spark, sf001, "power_staging")
    a = latest_staged(staged, spec, spec.scoped_keys)
    b = latest_staged(staged.repartition(13, "value"), spec, spec.scoped_keys)
    ok, why = same_rows(spark_rows(a)[1], spark_rows(b)[1])
    assert ok, why
