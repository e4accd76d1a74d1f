"""Jobs that go on after a stop, an outage or without part of their input. Responses are made up."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from wattgrid import jobs, storage
from wattgrid.operators.marts import wind_price_correlation
from wattgrid.operators.payloads import check
from wattgrid.plans import cdc
from wattgrid.plans.replay import replay
from wattgrid.schemas import POWER, PRICE, SPECS
from wattgrid.storage import read_table
from wattgrid.streaming import latest


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="recovery-")


def test_streams_read_tables_stored_as_folders(spark, sf0001, out):
    for name in ("power_staging", "power_current", "price_staging"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    for job in (jobs.stream_upsert_public_power, jobs.stream_daily_avg_price):
        assert job(spark, out).count() == job(spark, sf0001).count() > 0


class Switched:
    """An API that is down until ``up`` is set."""

    up = False

    def get(self, row):
        return (200, "{}") if self.up else (None, None)


def test_resumed_replay_applies_new_batches(spark, odd, out):
    spec = SPECS[PRICE]
    staged, start = read_table(spark, odd, "price_staging"), read_table(spark, odd, "price_current")
    middle = staged.select(F.expr("percentile(unix_micros(loaded_at), 0.5)")).first()[0]
    replay(spark, staged.where(F.unix_micros("loaded_at") <= middle), start, spec, f"{out}/a")
    resumed = replay(spark, staged, start, spec, f"{out}/a")
    whole = replay(spark, staged, start, spec, f"{out}/b")
    assert resumed.exceptAll(whole).isEmpty() and whole.exceptAll(resumed).isEmpty()


def test_resumed_replay_puts_late_batches_in_their_place(spark, odd, out):
    for spec, name in ((SPECS[PRICE], "price"), (SPECS[POWER], "power")):
        staged, start = read_table(spark, odd, f"{name}_staging"), read_table(spark, odd, f"{name}_current")
        late = F.col("request_id") % 3
        replay(spark, staged.where(late == 0), start, spec, f"{out}/{name}-a")
        replay(spark, staged.where(late < 2), start, spec, f"{out}/{name}-a")
        resumed = replay(spark, staged, start, spec, f"{out}/{name}-a")
        whole = replay(spark, staged, start, spec, f"{out}/{name}-b")
        assert resumed.count() == whole.count() and resumed.exceptAll(whole).isEmpty()


class Stopped(Exception):
    pass


def half_written(write):
    """Writes a table, then takes its mark and a part away, as a stop in the middle of the write leaves it."""

    def stop(df, path, *args):
        write(df, path, *args)
        os.remove(f"{path}/_SUCCESS")
        shutil.rmtree(sorted(glob.glob(f"{path}/p_*"))[0])
        raise Stopped

    return stop


def test_streams_start_again_after_a_stop_in_the_first_write(spark, odd, out, monkeypatch):
    spec, current = SPECS[POWER], read_table(spark, odd, "power_current")
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(latest, "write_table", half_written(storage.write_table))
        latest.seed(spark, current, spec, f"{out}/table")
    for _ in range(2):
        latest.seed(spark, current, spec, f"{out}/table")
        assert latest.read_latest(spark, f"{out}/table", spec).count() == current.count()
        latest.upsert_latest(spark, read_table(spark, odd, "power_staging").limit(0), 0, f"{out}/table", spec, spec.scoped_keys, True)


def test_first_merge_makes_the_table(spark, sf0001, out):
    read_table(spark, sf0001, "price_staging").write.parquet(f"{out}/price_staging.parquet")
    got = jobs.cdc_price(spark, out)
    assert got.count() > 0 and {r[0] for r in got.select("action").distinct().collect()} == {"inserted"}


def test_only_whole_valid_json_is_accepted(spark):
    good = '{"unix_seconds":[1],"price":[2.0]}'
    bodies = {good: None, good + " trailing": "no_data", good + "] [": "no_data", good[:-1] + ',"price":[3.0]}': None}
    rows = spark.createDataFrame([(200, b) for b in bodies], "status int, body string")
    assert {r["body"]: r["reason"] for r in check(rows, PRICE).collect()} == bodies


def test_correlation_keeps_types_without_a_pair(spark):
    rows = [("onshore wind", None, 1.0), ("onshore wind", 2.0, None), ("offshore wind", 1.0, 1.0), ("offshore wind", 2.0, 3.0)]
    got = wind_price_correlation(spark.createDataFrame(rows, "production_type string, total_net_power double, avg_price double"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == {"onshore wind": (0, None), "offshore wind": (2, 1.0)}


def test_merges_read_only_the_touched_partitions(spark, sf0001, out, monkeypatch):
    spec = SPECS[POWER]
    cdc.write_current(read_table(spark, sf0001, "power_current"), f"{out}/current", spec)
    staged = read_table(spark, sf0001, "power_staging").where("timestamp is not null")
    day = staged.select(F.min(F.to_date("timestamp"))).first()[0]
    plans = []
    keep = cdc.merge_rows
    monkeypatch.setattr(cdc, "merge_rows", lambda inside, *a: plans.append(inside) or keep(inside, *a))
    run = cdc.run_merge(spark, staged.where(F.to_date("timestamp") == F.lit(day)), f"{out}/current", spec, scoped=True)
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(p_day" in plan and str(day) in plan.split("PartitionFilters")[1]
    assert run.changed in ([day], [])


def test_freshness_and_scoped_metrics(spark, sf0001):
    fresh = jobs.staging_freshness(spark, sf0001)
    latest = read_table(spark, sf0001, "price_staging").agg(F.max("loaded_at")).first()[0]
    assert fresh.where("dataset = 'price'").agg(F.max("latest_loaded_at")).first()[0] == latest
    assert fresh.count() == fresh.select("dataset", "scope").distinct().count() > 0
    counts = jobs.merge_metrics_scoped(spark, sf0001).where("dataset = 'price'").collect()
    before = read_table(spark, sf0001, "price_current").count()
    assert len(counts) == 4 and sum(r["n"] for r in counts if r["action"] != "inserted") == before


def test_a_merge_first_repeats_a_write_back_that_was_cut_short(spark, odd, out, monkeypatch):
    from wattgrid.plans.cdc import read_current, run_merge, write_current

    spec, staged = SPECS[PRICE], read_table(spark, odd, "price_staging")
    for name in ("stopped", "whole"):
        write_current(read_table(spark, odd, "price_current"), f"{out}/{name}", spec)
    run_merge(spark, staged, f"{out}/whole", spec, scoped=True)

    def stop(df, path, partition_by, spread_by):
        replaced = {f"{path}/p_day={r[0]}" for r in df.select("p_day").distinct().collect()}
        shutil.rmtree(min(replaced & set(glob.glob(f"{path}/*"))))  # gone, and its successor not yet in place
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(storage, "_write_partitions", stop)
        run_merge(spark, staged, f"{out}/stopped", spec, scoped=True)
    again = run_merge(spark, staged.limit(0), f"{out}/stopped", spec, scoped=True)
    assert again.counts["inserted"] == again.counts["updated"] == 0
    got, whole = (read_current(spark, f"{out}/{name}", spec) for name in ("stopped", "whole"))
    assert got.count() > 0 and got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()
