"""Large tables are shuffled into as many tasks as their rows need, with the same results."""

import re

import pytest
from pyspark.sql import functions as F

from wattgrid import storage
from wattgrid.operators.checks import failed_checks
from wattgrid.operators.dedup import latest_staged
from wattgrid.operators.forecast import production_forecast
from wattgrid.operators.history import revision_history
from wattgrid.operators.merge import detect_changes, merge_pruned, merge_rows, upsert_rows
from wattgrid.plans.cdc import read_current, run_merge, write_current
from wattgrid.plans.replay import fold_batches
from wattgrid.schemas import POWER, SPECS, STAGING_SCHEMAS
from wattgrid.streaming.latest import read_latest, upsert_latest

SPEC = SPECS[POWER]


@pytest.fixture
def staged(spark):
    """600 made-up rows: 300 keys in two loads, one key part in fifty NULL."""
    values = {
        "timestamp": "timestamp_seconds(1700000000 + 900 * (id div 2))",
        "value": "cast(id % 7 as double)",
        "production_type": "if(id % 100 < 2, null, 'Solar')",
        "country": "'de'",
        "start": "'2023-11-14'",
        "end": "'2023-11-20'",
        "request_id": "id % 2",
        "loaded_at": "timestamp_seconds(1800000000 + id % 2)",
    }
    names = STAGING_SCHEMAS[POWER].names
    return spark.range(600).selectExpr(*[f"{values[n]} as `{n}`" for n in names]).localCheckpoint()


def current(staged):
    return staged.where("request_id = 0").select(*SPEC.columns)


def source(staged):
    return staged.where("request_id = 1").select(*SPEC.columns)


# Of either load, 6 rows have a NULL key part and match nothing; all other values differ.
ACTIONS = {"updated": 294, "inserted": 6, "retained": 6}

OPERATORS = {
    "latest": lambda s: latest_staged(s, SPEC, SPEC.keys),
    "merge": lambda s: merge_pruned(current(s), source(s), SPEC.keys, SPEC.columns, SPEC.compare, SPEC.assign),
    "upsert": lambda s: upsert_rows(current(s), source(s), SPEC.keys, SPEC.columns),
    "changes": lambda s: detect_changes(current(s), source(s), SPEC.keys, SPEC.compare),
    "history": lambda s: revision_history(s, SPEC),
    "checks": lambda s: failed_checks(s, SPEC, s),
    "forecast": lambda s: production_forecast(s).withColumn("forecast", F.round("forecast", 9)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_tasks_grow_in_number_and_not_in_size(staged, monkeypatch, name):
    few = sorted(map(str, OPERATORS[name](staged).collect()))
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 20)
    many = OPERATORS[name](staged)
    assert "REPARTITION_BY_NUM" in many._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, many.collect())) == few


def test_a_large_table_is_written_in_more_tasks(spark, staged, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 20)
    write_current(staged, str(tmp_path / "table"), SPEC)
    tasks = {p.name.split("-")[1] for p in (tmp_path / "table").rglob("part-*.parquet")}
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert read_current(spark, str(tmp_path / "table"), SPEC).count() == 600


def test_replay_gathers_batches_after_the_shuffle_only(staged):
    batches = staged.select("loaded_at", "request_id", *SPEC.columns)
    folded = fold_batches(current(staged), batches, SPEC.scoped_keys, SPEC.columns, SPEC.scoped_compare, SPEC.assign)
    text = folded._jdf.queryExecution().executedPlan().toString()
    assert text.index("partial_collect_list") < text.index("REPARTITION_BY_COL")


def test_the_first_batch_of_a_stream_is_merged_with_nothing(spark, staged, monkeypatch, tmp_path):
    monkeypatch.setattr("wattgrid.streaming.latest.run_dir", lambda *_: str(tmp_path / "run"))
    path = str(tmp_path / "latest")
    upsert_latest(spark, staged, 0, path, SPEC, SPEC.scoped_keys, append_null_keys=False)
    assert not (tmp_path / "run/batch-0/days").exists()
    first = sorted(map(str, read_latest(spark, path, SPEC).collect()))
    assert len(first) == 300
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 20)
    upsert_latest(spark, staged, 0, path, SPEC, SPEC.scoped_keys, append_null_keys=False)
    assert sorted(map(str, read_latest(spark, path, SPEC).collect())) == first


def test_rows_of_a_region_and_day_are_shuffled_together(spark, staged, monkeypatch, tmp_path):
    monkeypatch.setattr("wattgrid.streaming.latest.run_dir", lambda *_: str(tmp_path / "run"))
    together = r"hashpartitioning\(country#\d+, _day#\d+"
    latest = latest_staged(staged, SPEC, SPEC.scoped_keys)
    assert re.search(together, latest._jdf.queryExecution().executedPlan().toString())
    assert latest.columns == SPEC.columns
    # Later batches replace rows of days that the table has.
    path = str(tmp_path / "latest")
    for batch in (1, 0):
        upsert_latest(spark, staged.where(F.col("request_id") == batch), batch, path, SPEC, SPEC.scoped_keys, append_null_keys=False)
    assert sorted(map(str, read_latest(spark, path, SPEC).select(*SPEC.columns).collect())) == sorted(map(str, latest.collect()))


def test_a_merge_shuffles_both_tables_once(staged):
    merged = merge_rows(current(staged), source(staged), SPEC.scoped_keys, SPEC.columns, SPEC.scoped_compare, SPEC.assign)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {r["action"]: r["count"] for r in merged.groupBy("action").count().collect()} == ACTIONS


def test_a_merge_into_a_given_table_writes_no_copy_of_its_source(spark, staged, monkeypatch, tmp_path):
    monkeypatch.setattr("wattgrid.plans.cdc.run_dir", lambda *_: str(tmp_path / "run"))
    run = run_merge(spark, staged.where("request_id = 1"), str(tmp_path / "table"), SPEC, scoped=True, target=current(staged))
    assert {a: n for a, n in run.counts.items() if n} == ACTIONS
    assert [p.name for p in (tmp_path / "run").iterdir()] == ["result"]
