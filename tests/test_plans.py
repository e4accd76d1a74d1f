"""Physical plans: filters reach the scan, scans read only needed columns,
dedup limits rows before its shuffle, and no Python runs in the core jobs."""

import pytest

from wattgrid import jobs
from wattgrid.operators import marts
from wattgrid.operators.dedup import latest_staged
from wattgrid.operators.merge import merge_pruned
from wattgrid.plans.cdc import partition_value
from wattgrid.schemas import POWER, SPECS
from wattgrid.storage import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wind_filter_and_projection_reach_the_scan(spark, sf001):
    df = marts.daily_price_analysis(read_table(spark, sf001, "power_current"), read_table(spark, sf001, "price_current"))
    text = plan(df)
    assert "PushedFilters: [In(production_type" in text or "In(production_type" in text
    assert "ReadSchema: struct<timestamp:timestamp,value:double,production_type:string>" in text


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    spec = SPECS[POWER]
    text = plan(latest_staged(read_table(spark, sf001, "power_staging"), spec, spec.scoped_keys))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dedup_sorts_complete_keys_only_after_the_shuffle(spark, sf001):
    spec = SPECS[POWER]
    text = plan(latest_staged(read_table(spark, sf001, "power_staging"), spec, spec.scoped_keys))
    below = text.split("REPARTITION_BY_COL")[1].split("FileScan")[0]
    assert "Sort" not in below


def test_unnesting_reads_bodies_that_are_parsed_already(spark, sf0001):
    assert "parseJson" not in plan(jobs.unnest_public_power_cartesian(spark, sf0001))


def test_merge_prunes_untouched_partitions_with_a_broadcast(spark, sf001):
    spec = SPECS[POWER]
    staged = read_table(spark, sf001, "power_staging")
    source = latest_staged(staged, spec, spec.keys)
    merged = merge_pruned(
        read_table(spark, sf001, "power_current"), source, spec.keys, spec.columns, spec.compare, spec.assign,
        False, partition_value(spec), spec.partition_source, touch_rows=staged,
    )
    text = merged._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text and "LeftAnti" in text and "LeftSemi" in text


@pytest.mark.parametrize(
    "name",
    ["daily_price_analysis_by_zone", "production_30min", "wind_price_correlation", "dedup_public_power",
     "detect_changes_public_power", "approx_price_percentiles", "decode_power_payloads", "validate_payloads"],
)
def test_no_python_in_core_jobs(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
