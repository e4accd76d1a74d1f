"""Revision history, the dimensional model, gaps and period labels on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from wattgrid import jobs
from wattgrid.functions.time import parse_year, period_start
from wattgrid.operators.gaps import refetch_plan
from wattgrid.operators.history import known_at, revision_history
from wattgrid.plans import star
from wattgrid.schemas import CURRENT_SCHEMAS, POWER, PRICE, SPECS, STAGING_SCHEMAS, ZONE_MAP_SCHEMA
from wattgrid.storage import read_table

T0 = dt.datetime(2024, 1, 1)


def test_history_keeps_a_value_that_comes_back(spark):
    def load(day, request, value):
        return (T0, value, "solar", "de", None, None, request, T0 + dt.timedelta(days=day))

    rows = [load(1, 1, 5.0), load(1, 1, 5.0), load(2, 2, 7.0), load(2, 3, None), load(3, 4, None), load(4, 5, 5.0)]
    versions = revision_history(spark.createDataFrame(rows, STAGING_SCHEMAS[POWER]), SPECS[POWER])
    got = [(r["version"], r["value"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in versions.orderBy("version").collect()]
    assert got == [(1, 5.0, 2, 3), (2, None, 3, 5), (3, 5.0, 5, None)]
    assert [r["version"] for r in known_at(versions, dt.datetime(2024, 1, 4)).collect()] == [2]


def test_last_version_is_the_deduplicated_value(spark, odd):
    last = jobs.power_revision_history(spark, odd).where("valid_to is null").select("country", "timestamp", "production_type", "value")
    kept = jobs.dedup_public_power(spark, odd).select(last.columns)
    assert last.exceptAll(kept).isEmpty() and kept.exceptAll(last).isEmpty()


def test_production_facts_keep_every_row_and_share_keys(spark, odd):
    facts = jobs.star_schema(spark, odd)
    power = read_table(spark, odd, "power_current").select("timestamp", "country", "production_type", "value")
    rows = facts.select(power.columns)
    assert rows.exceptAll(power).isEmpty() and power.exceptAll(rows).isEmpty()
    for key, attribute in (("day_key", "date"), ("area_key", "country"), ("type_key", "production_type")):
        pairs = facts.select(key, attribute).distinct()
        n = pairs.count()
        assert facts.where(F.col(key).isNull()).isEmpty()
        assert n == pairs.select(key).distinct().count() == pairs.select(attribute).distinct().count()


def test_model_links_countries_to_zones_and_keeps_all_facts(spark, odd, tmp_path):
    power, price, capacity, zones = (
        read_table(spark, odd, n) for n in ("power_current", "price_current", "capacity_current", "zone_map")
    )
    star.build(spark, power, price, capacity, zones, str(tmp_path))
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert read("fact_price").count() == price.count() and read("fact_capacity").count() == capacity.count()
    named = read("dim_area").select("area_key", "name")
    links = read("area_zones").join(named.toDF("area_key", "country"), "area_key").join(named.toDF("zone_key", "bzn"), "zone_key")
    assert {tuple(r) for r in links.select("country", "bzn").collect()} == {tuple(r) for r in zones.collect()}
    assert read("fact_price").join(read("dim_day"), "day_key").count() == price.count()
    assert read("fact_capacity").join(read("dim_day"), "day_key").count() == capacity.count()


def test_plan_is_empty_without_measurements(spark):
    power, price = (spark.createDataFrame([], CURRENT_SCHEMAS[d]) for d in (POWER, PRICE))
    assert refetch_plan(power, price, spark.createDataFrame([("de", "DE-LU")], ZONE_MAP_SCHEMA)).isEmpty()


def test_period_labels_need_the_form_of_their_time_step(spark):
    cases = {
        ("2024", "yearly"): dt.date(2024, 1, 1),
        ("2024-02", "monthly"): dt.date(2024, 2, 1),
        ("2024-02-29", "daily"): dt.date(2024, 2, 29),
        ("2023-02-29", "daily"): None,
        ("2024-13", "monthly"): None,
        ("2024-02", "yearly"): None,
        ("2024\n", "yearly"): None,
        ("2024", "hourly"): None,
        ("2024", None): None,
    }
    rows = spark.createDataFrame(list(cases), "label string, step string")
    got = {(r["label"], r["step"]): r["start"] for r in rows.withColumn("start", period_start("label", "step")).collect()}
    assert got == cases
    assert rows.where(F.col("label") == "2024\n").select(parse_year("label")).first()[0] is None
