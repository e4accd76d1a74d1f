"""Time functions and SQL over views."""

from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from wattgrid import jobs
from wattgrid.functions.time import day_label, epoch_to_timestamp, interval_start, parse_year
from wattgrid.sources.views import register_folder, sql_over_views


def test_day_label_in_utc_and_another_zone(spark):
    df = spark.createDataFrame([(1704063600,), (None,)], "e long").select(epoch_to_timestamp("e").alias("ts"))
    rows = df.select(day_label("ts").alias("utc"), day_label("ts", "Europe/Berlin").alias("berlin")).collect()
    assert (rows[0]["utc"], rows[0]["berlin"]) == ("2023-12-31", "2024-01-01")
    assert (rows[1]["utc"], rows[1]["berlin"]) == (None, None)


def test_repeated_autumn_hour_stays_two_instants(spark):
    df = spark.createDataFrame([(1729987200,), (1729990800,)], "e long").select(epoch_to_timestamp("e").alias("ts"))
    assert df.distinct().count() == 2


def test_day_label_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704063600,)], "e long").select(epoch_to_timestamp("e").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(day_label("ts")).first()[0] == "2023-12-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_interval_start_half_open(spark):
    t0 = 1704067200
    df = spark.createDataFrame([(t0,), (t0 + 900,), (t0 + 1799,), (t0 + 1800,)], "e long")
    got = [r[0] for r in df.select(F.unix_seconds(interval_start(epoch_to_timestamp("e")))).collect()]
    assert got == [t0, t0, t0, t0 + 1800]


def test_parse_year(spark):
    df = spark.createDataFrame([("1990",), ("2025 (preliminary)",), ("-5",), ("99999999999999999999",)], "y string")
    assert [r[0] for r in df.select(parse_year("y")).collect()] == [1990, None, -5, None]


def test_report_sql_over_views_matches_job(spark, sf001):
    register_folder(spark, sf001, ["power_current"])
    by_sql = sql_over_views(
        spark, {}, "SELECT production_type, AVG(value) AS average_value FROM power_current GROUP BY production_type"
    )
    ok, why = same_rows(spark_rows(by_sql)[1], spark_rows(jobs.avg_production_by_type(spark, sf001))[1])
    assert ok, why
