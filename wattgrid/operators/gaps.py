"""Gaps in production and prices, as windows to request again.

A day is complete when all its slots hold a measure. Complete days are found by counting
distinct slots per scope and day; the gaps are what lies between two complete days in a row,
so no calendar of missing days is ever built. What remains per scope is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import utc_date
from wattgrid.schemas import POWER, PRICE

# Day-ahead prices are hourly before this UTC day and quarter-hourly from it on.
QUARTER_HOUR_PRICES_FROM = dt.date(2024, 10, 1)


def complete_days(rows: DataFrame, scope: str, measure: str, slots: Column) -> DataFrame:
    """Days (``scope``, ``day``) on which each of ``slots`` equal parts of the day holds a measure."""
    seconds = F.pmod(F.unix_seconds("timestamp"), F.lit(86_400))
    return (
        rows.where(F.col(scope).isNotNull() & F.col("timestamp").isNotNull() & F.col(measure).isNotNull())
        .select(F.col(scope).alias("scope"), utc_date("timestamp").alias("day"), seconds.alias("seconds"))
        .withColumn("slots", slots)
        .groupBy("scope", "day", "slots")
        .agg(F.count_distinct(F.floor(F.col("seconds") * F.col("slots") / 86_400)).alias("n"))
        .where("n = slots")
        .select("scope", "day")
    )


def gaps(scopes: DataFrame, complete: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Longest runs of days from ``first`` to ``last`` that are not complete, per scope.

    ``scopes`` has one row per scope. The days just outside the span act as complete ones.
    """
    one = dt.timedelta(days=1)
    edges = scopes.select("scope", F.explode(F.array(F.lit(first - one), F.lit(last + one))).alias("day"))
    days = complete.join(scopes, "scope", "left_semi").unionByName(edges)
    following = F.lead("day").over(Window.partitionBy("scope").orderBy("day"))
    return (
        days.withColumn("following", following)
        .withColumn("n_days", F.date_diff("following", "day").cast("long") - 1)
        .where("n_days > 0")
        .select(
            "scope",
            F.date_add("day", 1).cast("string").alias("start"),
            F.date_sub("following", 1).cast("string").alias("end"),
            "n_days",
        )
    )


def refetch_plan(power: DataFrame, price: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Requests that fill the incomplete days of every country and bidding zone of ``zone_map``.

    The span runs from the first to the last UTC day in either table; without any timestamp
    the plan is empty.
    """
    stamps = power.select("timestamp").unionByName(price.select("timestamp"))
    first, last = stamps.agg(utc_date(F.min("timestamp")), utc_date(F.max("timestamp"))).first()
    if first is None:
        first, last = dt.date(1970, 1, 2), dt.date(1970, 1, 1)

    def scopes(column: str) -> DataFrame:
        return zone_map.select(F.col(column).alias("scope")).where("scope is not null").distinct()

    price_slots = F.when(F.col("day") >= F.lit(QUARTER_HOUR_PRICES_FROM), 96).otherwise(24)
    no_scope = F.lit(None).cast("string")
    of_power = gaps(scopes("country"), complete_days(power, "country", "value", F.lit(96)), first, last)
    of_price = gaps(scopes("bzn"), complete_days(price, "bzn", "price", price_slots), first, last)
    window = ["start", "end", "n_days"]
    return of_power.select(
        F.lit(POWER).alias("dataset"), F.col("scope").alias("country"), no_scope.alias("bzn"), *window
    ).unionByName(
        of_price.select(F.lit(PRICE).alias("dataset"), no_scope.alias("country"), F.col("scope").alias("bzn"), *window)
    )
