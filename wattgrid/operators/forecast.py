"""Next day's production by seasonal exponential smoothing, with a backtest on the latest days."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import SECONDS_PER_DAY
from wattgrid.storage import by_keys, tasks_for

SLOT = 900
SLOTS = SECONDS_PER_DAY // SLOT
#: What a value keeps of its weight each day, and how much less values of the opposite season count (by e to the minus twice this).
FADE, SEASON = 0.995, 2.0
YEAR = 365.2425


def _weight(day: int) -> Column:
    """The weight of an earlier day's value in the forecast for ``day``; NULL for later days."""
    age = F.lit(day) - F.col("day")
    near = F.exp(SEASON * (F.cos(2 * math.pi * age / YEAR) - 1))
    return F.when(age > 0, F.greatest(F.pow(F.lit(FADE), age) * near, F.lit(1e-200)))


def production_forecast(power: DataFrame, backtest: int = 7) -> DataFrame:
    """Production of every quarter-hour of the ``backtest`` latest days with data and the day after them.

    Returns ``country``, ``production_type``, ``timestamp``, ``forecast`` and ``actual`` (NULL if not measured) for every
    series with a value before the day. A forecast uses earlier days only: their mean at the same time of day, where
    recent days and days of the same season weigh most. Without any at that time it takes the same hour, then the whole day.

    Rows with a NULL country, type or timestamp are left out; only NULL values still make a day count as the latest.
    """
    rows = power.where("timestamp is not null").withColumn("day", F.floor(F.unix_seconds("timestamp") / SECONDS_PER_DAY))
    latest = [r[0] for r in rows.select("day").distinct().orderBy(F.desc("day")).limit(backtest).collect()]
    days = [*sorted(latest), max(latest, default=0) + 1]
    series = ["country", "production_type"]
    values = rows.where("value is not null and country is not null and production_type is not null")
    # Few rows share an instant: grouping them before the shuffle would only fill the memory of the reading tasks.
    values = by_keys(values, [*series, "timestamp"], tasks_for(power))
    instants = values.groupBy(*series, "day", "timestamp").agg(F.avg("value").alias("value"))

    slot = F.floor(F.unix_seconds("timestamp") % SECONDS_PER_DAY / SLOT).cast("int")
    sums = [F.sum(_weight(d)).alias(f"w{k}") for k, d in enumerate(days)]
    sums += [F.sum(_weight(d) * F.col("value")).alias(f"v{k}") for k, d in enumerate(days)]
    profile = instants.groupBy(*series, slot.alias("slot")).agg(*sums)
    grid = profile.select(*series).distinct().withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    profile = grid.join(profile, [*series, "slot"], "left")

    hour, whole = Window.partitionBy(*series, F.floor(F.col("slot") / 4)), Window.partitionBy(*series)
    entries = []
    for k, day in enumerate(days):
        w, v = F.col(f"w{k}"), F.col(f"v{k}")
        means = [v / w, F.sum(v).over(hour) / F.sum(w).over(hour), F.sum(v).over(whole) / F.sum(w).over(whole)]
        entries.append(F.struct(F.lit(day).alias("day"), F.coalesce(*means).alias("forecast")))
    forecasts = profile.select(*series, "slot", F.array(*entries).alias("all")).select(*series, "slot", F.inline("all"))
    at = F.timestamp_seconds(F.col("day") * SECONDS_PER_DAY + F.col("slot") * SLOT)
    forecasts = forecasts.where("forecast is not null").select(*series, at.alias("timestamp"), "forecast")
    actual = instants.where(F.col("day").isin(latest)).select(*series, "timestamp", F.col("value").alias("actual"))
    return forecasts.join(actual, [*series, "timestamp"], "left")
