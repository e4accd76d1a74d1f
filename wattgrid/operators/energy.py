"""Energy from power measurements, and the periods in which output stayed away.

A measured series first shrinks to one row per instant. What a window then sorts is bounded by the
calendar, not by how many rows were loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import SECONDS_PER_DAY, day_label
from wattgrid.operators.marts import production_30min

#: A share in percent among the series in MW.
SHARE_OF_LOAD = "renewable share of load"
LONGEST, USUAL = 60 * 60_000_000, 15 * 60_000_000  # microseconds that a value may hold, and does by default
NO_GENERATION = "load|consumption|trading"


def daily_energy(power: DataFrame) -> DataFrame:
    """MWh per country, production type and UTC day, and the ``hours`` that measured values cover.

    A value holds until the next one of its series, or as long as the one before if that is over an hour
    later, or else for 15 minutes; over midnight it counts for both days. Several values of one instant count
    as their mean. NULL values end the one before but add nothing. Rows without a timestamp are left out;
    NULL countries and types form series of their own.
    """
    at = F.unix_micros("timestamp")
    instants = (
        power.where(F.col("timestamp").isNotNull() & ~F.col("production_type").eqNullSafe(SHARE_OF_LOAD))
        .groupBy("country", "production_type", at.alias("at"))
        .agg(F.avg("value").alias("value"))
    )
    series = Window.partitionBy("country", "production_type").orderBy("at")
    ahead, behind = F.lead("at").over(series) - F.col("at"), F.col("at") - F.lag("at").over(series)
    holds = F.when(ahead <= LONGEST, ahead).when(behind <= LONGEST, behind).otherwise(USUAL)
    held = instants.withColumn("until", F.col("at") + holds).where("value is not null")

    day = F.lit(SECONDS_PER_DAY * 1_000_000)
    midnight = (F.floor(F.col("at") / day) + 1) * day
    first = F.struct("at", F.least("until", midnight).alias("until"))
    after = F.struct(midnight.alias("at"), "until")
    parts = F.explode(F.when(F.col("until") > midnight, F.array(first, after)).otherwise(F.array(first)))
    hours = (F.col("part.until") - F.col("part.at")) / 3_600_000_000
    return (
        held.select("country", "production_type", "value", parts.alias("part"))
        .groupBy("country", "production_type", day_label(F.timestamp_micros("part.at")).alias("date"))
        .agg(F.sum(F.col("value") * hours).alias("energy_mwh"), F.sum(hours).alias("hours"))
    )


def production_outages(power: DataFrame, share: float = 0.5) -> DataFrame:
    """Runs of 30-minute intervals in which a country's production of one type stayed below ``share`` of the usual.

    The usual output is the median of the type's intervals at the same UTC time of day and in the same calendar
    month of all years. ``lost_mwh`` is what is missing to it. A missing interval ends a run. Load, consumption
    and trading aren't production; rows with a NULL in any column are left out.
    """
    intervals = production_30min(
        power.where(~F.lower("production_type").rlike(NO_GENERATION) & F.col("country").isNotNull()), by_country=True
    ).where("avg_production is not null")
    seconds = F.unix_seconds("interval_start") % SECONDS_PER_DAY
    alike = Window.partitionBy("country", "production_type", F.substring(day_label("interval_start"), 6, 2), seconds)
    low = intervals.withColumn("expected", F.median("avg_production").over(alike)).where(
        (F.col("expected") > 0) & (F.col("avg_production") < share * F.col("expected"))
    )
    # Intervals start every 30 minutes: a session that waits longer than that, but not an hour, joins neighbours only.
    run = F.session_window("interval_start", "45 minutes")
    return low.groupBy("country", "production_type", run).agg(
        F.min("interval_start").alias("outage_start"),
        (F.max("interval_start") + F.expr("INTERVAL 30 MINUTES")).alias("outage_end"),
        F.count("*").alias("n_intervals"),
        F.sum((F.col("expected") - F.col("avg_production")) * 0.5).alias("lost_mwh"),
    ).drop("session_window")


def production_rollup(energy: DataFrame) -> DataFrame:
    """Generated energy per country, type and month of ``daily_energy`` rows, with every subtotal and the grand total.

    ``level`` names the columns that a row is a total for, or is ``total``, so that a subtotal differs from a group
    whose own value is NULL. Load, consumption and trading aren't generation; a NULL type stays.
    """
    by = ["country", "production_type", "month"]
    generated = energy.where(~F.coalesce(F.lower("production_type").rlike(NO_GENERATION), F.lit(False)))
    totals = generated.withColumn("month", F.substring("date", 1, 7)).cube(*by).agg(
        F.sum("energy_mwh").alias("energy_mwh"),
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]).alias("level"),
        F.count("*").alias("n"),
    )
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level"))
    return totals.where("n > 0").select(level.alias("level"), *by, "energy_mwh")
