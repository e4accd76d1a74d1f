"""What production earned and how far it used the installed capacity, per month.

Both look up the latest earlier row of another table. That table is first reduced to one row
per key and turned into intervals that end where the next row starts, so the join finds at most
one match for each row and needs no ranking afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import day_label, interval_start
from wattgrid.operators.marts import MAX_ZONE_MAP_ROWS
from wattgrid.storage import bounded_broadcast


def month_label(timestamp: str) -> Column:
    """UTC month of an instant as ``yyyy-MM``."""
    return F.substring(day_label(timestamp), 1, 7)


def capture_prices(power: DataFrame, price: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Mean price of each production type's intervals, plain and weighted by output.

    A row with positive output gets the zone's latest price of the same UTC hour that isn't
    later than the row; prices of one instant count as their mean. Rows without a price, country
    or timestamp are left out.
    """
    hourly = Window.partitionBy("bzn", "hour").orderBy("price_from")
    prices = (
        price.where("price is not null and bzn is not null and timestamp is not null")
        .groupBy("bzn", F.col("timestamp").alias("price_from"))
        .agg(F.avg("price").alias("price"))
        .withColumn("hour", interval_start("price_from", 3600))
        .withColumn("price_to", F.lead("price_from").over(hourly))
    )
    zones = bounded_broadcast(zone_map.where("bzn is not null").select("country", "bzn").distinct(), MAX_ZONE_MAP_ROWS)
    output = (
        power.where("value > 0 and timestamp is not null")
        .select("country", "production_type", "timestamp", "value", interval_start("timestamp", 3600).alias("hour"))
        .join(zones, "country")
    )
    return (
        output.join(prices, ["bzn", "hour"])
        .where("price_from <= timestamp and (price_to is null or timestamp < price_to)")
        .groupBy("country", "bzn", "production_type", month_label("timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_intervals"),
            F.avg("price").alias("avg_price"),
            F.try_divide(F.sum(F.col("price") * F.col("value")), F.sum("value")).alias("capture_price"),
        )
    )


def capacity_factors(power: DataFrame, capacity: DataFrame) -> DataFrame:
    """Mean output (MW) per country, type and month against the installed capacity (GW).

    The capacity is that of the latest year not after the month's; without one a group gives no
    row. The factor is NULL without output values or with a capacity of zero.
    """
    monthly = (
        power.where("timestamp is not null")
        .groupBy("country", "production_type", month_label("timestamp").alias("month"))
        .agg(F.avg("value").alias("avg_power"))
    )
    yearly = Window.partitionBy("country", "production_type").orderBy("capacity_year")
    installed = (
        capacity.where("installation_decommission = 'false' and installed_power is not null and year is not null")
        .groupBy("country", "production_type", F.col("year").alias("capacity_year"))
        .agg(F.max("installed_power").alias("installed_power"))
        .withColumn("next_year", F.lead("capacity_year").over(yearly))
    )
    year = F.substring("month", 1, 4).cast("long")
    return (
        monthly.join(installed, ["country", "production_type"])
        .where((F.col("capacity_year") <= year) & (F.col("next_year").isNull() | (year < F.col("next_year"))))
        .select(
            "country", "production_type", "month", "avg_power", "capacity_year", "installed_power",
            F.try_divide("avg_power", 1000 * F.col("installed_power")).alias("capacity_factor"),
        )
    )
