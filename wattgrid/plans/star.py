"""A dimensional model for BI tools: day, area and production type dimensions with facts.

Tables written under one folder:

* ``dim_day`` (day_key, date, year, month), ``dim_area`` (area_key, kind, name) with a member for
  every country and bidding zone, ``dim_type`` (type_key, production_type);
* ``area_zones`` (area_key, zone_key): the zones that serve a country;
* ``fact_production``, ``fact_price``, ``fact_capacity``, keyed to the dimensions. Capacity
  belongs to the first day of its year.

A NULL attribute has a member of its own, so keys are never NULL and no fact is lost in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import utc_date
from wattgrid.storage import bounded_broadcast, materialize

# Largest dimension broadcast to the facts; beyond it the joins shuffle.
MAX_MEMBERS = 200_000


def day_key(day: Column) -> Column:
    """A date as the number yyyymmdd; 0 for NULL."""
    number = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.coalesce(number.cast("long"), F.lit(0).cast("long"))


def _members(spark: SparkSession, rows: DataFrame, key: str, path: str) -> DataFrame:
    """Distinct ``rows`` with a key. They are written at once, so that their keys stay."""
    return materialize(spark, rows.distinct().select(F.monotonically_increasing_id().alias(key), "*"), path)


def _with_key(facts: DataFrame, members: DataFrame, key: str, attribute: str, column: str) -> DataFrame:
    """Adds the key of the member whose ``attribute`` equals ``column``; NULL finds NULL."""
    lookup = bounded_broadcast(members.select(F.col(key), F.col(attribute).alias("_member")), MAX_MEMBERS)
    return facts.join(lookup, F.col(column).eqNullSafe(F.col("_member"))).drop("_member")


def build(
    spark: SparkSession, power: DataFrame, price: DataFrame, capacity: DataFrame, zone_map: DataFrame, out: str
) -> DataFrame:
    """Writes the model under ``out``; returns each production fact joined to its dimensions."""
    day = utc_date("timestamp")
    first_day = F.try_to_date(F.format_string("%04d-01-01", "year"))
    days = power.select(day.alias("date")).union(price.select(day)).union(capacity.select(first_day)).distinct()
    parts = [F.year("date").alias("year"), F.month("date").alias("month")]
    dim_day = materialize(spark, days.select(day_key(F.col("date")).alias("day_key"), "date", *parts), f"{out}/dim_day")

    def areas(kind: str, tables: list[DataFrame]) -> DataFrame:
        names = tables[0].union(tables[1])
        for table in tables[2:]:
            names = names.union(table)
        return names.distinct().toDF("name").select(F.lit(kind).alias("kind"), "name")

    countries = areas("country", [t.select("country") for t in (power, capacity, zone_map)])
    zones = areas("zone", [t.select("bzn") for t in (price, zone_map)])
    dim_area = _members(spark, countries.union(zones), "area_key", f"{out}/dim_area")
    types = power.select("production_type").union(capacity.select("production_type"))
    dim_type = _members(spark, types, "type_key", f"{out}/dim_type")
    country, zone = dim_area.where("kind = 'country'"), dim_area.where("kind = 'zone'")

    links = _with_key(zone_map, country, "area_key", "name", "country")
    links = _with_key(links, zone.withColumnRenamed("area_key", "zone_key"), "zone_key", "name", "bzn")
    materialize(spark, links.select("area_key", "zone_key").distinct(), f"{out}/area_zones")

    prices = _with_key(price, zone, "area_key", "name", "bzn")
    materialize(
        spark, prices.select(day_key(day).alias("day_key"), "area_key", "timestamp", "price", "unit"), f"{out}/fact_price"
    )
    installed = _with_key(capacity, country, "area_key", "name", "country")
    installed = _with_key(installed, dim_type, "type_key", "production_type", "production_type")
    materialize(
        spark,
        installed.select(
            day_key(first_day).alias("day_key"), "area_key", "type_key", "time_step", "installation_decommission",
            "installed_power",
        ),
        f"{out}/fact_capacity",
    )
    produced = _with_key(power, country, "area_key", "name", "country")
    produced = _with_key(produced, dim_type, "type_key", "production_type", "production_type")
    facts = materialize(
        spark, produced.select(day_key(day).alias("day_key"), "area_key", "type_key", "timestamp", "value"),
        f"{out}/fact_production",
    )
    return (
        facts.join(bounded_broadcast(dim_day, MAX_MEMBERS), "day_key")
        .join(bounded_broadcast(country.withColumnRenamed("name", "country"), MAX_MEMBERS), "area_key")
        .join(bounded_broadcast(dim_type, MAX_MEMBERS), "type_key")
        .select(
            "day_key", "area_key", "type_key", F.col("date").cast("string").alias("date"), "timestamp", "country",
            "production_type", "value",
        )
    )
