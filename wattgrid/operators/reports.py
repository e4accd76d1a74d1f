"""Reports over processed tables: averages, maxima, capacity totals and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import day_label


def avg_production_by_type(power: DataFrame, by_country: bool = False) -> DataFrame:
    """``average_value`` per production type (and country), grouped exactly as stored."""
    keys = (["country"] if by_country else []) + ["production_type"]
    return power.groupBy(*keys).agg(F.avg("value").alias("average_value"))


def max_price(price: DataFrame) -> DataFrame:
    """One row: the greatest non-NULL price, NULL for none."""
    return price.agg(F.max("price").alias("max_price"))


def max_price_by_zone(price: DataFrame) -> DataFrame:
    """Greatest non-NULL price per bidding zone."""
    return price.groupBy("bzn").agg(F.max("price").alias("max_price"))


def installed_power_by_year(capacity: DataFrame) -> DataFrame:
    """``total_power`` per year across all types and countries, ascending by year."""
    return capacity.groupBy("year").agg(F.sum("installed_power").alias("total_power")).orderBy("year")


def installed_power_by_year_and_country(capacity: DataFrame) -> DataFrame:
    """Installed (not decommissioned) capacity per country and year, sorted by both."""
    return (
        capacity.where(F.col("installation_decommission") == "false")
        .groupBy("country", "year")
        .agg(F.sum("installed_power").alias("total_power"))
        .orderBy(F.col("country").asc_nulls_first(), F.col("year").asc_nulls_first())
    )


def list_rows(df: DataFrame) -> DataFrame:
    """Every row unchanged."""
    return df


def preview_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows of a table, unchanged (fewer if it is smaller)."""
    return df.limit(n)


def daily_avg_price_by_zone(price: DataFrame) -> DataFrame:
    """Mean price and count of non-NULL prices per zone and UTC day."""
    return (
        price.withColumn("date", day_label("timestamp"))
        .groupBy("bzn", "date")
        .agg(F.avg("price").alias("avg_price"), F.count("price").alias("n_prices"))
    )
