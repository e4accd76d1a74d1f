"""Analysis marts over the current production and price tables.

All aggregates follow SQL semantics: NULL measures are ignored and a group
with only NULL measures gives NULL. Repeated rows each count. Every grouping
is a hash aggregate with a map-side partial step, so a hot group is reduced
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import coerce_timestamp, day_label, interval_start
from wattgrid.schemas import WIND_TYPES
from wattgrid.storage import bounded_broadcast

# Largest zone map broadcast to pair countries with bidding zones.
MAX_ZONE_MAP_ROWS = 1_000_000


def daily_production_trend(power: DataFrame, by_country: bool = False) -> DataFrame:
    """Sum of ``value`` per UTC day and production type (and country)."""
    keys = (["country"] if by_country else []) + ["date", "production_type"]
    return (
        power.withColumn("date", day_label("timestamp"))
        .groupBy(*keys)
        .agg(F.sum("value").alias("total_production"))
    )


def filter_wind(power: DataFrame, labels: Sequence[str] = WIND_TYPES) -> DataFrame:
    """Rows whose production type is one of ``labels``, matched exactly.

    The bare column is compared so that the ``In`` predicate reaches the scan.
    """
    return power.where(F.col("production_type").isin(list(labels)))


def daily_wind_power(power: DataFrame, labels: Sequence[str] = WIND_TYPES, by_country: bool = False) -> DataFrame:
    """``total_net_power``: sum of wind ``value`` per UTC day and wind type (and country)."""
    keys = (["country"] if by_country else []) + ["date", "production_type"]
    return (
        filter_wind(power, labels)
        .where(F.col("timestamp").isNotNull())
        .withColumn("date", day_label("timestamp"))
        .groupBy(*keys)
        .agg(F.sum("value").alias("total_net_power"))
    )


def daily_avg_price(price: DataFrame, by_zone: bool = False, with_count: bool = False) -> DataFrame:
    """Unweighted mean price per UTC day (and zone)."""
    keys = (["bzn"] if by_zone else []) + ["date"]
    aggs = [F.avg("price").alias("avg_price")]
    if with_count:
        aggs.append(F.count("price").alias("n_prices"))
    return price.withColumn("date", day_label("timestamp")).groupBy(*keys).agg(*aggs)


def daily_price_analysis(power: DataFrame, price: DataFrame, labels: Sequence[str] = WIND_TYPES) -> DataFrame:
    """Daily wind production per wind type beside the day's average price.

    Aggregating before the join keeps the join to one row per day and type on
    one side and one row per day on the other; both grow with the calendar, not
    with the data volume.
    """
    wind = daily_wind_power(power, labels)
    daily_price = daily_avg_price(price.where(F.col("timestamp").isNotNull()))
    return wind.join(daily_price, "date", "inner").select("date", "production_type", "total_net_power", "avg_price")


def daily_price_analysis_by_zone(
    power: DataFrame, price: DataFrame, zone_map: DataFrame, labels: Sequence[str] = WIND_TYPES
) -> DataFrame:
    """Daily wind production per country beside the average price of each zone serving it."""
    wind = daily_wind_power(power.where(F.col("country").isNotNull()), labels, by_country=True)
    zones = zone_map.where(F.col("country").isNotNull() & F.col("bzn").isNotNull()).select("country", "bzn").distinct()
    zones = bounded_broadcast(zones, MAX_ZONE_MAP_ROWS)
    daily_price = daily_avg_price(
        price.where(F.col("timestamp").isNotNull() & F.col("bzn").isNotNull()), by_zone=True
    )
    return (
        wind.join(zones, "country", "inner")
        .join(daily_price, ["bzn", "date"], "inner")
        .select("country", "bzn", "date", "production_type", "total_net_power", "avg_price")
    )


def underperformance_prediction(power: DataFrame) -> DataFrame:
    """Mean ``value`` per exact timestamp and production type, over all countries."""
    return (
        power.withColumn("timestamp", coerce_timestamp("timestamp"))
        .groupBy("timestamp", "production_type")
        .agg(F.avg("value").alias("avg_production"))
    )


def production_30min(power: DataFrame, by_country: bool = False, seconds: int = 1800) -> DataFrame:
    """Mean ``value`` per half-open, epoch-aligned interval and production type."""
    keys = (["country"] if by_country else []) + ["interval_start", "production_type"]
    return (
        power.where(F.col("timestamp").isNotNull())
        .withColumn("interval_start", interval_start("timestamp", seconds))
        .groupBy(*keys)
        .agg(F.avg("value").alias("avg_production"))
    )


def pearson(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per group over complete pairs.

    ``n_days`` counts the pairs; a group without any has 0 and NULL. The coefficient is NULL below two pairs or when
    either series is constant; it never raises, because it is formed with
    ``try_divide`` from single-pass moments instead of ``corr``.
    """
    complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(complete, F.col(x)), F.when(complete, F.col(y))
    stats = df.groupBy(*keys).agg(
        F.count_if(complete).alias("n_days"),
        F.covar_samp(a, b).alias("_cov"),
        F.var_samp(a).alias("_vx"),
        F.var_samp(b).alias("_vy"),
    )
    corr = F.when(
        (F.col("n_days") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy"))),
    )
    # Rounding noise can push a perfect correlation past +-1; clamp it back.
    corr = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    return stats.select(*keys, "n_days", corr.alias("correlation"))


def wind_price_correlation(analysis: DataFrame) -> DataFrame:
    """Correlation of daily wind output and daily price per wind type."""
    return pearson(analysis, ["production_type"], "total_net_power", "avg_price")


def wind_price_correlation_by_zone(analysis_by_zone: DataFrame) -> DataFrame:
    """Correlation of daily wind output and daily price per country, zone and wind type."""
    return pearson(analysis_by_zone, ["country", "bzn", "production_type"], "total_net_power", "avg_price")
