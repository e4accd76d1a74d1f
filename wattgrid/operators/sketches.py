"""Price percentiles of any period from small daily summaries (KLL sketches)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import day_label

#: Values that a sketch keeps per level; ranks are then off by about a quarter of a percent at most.
SIZE = 2000
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_price_sketches(price: DataFrame) -> DataFrame:
    """One summary per zone and UTC day: ``bzn``, ``date``, ``n_prices`` and ``sketch``.

    NULL prices and rows without a timestamp are left out, a NULL zone is a zone, and repeated rows each count.
    """
    rows = price.where("timestamp is not null and price is not null")
    return rows.groupBy("bzn", day_label("timestamp").alias("date")).agg(
        F.count("price").alias("n_prices"), F.kll_sketch_agg_double("price", F.lit(SIZE)).alias("sketch")
    )


def period_percentiles(sketches: DataFrame, periods: Column) -> DataFrame:
    """Percentiles per zone and period from daily summaries alone.

    ``periods`` gives an array of labels for each ``date``; a day counts in each of them. Every
    percentile is one of the period's prices.
    """
    merged = (
        sketches.select("bzn", "n_prices", "sketch", F.explode(periods).alias("period"))
        .groupBy("bzn", "period")
        .agg(F.sum("n_prices").alias("n_prices"), F.kll_merge_agg_double("sketch", F.lit(SIZE)).alias("sketch"))
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return merged.select("bzn", "period", "n_prices", *found)


def months_and_years() -> Column:
    """The month (``yyyy-MM``) and the year of a ``date``."""
    return F.array(F.substring("date", 1, 7), F.substring("date", 1, 4))
