"""A seasonal baseline model that flags underperforming 30-minute intervals.

Training learns, per country, production type and half-hour slot of the UTC
day (and, with ``seasonal``, calendar month), the mean and standard deviation
of the 30-minute average production over a training period. Applying it scores each interval by
``z = (avg_production - expected) / spread``; an interval is flagged as
underperforming when ``z`` falls below a threshold and the profile cell saw
enough training intervals with a non-zero spread.

Both steps are grouped aggregations and one equi-join on the profile cell.
The profile has at most countries x types x 48 slots (x 12 months) rows, a
size set by the calendar and the scopes, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def profile_keys(seasonal: bool) -> list[str]:
    return ["country", "production_type", "slot"] + (["month"] if seasonal else [])


def with_cell(avg30: DataFrame) -> DataFrame:
    """Adds the profile cell of each interval: half-hour slot of the UTC day and month."""
    seconds = F.unix_seconds("interval_start")
    return avg30.withColumn("slot", F.pmod(F.floor(seconds / 1800), F.lit(48)).cast("int")).withColumn(
        "month", F.month(F.to_utc_timestamp("interval_start", F.current_timezone()))
    )


def fit(avg30: DataFrame, seasonal: bool = False) -> DataFrame:
    """Profile per cell: ``expected`` (mean), ``spread`` (sample stddev) and ``n_train``."""
    return (
        with_cell(avg30)
        .where(F.col("avg_production").isNotNull())
        .groupBy(*profile_keys(seasonal))
        .agg(
            F.avg("avg_production").alias("expected"),
            F.stddev_samp("avg_production").alias("spread"),
            F.count(F.lit(1)).alias("n_train"),
        )
    )


def score(
    avg30: DataFrame, profile: DataFrame, threshold: float = -3.0, min_train: int = 4, seasonal: bool = False
) -> DataFrame:
    """Scores intervals against the profile; ``underperforming`` is true, false or NULL (no profile)."""
    scored = with_cell(avg30).join(profile, profile_keys(seasonal), "left")
    usable = (F.col("n_train") >= min_train) & (F.col("spread") > 0)
    z = F.when(usable, F.try_divide(F.col("avg_production") - F.col("expected"), F.col("spread")))
    return scored.select(
        "country",
        "interval_start",
        "production_type",
        "avg_production",
        F.col("expected").alias("expected_production"),
        z.alias("z_score"),
        F.when(z.isNotNull(), z < F.lit(threshold)).alias("underperforming"),
    )
