"""Days on which a series of daily production levels shifts, by dynamic programming over all splits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattgrid.functions.time import utc_date

#: Costs that differ by less than this share of the whole are equal but for rounding.
SLACK = 1e-12
CHANGES = pa.schema(
    {
        "country": pa.string(),
        "production_type": pa.string(),
        "change_date": pa.string(),
        "level_before": pa.float64(),
        "level_after": pa.float64(),
    }
)


def split_levels(levels: np.ndarray) -> list[int]:
    """Where the runs of the cheapest split of ``levels`` start; the first is 0.

    A run costs the squared deviations from its mean, and 3 ln(n) times the variance of a day's noise.
    Among equally cheap splits the one with the fewest runs is taken, then the one that changes earliest.
    """
    n = len(levels)
    noise = float(np.mean(np.diff(levels) ** 2)) / 2 if n > 1 else 0.0
    if noise == 0:
        return [0]
    price = 3 * np.log(n) * noise
    centred = levels - levels.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    slack = SLACK * squares[-1]
    cost, runs, last = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)

    def starts(end: int) -> list[int]:
        found = []
        while end:
            end = int(last[end])
            found.append(end)
        return found[::-1]

    begin = np.array([0])  # where the last run of a cheapest split may still begin
    for end in range(1, n + 1):
        total = cost[begin] + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        tied = begin[total <= total.min() + slack]
        tied = tied[runs[tied] == runs[tied].min()]
        last[end] = tied[0] if len(tied) == 1 else min(tied, key=lambda at: [*starts(at), at])
        runs[end] = runs[last[end]] + 1
        cost[end] = total.min() + price
        # A start that is dearer than a new run from here on stays so.
        begin = np.append(begin[total <= cost[end] + slack], end)
    return starts(n)


def _changes(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
    series = series.sort_by("day")
    levels = series["level"].to_numpy()
    at = split_levels(levels)
    means = [levels[a:b].mean() for a, b in zip(at, [*at[1:], len(levels)])]
    days = series["day"].take(at[1:]).to_pylist() if at[1:] else []
    rows = [(*(k.as_py() for k in key), str(day), *around) for day, around in zip(days, zip(means, means[1:]))]
    return pa.table([list(c) for c in zip(*rows)] or [[]] * len(CHANGES), schema=CHANGES)


def production_change_points(power: DataFrame) -> DataFrame:
    """Days on which a country's production of one type moved to a new level, with the mean levels around them.

    Days count by their mean output; days without any are skipped. A task gets one row per day of a series,
    however many values the series has. Rows with a NULL country, type, timestamp or value are left out.
    """
    named = power.where("country is not null and production_type is not null and timestamp is not null")
    daily = (
        named.where("value is not null and not isnan(value)")
        .groupBy("country", "production_type", utc_date("timestamp").alias("day"))
        .agg(F.round(F.avg("value"), 3).alias("level"))
    )
    return daily.groupBy("country", "production_type").applyInArrow(_changes, from_arrow_schema(CHANGES))
