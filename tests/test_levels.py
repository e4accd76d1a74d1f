"""Shifts in production levels against every possible split. All series are made up."""

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from wattgrid.operators.levels import production_change_points, split_levels
from wattgrid.schemas import CURRENT_SCHEMAS, POWER


def cheapest_split(levels):
    """The best of all splits, with exact squares; equal costs are told from rounding by a wide margin."""
    n = len(levels)
    noise = Fraction(sum((b - a) ** 2 for a, b in itertools.pairwise(levels)), 2 * max(1, n - 1))
    price = Fraction(3 * math.log(n)) * noise
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            starts = [0, *cuts]
            cost = price * len(starts)
            for a, b in zip(starts, [*cuts, n]):
                run = levels[a:b]
                cost += sum(x * x for x in run) - Fraction(sum(run) ** 2, len(run))
            found.append((cost, len(starts), starts))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(60))
def test_split_is_the_cheapest(seed):
    rng = random.Random(seed)
    levels = [rng.choice([0, 0, 1]) + 9 * (k > 5) * rng.randint(0, 1) + 30 * (k > 8) for k in range(rng.randint(1, 12))]
    assert split_levels(np.array(levels, float)) == cheapest_split(levels)


def test_equal_splits_change_first():
    # The middle day lies exactly between two levels and could belong to either.
    low = [-10, 10] * 15
    levels = [*low, 50, *(100 - x for x in reversed(low))]
    assert split_levels(np.array(levels, float)) == [0, 30]


def test_long_series_of_steps():
    rng = np.random.default_rng(1)
    levels = np.repeat([100.0, 900.0, 300.0, 320.0], [700, 30, 900, 900]) + rng.normal(0, 5, 2530)
    assert [abs(a - b) <= 1 for a, b in zip(split_levels(levels), [0, 700, 730, 1630], strict=True)] == [True] * 4


def test_change_points_of_a_table(spark):
    rows = []
    for day in range(40):
        at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        level = 10.0 + day % 2 if day < 20 else 70.0 + day % 2
        rows += [(at, level - 1, "wind", "aa"), (at + dt.timedelta(hours=23), level + 1, "wind", "aa"), (at, 5.0, "solar", "aa")]
        rows += [(at, None, "wind", "aa"), (at, float("nan"), "wind", "aa"), (at, level, None, "aa"), (at, level, "wind", None)]
    rows += [(None, 1e9, "wind", "aa"), (at, 3.0, "wind", "bb")]
    table = spark.createDataFrame([(*r, None, None) for r in rows], CURRENT_SCHEMAS[POWER])
    assert [tuple(r) for r in production_change_points(table).collect()] == [("aa", "wind", "2024-01-21", 10.5, 70.5)]
    assert production_change_points(table.limit(0)).count() == 0
