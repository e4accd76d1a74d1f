"""Forecasts, price summaries, withdrawn values and energy against plain Python. Made-up rows are marked as such."""

import datetime as dt
import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from wattgrid import jobs, sql
from wattgrid.operators.energy import daily_energy, production_outages
from wattgrid.operators.forecast import production_forecast
from wattgrid.schemas import CURRENT_SCHEMAS, POWER
from wattgrid.storage import read_table

DAY = 86_400


def moment(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def power(spark, rows):
    """A made-up production table of (country, type, epoch seconds, value)."""
    full = [(None if t is None else moment(t), v, p, c, None, None) for c, p, t, v in rows]
    return spark.createDataFrame(full, CURRENT_SCHEMAS[POWER])


def test_energy_over_midnight_and_gaps(spark):
    made = [("aa", "solar", DAY - 1800, 60.0), ("aa", "solar", DAY + 1800, None), ("aa", "solar", 5 * DAY, 8.0)]
    made += [("aa", "solar", DAY - 1800, None), ("aa", "load", None, 5.0), (None, "load", 3600, -4.0), ("aa", "renewable share of load", 0, 1.0)]
    got = {tuple(r) for r in daily_energy(power(spark, made)).collect()}
    assert got == {
        ("aa", "solar", "1970-01-01", 30.0, 0.5), ("aa", "solar", "1970-01-02", 30.0, 0.5),
        ("aa", "solar", "1970-01-06", 2.0, 0.25), (None, "load", "1970-01-01", -1.0, 0.25),
    }
    assert daily_energy(power(spark, [])).count() == 0


def test_a_missing_interval_ends_an_outage(spark):
    made = [("aa", "wind", day * DAY + k * 1800, 1.0 if day == 3 and k != 7 else 10.0) for day in range(5) for k in range(10)]
    made = [r for r in made if r[2] != 3 * DAY + 4 * 1800]
    got = [(r["outage_start"].timestamp(), r["n_intervals"], r["lost_mwh"]) for r in production_outages(power(spark, made)).collect()]
    assert sorted(got) == [(3 * DAY, 4, 18.0), (3 * DAY + 5 * 1800, 2, 9.0), (3 * DAY + 8 * 1800, 2, 9.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_percentiles_lie_near_their_rank(spark, sf001, folder):
    root = f"{sf001}/../{folder}"
    _, rows = duckdb_rows(root, "SELECT bzn, strftime(timestamp, '%Y-%m'), price FROM price_current WHERE timestamp IS NOT NULL AND price IS NOT NULL")
    periods = defaultdict(list)
    for bzn, month, price in rows:
        periods[bzn, month].append(price)
        periods[bzn, month[:4]].append(price)
    got = jobs.price_sketches(spark, root).collect()
    assert {(r["bzn"], r["period"]): r["n_prices"] for r in got} == {k: len(v) for k, v in periods.items()}
    for r in got:
        prices = sorted(periods[r["bzn"], r["period"]])
        for q in (5, 50, 95):
            value, wanted = r[f"p{q:02}"], math.ceil(q * len(prices) / 100)
            first, last = bisect_left(prices, value) + 1, bisect_right(prices, value)
            assert first <= last and max(first - wanted, wanted - last, 0) <= max(1, 0.01 * len(prices))


def slots(table):
    """Mean values per series, day and second of the day."""
    found = defaultdict(list)
    for country, kind, at, value in table:
        if None not in (country, kind, at, value):
            found[country, kind, at // DAY, at % DAY].append(value)
    return {k: sum(v) / len(v) for k, v in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_last_week(spark, sf001, folder):
    root = f"{sf001}/../{folder}"
    _, table = duckdb_rows(root, "SELECT country, production_type, epoch(timestamp)::BIGINT, value FROM power_current")
    known = slots(table)
    history = defaultdict(dict)
    for (country, kind, day, second), value in known.items():
        history[country, kind, second][day] = value
    days = sorted({r[2] // DAY for r in table if r[2] is not None})[-7:]
    got = jobs.production_forecast(spark, root).collect()
    first = {}
    for country, kind, day, _ in known:
        first[country, kind] = min(day, first.get((country, kind), day))
    assert len(got) == 96 * sum(start < day for start in first.values() for day in [*days, days[-1] + 1])
    error = naive = 0.0
    for r in got:
        at = int(r["timestamp"].timestamp())
        assert r["forecast"] is not None
        before = {d: v for d, v in history[r["country"], r["production_type"], at % DAY].items() if d < at // DAY}
        actual = known.get((r["country"], r["production_type"], at // DAY, at % DAY))
        assert (r["actual"] is None) == (actual is None)
        if actual is not None and len(before) >= 7:
            error += abs(r["forecast"] - actual)
            naive += abs(before.get(at // DAY - 7, before[max(before)]) - actual)
    assert error < 0.9 * naive


def test_forecasts_use_earlier_days_only(spark):
    made = [("aa", "wind", day * DAY + k * 3600, float(day + k)) for day in range(12) for k in range(24)]
    changed = [(c, p, t, -v if t >= 8 * DAY else v) for c, p, t, v in made]

    def until(rows):
        return sorted((r["timestamp"], round(r["forecast"], 9)) for r in production_forecast(power(spark, rows)).collect() if r["timestamp"].timestamp() < 9 * DAY)

    assert until(made) == until(changed) and len(until(made)) == 96 * 4
    assert production_forecast(power(spark, [])).count() == 0


def same(label):
    bare = re.sub(r"[^\w]|_", "", label.lower())
    return bare or label
