"""The underperformance model finds injected drops in held-out data.

The production series below is synthetic: a daily shape plus noise, made up
for the test, with drops of ten standard deviations injected after the
training period.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from wattgrid.operators import marts, model
from wattgrid.storage import read_table


def test_flags_injected_drops_on_held_out_days(spark):
    rng = random.Random(7)
    start = dt.datetime(2023, 1, 1)
    rows, truth = [], {}
    for country in ("aa", "bb"):
        for ptype in ("solar", "onshore wind"):
            for day in range(60):
                for slot in range(48):
                    t = start + dt.timedelta(days=day, minutes=30 * slot)
                    value = 100 + 40 * (slot % 24) / 24 + rng.gauss(0, 2)
                    drop = day >= 50 and rng.random() < 0.05
                    if drop:
                        value -= 20
                    rows.append((country, t, ptype, value))
                    if day >= 50:
                        truth[(country, t, ptype)] = drop
    df = spark.createDataFrame(rows, "country string, interval_start timestamp, production_type string, avg_production double")
    train = df.where(F.col("interval_start") < F.lit(start + dt.timedelta(days=50)))
    held_out = df.where(F.col("interval_start") >= F.lit(start + dt.timedelta(days=50)))
    flags = model.score(held_out, model.fit(train), threshold=-4.0).collect()
    tp = sum(1 for r in flags if r["underperforming"] and truth[(r["country"], r["interval_start"], r["production_type"])])
    fp = sum(1 for r in flags if r["underperforming"] and not truth[(r["country"], r["interval_start"], r["production_type"])])
    positives = sum(truth.values())
    assert positives > 50
    assert tp / positives >= 0.9
    assert tp / max(tp + fp, 1) >= 0.9


def test_finds_made_up_outages_in_stored_production(spark, sf001):
    """Every later interval with an expected output is scored as it is, and as if the plants stood still."""
    production = marts.production_30min(read_table(spark, sf001, "power_current"), by_country=True)
    split = F.lit(dt.datetime(2024, 1, 1))
    profile = model.fit(production.where(F.col("interval_start") < split)).cache()
    later = production.where(F.col("interval_start") >= split)

    def flagged(intervals):
        scored = model.score(intervals, profile).where("expected_production > 0 and z_score is not null")
        return scored.agg(F.avg(F.col("underperforming").cast("int"))).first()[0]

    assert flagged(later) < 0.05
    assert flagged(later.withColumn("avg_production", F.lit(0.0))) > 0.7
