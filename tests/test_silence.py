"""Silent feeds against plain Python, with files that arrive out of order, restarts and a repeated batch."""

import datetime as dt
import glob
import os
import tempfile
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tests.test_streams import _drop_last_commit, _split
from wattgrid import jobs
from wattgrid.schemas import CAPACITY, DATASETS, PRICE, TABLE_FILES
from wattgrid.storage import read_table
from wattgrid.streaming import silence
from wattgrid.streaming.sources import run_to_end, stream_table


def expected(spark, root):
    valid = {(r["dataset"], r["request_id"]) for r in jobs.validate_payloads(spark, root).where("is_valid").collect()}
    feeds, clock = defaultdict(set), None
    for name in DATASETS:
        scope = "bzn" if name == PRICE else "country"
        for r in read_table(spark, root, TABLE_FILES[("responses", name)]).select("request_id", scope, "fetched_at").collect():
            if r[2] is not None:
                clock = max(clock or r[2], r[2])
                if (name, r[0]) in valid:
                    feeds[name, r[1]].add(r[2])
    out = set()
    for (name, scope), times in feeds.items():
        limit = dt.timedelta(days=62 if name == CAPACITY else 2)
        times = sorted(times)
        out |= {(name, scope, a, b) for a, b in zip(times, times[1:]) if b - a > limit}
        if clock - times[-1] > limit:
            out.add((name, scope, times[-1], None))
    return out


def test_silences_of_all_feeds(spark, sf001):
    got = [tuple(r) for r in jobs.feed_silence_alerts(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(spark, sf001)


def test_restarts_and_late_responses(spark):
    src = os.path.join(data_dir(), "sf0.001")
    incoming, aside, out = (tempfile.mkdtemp(prefix="silence-") for _ in range(3))
    files = [_split(src, TABLE_FILES[("responses", name)], aside, 4) for name in DATASETS]

    def run(paths):
        for path in paths:
            os.rename(path, os.path.join(incoming, os.path.basename(path)))
        landed = {n: stream_table(spark, incoming, TABLE_FILES[("responses", n)], max_files_per_trigger=1) for n in DATASETS}
        run_to_end(silence.start(silence.all_responses(landed), out, f"{out}/checkpoint"))

    run([p for parts in files for p in parts[:2]])
    run([p for parts in files for p in parts[2:]])
    _drop_last_commit(f"{out}/checkpoint")
    run([])
    want = expected(spark, src)
    assert {tuple(r) for r in silence.read_silences(spark, out).collect()} == want

    # Whoever follows the news, batch by batch, knows the same silences.
    told = {}
    for batch in range(len(glob.glob(f"{out}/alerts/batch_id=*"))):
        for change, *feed, until in spark.read.parquet(f"{out}/alerts/batch_id={batch}").collect():
            assert (change == "raised") == (tuple(feed) not in told)
            if change == "withdrawn":
                del told[tuple(feed)]
            else:
                told[tuple(feed)] = until
    assert {(*feed, until) for feed, until in told.items()} == want


@pytest.mark.parametrize("hours, n", [(9, 1), (10, 0)])
def test_an_alert_needs_no_further_response_of_its_feed(spark, hours, n):
    # Made-up responses: one feed stops, the other goes on for ten hours.
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = '{"unix_seconds": [0], "price": [1.0], "unit": "EUR/MWh", "license_info": "", "deprecated": false}'
    rows = [("price", "AA", start, 200, body), ("price", "BB", start + dt.timedelta(hours=10), 500, None), ("price", "AA", None, 200, body)]
    landed = spark.createDataFrame(rows, "dataset string, scope string, fetched_at timestamp, status int, body string")
    limit = silence._limit({}, hours)
    assert silence.silences(silence.stretches(landed, None, limit), limit).count() == n
