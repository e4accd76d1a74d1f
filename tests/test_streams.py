"""Streams reach the batch answer when files arrive late, out of order, across
restarts, and when a micro-batch is replayed after a crash before its commit."""

import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches
from tests.conftest import data_dir
from wattgrid import sql
from wattgrid.schemas import POWER, PRICE, SPECS
from wattgrid.streaming import maintained
from wattgrid.streaming.sources import run_to_end, stream_table


def _split(src: str, name: str, dest: str, parts: int) -> list[str]:
    """Writes ``name`` as ``parts`` files grouped by request id, in shuffled order."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    bucket = pc.bit_wise_and(pc.multiply(table["request_id"], pa.scalar(7919, pa.int64())), pa.scalar(parts - 1, pa.int64()))
    paths = []
    for k in reversed(range(parts)):
        path = os.path.join(dest, f"{name}-{k}.parquet")
        pq.write_table(table.filter(pc.equal(bucket, k)), path)
        paths.append(path)
    return paths


def _drop_last_commit(checkpoint: str) -> None:
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _stage_in_two_runs(src, name, run_once):
    incoming = tempfile.mkdtemp(prefix="stream-in-")
    staging = tempfile.mkdtemp(prefix="stream-split-")
    files = _split(src, name, staging, 4)
    for path in files[:2]:
        os.rename(path, os.path.join(incoming, os.path.basename(path)))
    run_once(incoming)
    for path in files[2:]:
        os.rename(path, os.path.join(incoming, os.path.basename(path)))
    return incoming


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_production_30min_stream_restarts(spark, folder):
    src = os.path.join(data_dir(), folder)
    out = tempfile.mkdtemp(prefix="stream-out-")

    def run_once(incoming):
        stream = stream_table(spark, incoming, "power_staging", max_files_per_trigger=1)
        run_to_end(maintained.start_aggregate(
            spark, stream, SPECS[POWER], f"{out}/latest", f"{out}/mart", maintained.production_30min_by_day,
            f"{out}/checkpoint"))

    incoming = _stage_in_two_runs(src, "power_staging", run_once)
    run_once(incoming)
    _drop_last_commit(f"{out}/checkpoint")
    run_once(incoming)
    mart = spark.read.parquet(f"{out}/mart").select("country", "interval_start", "production_type", "avg_production")
    assert_matches(mart, src, sql.load("stream_production_30min"))


def test_daily_avg_price_stream_restarts(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-out-")

    def run_once(incoming):
        stream = stream_table(spark, incoming, "price_staging", max_files_per_trigger=1)
        run_to_end(maintained.start_aggregate(
            spark, stream, SPECS[PRICE], f"{out}/latest", f"{out}/mart", maintained.daily_avg_price_by_day,
            f"{out}/checkpoint"))

    incoming = _stage_in_two_runs(sf001, "price_staging", run_once)
    _drop_last_commit(f"{out}/checkpoint")
    run_once(incoming)
    mart = spark.read.parquet(f"{out}/mart").select("bzn", "date", "avg_price", "n_prices")
    assert_matches(mart, sf001, sql.load("stream_daily_avg_price"))


def test_upsert_stream_restarts(spark, odd):
    out = tempfile.mkdtemp(prefix="stream-out-")
    current = spark.read.parquet(os.path.join(odd, "power_current.parquet"))

    def run_once(incoming):
        stream = stream_table(spark, incoming, "power_staging", max_files_per_trigger=1)
        run_to_end(maintained.start_upsert(spark, stream, current, SPECS[POWER], f"{out}/table", f"{out}/checkpoint"))

    incoming = _stage_in_two_runs(odd, "power_staging", run_once)
    _drop_last_commit(f"{out}/checkpoint")
    run_once(incoming)
    assert_matches(maintained.read_upserted(spark, f"{out}/table", SPECS[POWER]), odd,
                   sql.load("stream_upsert_public_power"))
