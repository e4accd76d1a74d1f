"""The API read as one table: whole, filtered, and as a stream that stops and goes on."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.test_streams import _drop_last_commit, _split
from wattgrid.schemas import DATASETS, TABLE_FILES
from wattgrid.sources.api import read_responses, stream_responses
from wattgrid.streaming.sources import run_to_end


def rows(table):
    return Counter(tuple(r) for r in table.drop("fetched_at").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_response_once(spark, folder):
    root, want = os.path.join(data_dir(), folder), Counter()
    table = read_responses(spark, root)
    for name in DATASETS:
        for r in pq.read_table(f"{root}/{TABLE_FILES['responses', name]}.parquet").to_pylist():
            r["dataset"] = name
            want[tuple(r.get(c) for c in table.columns if c != "fetched_at")] += 1
    assert rows(table) == want


def test_filters_reach_the_scans(spark, sf001):
    one = read_responses(spark, sf001).where("dataset = 'price' and status = 200").select("request_id")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "EqualTo(status,200)" in plan and "ReadSchema: struct<request_id:bigint,status:int>" in plan


def test_stream_goes_on_after_stops(spark, odd):
    incoming, aside, out = (tempfile.mkdtemp(prefix="api-") for _ in range(3))
    files = [_split(odd, TABLE_FILES["responses", name], aside, 4) for name in DATASETS]

    def run(paths):
        for path in paths:
            os.rename(path, os.path.join(incoming, os.path.basename(path)))
        writer = stream_responses(spark, incoming, max_files_per_trigger=1).writeStream.format("parquet")
        run_to_end(writer.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start(f"{out}/table"))

    run([p for parts in files for p in parts[:2]])
    _drop_last_commit(f"{out}/checkpoint")
    run([p for parts in files for p in parts[2:]])
    assert rows(spark.read.parquet(f"{out}/table")) == rows(read_responses(spark, odd))
