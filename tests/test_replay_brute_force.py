"""Replaying batches equals applying them one by one with the scoped merge rule."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import same_rows
from tests.conftest import data_dir
from wattgrid import jobs
from wattgrid.schemas import CAPACITY, POWER, PRICE, SPECS

TABLES = {POWER: ("power_staging", "power_current"), PRICE: ("price_staging", "price_current"),
          CAPACITY: ("capacity_staging", "capacity_current")}
JOBS = {POWER: jobs.replay_power_batches, PRICE: jobs.replay_price_batches, CAPACITY: jobs.replay_capacity_batches}


def _asc_nulls_first(v):
    return (0, 0) if v is None else (1, v)


def brute_force(root, dataset):
    spec = SPECS[dataset]
    keys, compare, assign, cols = spec.scoped_keys, spec.scoped_compare, spec.assign, spec.columns
    staged = pq.read_table(os.path.join(root, TABLES[dataset][0] + ".parquet")).to_pylist()
    table = [dict((c, r[c]) for c in cols) for r in pq.read_table(os.path.join(root, TABLES[dataset][1] + ".parquet")).to_pylist()]
    batches = {}
    for r in staged:
        batches.setdefault((r["loaded_at"], r["request_id"]), []).append(r)
    others = [c for c in cols if c not in keys and c != spec.measure]
    for bid in sorted(batches):
        best = {}
        for r in batches[bid]:
            k = tuple(r[c] for c in keys)
            m = r[spec.measure]
            cur = best.get(k)
            if cur is None:
                best[k] = r
                continue
            cm = cur[spec.measure]
            a = (-math.inf if m is None else m)
            b = (-math.inf if cm is None else cm)
            if a > b or (a == b and [_asc_nulls_first(r[c]) for c in others] < [_asc_nulls_first(cur[c]) for c in others]):
                best[k] = r
        index = {}
        for i, t in enumerate(table):
            k = tuple(t[c] for c in keys)
            if None not in k:
                index.setdefault(k, []).append(i)
        for k, r in best.items():
            row = {c: r[c] for c in cols}
            if None in k or k not in index:
                table.append(row)
                continue
            for i in index[k]:
                t = table[i]
                diff = any(t[c] is not None and r[c] is not None and t[c] != r[c] for c in compare)
                if diff:
                    for c in assign:
                        t[c] = r[c]
    return table


def _norm(v):
    if hasattr(v, "timestamp"):
        return int(round(v.timestamp() * 1_000_000))
    return v


@pytest.mark.parametrize("dataset", [PRICE, CAPACITY, POWER])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_one_by_one(spark, folder, dataset):
    root = os.path.join(data_dir(), folder)
    want = [tuple(_norm(r[c]) for c in SPECS[dataset].columns) for r in brute_force(root, dataset)]
    got = [tuple(_norm(v) for v in r) for r in JOBS[dataset](spark, root).collect()]
    ok, why = same_rows(got, want)
    assert ok, why


def test_replay_resumes_after_a_lost_step(spark, odd):
    import glob
    import shutil
    import tempfile

    from wattgrid.plans.replay import replay
    from wattgrid.storage import read_table

    spec = SPECS[PRICE]
    out = tempfile.mkdtemp(prefix="replay-resume-")
    staged = read_table(spark, odd, "price_staging")
    start = read_table(spark, odd, "price_current")
    first = [tuple(_norm(v) for v in r) for r in replay(spark, staged, start, spec, out).collect()]
    slices = sorted(glob.glob(f"{out}/table/step=*"))
    # A stop before the last step finished: its slice never completed.
    shutil.rmtree(slices[-1])
    again = [tuple(_norm(v) for v in r) for r in replay(spark, staged, start, spec, out).collect()]
    ok, why = same_rows(first, again)
    assert ok, why
