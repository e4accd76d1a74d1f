"""decode_power_payloads agrees with a plain-Python reading of every landed body."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from wattgrid import jobs


def _is_num(x):
    return x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))


def expected(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return None, None, None
    axis = doc.get("unix_seconds")
    if not (isinstance(axis, list) and all(x is None or (isinstance(x, int) and not isinstance(x, bool)) for x in axis)):
        axis = None
    series = doc.get("production_types")
    out = None
    if isinstance(series, list):
        out = []
        for e in series:
            if e is None:
                out.append(None)
                continue
            if not isinstance(e, dict):
                out = None
                break
            name, data = e.get("name"), e.get("data")
            if not (name is None or isinstance(name, str)):
                out = None
                break
            if not (data is None or (isinstance(data, list) and all(_is_num(x) for x in data))):
                out = None
                break
            out.append((name, None if data is None else [None if x is None else float(x) for x in data]))
    dep = doc.get("deprecated")
    return axis, out, dep if isinstance(dep, bool) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_power_payloads(spark, folder):
    root = os.path.join(data_dir(), folder)
    table = pq.read_table(os.path.join(root, "power_responses.parquet"), columns=["request_id", "body"]).to_pylist()
    want = {r["request_id"]: expected(r["body"]) for r in table}
    got = {}
    for r in jobs.decode_power_payloads(spark, root).collect():
        series = None
        if r["production_types"] is not None:
            series = [None if e is None else (e["name"], e["data"]) for e in r["production_types"]]
        got[r["request_id"]] = (r["unix_seconds"], series, r["deprecated"])
    assert got == want
