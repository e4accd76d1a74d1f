"""Approximate monitors stay within their stated error; previews are sub-multisets."""

import math
from collections import Counter

import pytest

from tests.compare import duckdb_rows, spark_rows
from wattgrid import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_percentiles_within_one_percent_rank(spark, folder, request):
    root = request.getfixturevalue(folder)
    _, prices = duckdb_rows(root, "SELECT bzn, list_sort(list(price)) FROM price_current WHERE price IS NOT NULL GROUP BY 1")
    exact = {bzn: values for bzn, values in prices}
    for r in jobs.approx_price_percentiles(spark, root).collect():
        values = exact.get(r["bzn"], [])
        n = len(values)
        assert r["n_prices"] == n
        if n == 0:
            assert r["p05"] is None and r["p50"] is None and r["p95"] is None
            continue
        assert r["p05"] <= r["p50"] <= r["p95"]
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_timestamps_within_five_percent(spark, odd):
    _, rows = duckdb_rows(
        odd,
        "SELECT country, strftime(timezone('UTC', timestamp), '%Y-%m-%d'), count(*), count(DISTINCT timestamp) "
        "FROM power_staging WHERE timestamp IS NOT NULL GROUP BY 1, 2",
    )
    exact = {(c, d): (n, k) for c, d, n, k in rows}
    got = jobs.approx_distinct_timestamps(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[(r["country"], r["date"])]
        assert r["n_rows"] == n
        assert abs(r["distinct_timestamps"] - k) <= 0.05 * k


def test_preview_is_a_sub_multiset(spark, sf001):
    preview = spark_rows(jobs.preview_rows(spark, sf001))[1]
    _, table = duckdb_rows(sf001, "SELECT * FROM power_staging")
    assert len(preview) == min(100, len(table))
    available = Counter(table)
    for row, k in Counter(preview).items():
        assert available[row] >= k
