"""Payload checks, decoding and unnesting on small hand-built responses.

Every body below is made up for the test.
"""

import json

from wattgrid.operators import payloads
from wattgrid.schemas import CAPACITY, POWER, PRICE, RESPONSE_SCHEMAS

T0 = 1704067200  # 2024-01-01 00:00 UTC


def responses(spark, dataset, bodies, status=200):
    params = {POWER: ("de", "2024-01-01", "2024-01-01"), PRICE: ("DE-LU", "2024-01-01", "2024-01-01"),
              CAPACITY: ("de", "yearly", "false")}[dataset]
    rows = []
    for i, b in enumerate(bodies):
        st = status if not isinstance(b, tuple) else b[0]
        body = b if not isinstance(b, tuple) else b[1]
        rows.append((i, *params, None, st, body))
    return spark.createDataFrame(rows, RESPONSE_SCHEMAS[dataset])


def test_decode_nulls_whole_field_on_bad_element(spark):
    bodies = [
        json.dumps({"unix_seconds": [T0], "production_types": [{"name": "a", "data": [1, None]}], "deprecated": False}),
        json.dumps({"unix_seconds": [T0], "production_types": [{"name": "a", "data": [1, "n/a"]}]}),
        "[]",
    ]
    rows = payloads.decode_json(responses(spark, POWER, bodies), POWER).orderBy("request_id").collect()
    assert rows[0]["production_types"][0]["data"] == [1.0, None]
    assert rows[0]["deprecated"] is False
    assert rows[1]["unix_seconds"] == [T0]
    assert rows[1]["production_types"] is None
    assert rows[2]["unix_seconds"] is None
