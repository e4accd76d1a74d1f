"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import calendar
import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            exprs.append(F.col(f.name).cast("string").alias(f.name))
        else:
            exprs.append(F.col(f.name))
    rows = df.select(*exprs).collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if math.isnan(u) and math.isnan(v):
                    continue
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                    return False, f"{x} != {y}"
            elif isinstance(u, (int, float)) and isinstance(v, (int, float)):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-6):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""


def assert_matches(df: DataFrame, folder: str, sql: str) -> None:
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duckdb_rows(folder, sql)
    assert cols_s == cols_d, f"columns differ: {cols_s} vs {cols_d}"
    ok, why = same_rows(rows_s, rows_d)
    assert ok, why
