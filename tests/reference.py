"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
import os

import duckdb

TABLES = ["rides", "readings", "responses", "upload_files", "upload_lines"]


def duckdb_for(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}")) if v != 0 else ("f", 0.0)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(("~",) if v is None else (("f", round(v, 6)) if isinstance(v, float) and not math.isnan(v) else str(v)) for v in row)


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp = [tuple(r) for r in res.fetchall()]
    assert names == spark_df.columns, (names, spark_df.columns)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not (len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)))]
    assert not bad, bad[:3]
