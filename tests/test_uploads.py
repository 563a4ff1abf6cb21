"""Uploaded CSV jobs against a brute-force parse with Python's csv module."""

import collections
import datetime
import csv
import io
import os
import re

import numpy as np
import pandas as pd
import pytest

from framewise.plans import uploads
from framewise.sources.uploads import MISSING_TOKENS

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
BOOL = {"True", "TRUE", "true", "False", "FALSE", "false"}

# Made-up uploads: quoted commas, doubled quotes, a line break inside quotes,
# every missing spelling, absent trailing fields, empty records, repeats.
ODD_FILES = {
    1: ["id,price,ok,note", "1,1.5,True,\"a, b\"", "2,NA,False,\"say \"\"hi\"\"\"", "", "3,2.5e3,TRUE,\"two\nlines\"",
        "3,2.5e3,TRUE,\"two\nlines\"", "4,-1.#IND,,", "5", ""],
    2: ["code,qty,when", "7d,1,2024-01-01", "3F,#N/A,2024-01-02", "7d,-2,", "x,+3,2024-01-03"],
    3: ["only", "NULL", "nan", "<NA>"],
    4: ["id,price,ok,note", "1,1.5,True,\"a, b\"", "2,NA,False,\"say \"\"hi\"\"\"", "", "3,2.5e3,TRUE,\"two\nlines\"",
        "3,2.5e3,TRUE,\"two\nlines\"", "4,-1.#IND,,", "5", ""],
}


def _write_tables(spark, folder, files):
    lines = [(uid, i, line) for uid, rows in files.items() for i, line in enumerate(rows)]
    spark.createDataFrame(lines, "upload_id bigint, line_no int, line string").write.parquet(os.path.join(folder, "upload_lines.parquet"))
    meta = [(uid, f"file {uid}.csv", datetime.datetime(2026, 1, 1) + datetime.timedelta(hours=uid), 7) for uid in files]
    spark.createDataFrame(meta, "upload_id bigint, file_name string, uploaded_at timestamp_ntz, session_id bigint").write.parquet(
        os.path.join(folder, "upload_files.parquet")
    )


def _brute(folder):
    L = pd.read_parquet(os.path.join(folder, "upload_lines.parquet")).sort_values(["upload_id", "line_no"])
    miss = set(MISSING_TOKENS)
    schema, dups, rows = [], {}, {}
    for uid, g in L.groupby("upload_id"):
        recs = [(r.line_no, next(csv.reader(io.StringIO(r.line))) if r.line != "" else None) for r in g.itertuples()]
        header = recs[0][1]
        w = len(header)
        data = [(ln, (f + [None] * w)[:w]) for ln, f in recs[1:] if f is not None]
        rows[uid] = data
        cnt = collections.Counter(tuple(None if (v is None or v in miss) else v for v in f) for _, f in data)
        dups[uid] = (sum(c - 1 for c in cnt.values()), sum(1 for c in cnt.values() if c == 1))
        for j, name in enumerate(header):
            pres = [f[j] for _, f in data if f[j] is not None and f[j] not in miss]
            if not pres:
                t = "double"
            elif all(INT.match(v) for v in pres):
                t = "bigint"
            elif all(NUM.match(v) for v in pres):
                t = "double"
            elif all(v in BOOL for v in pres):
                t = "boolean"
            else:
                t = "string"
            schema.append((uid, j, name, t, len(data), len(data) - len(pres)))
    return schema, dups, rows


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    _write_tables(spark, folder, ODD_FILES)
    return folder


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir, sf001):
    return odd_dir if request.param == "odd" else sf001


def test_schema_and_duplicates_match_brute_force(spark, folder):
    schema, dups, _ = _brute(folder)
    got = sorted(tuple(r) for r in uploads.schema_inference(spark, folder).collect())
    assert got == sorted(schema)
    got = {r["upload_id"]: (r["total_duplicates"], r["unique_rows"]) for r in uploads.duplicate_records_by_upload(spark, folder).collect()}
    assert got == dups


def test_numeric_description_matches_numpy(spark, folder):
    schema, _, rows = _brute(folder)
    got = {(r["upload_id"], r["column_name"]): r for r in uploads.numeric_description_by_upload(spark, folder).collect()}
    expected = 0
    for uid, j, name, t, n_rows, n_missing in schema:
        if t not in ("bigint", "double") or n_missing == n_rows:
            continue
        expected += 1
        v = np.array([float(f[j]) for _, f in rows[uid] if f[j] is not None and f[j] not in MISSING_TOKENS])
        r = got[(uid, name)]
        assert r["n"] == len(v)
        assert r["median"] == pytest.approx(np.median(v)) and r["q1"] == pytest.approx(np.quantile(v, 0.25))
    assert len(got) == expected


def test_positions_typed_cells_and_repeated_uploads(spark, odd_dir, tmp_path):
    pos = {(r["upload_id"], r["line_no"]): r["row_id"] for r in uploads.record_positions(spark, odd_dir).collect()}
    order = sorted(pos)
    assert [pos[k] for k in order] == list(range(len(order)))
    assert (1, 3) not in pos and (1, 0) not in pos
    typed = uploads.typed_cells(spark, odd_dir, out_dir=str(tmp_path / "typed"))
    cells = {(r["upload_id"], r["record_no"], r["column_name"]): r for r in typed.collect()}
    assert cells[(1, 1, "note")]["text_value"] == 'say "hi"'
    assert cells[(1, 2, "note")]["text_value"] == "two\nlines"
    assert cells[(1, 1, "price")]["double_value"] is None
    assert cells[(1, 2, "price")]["double_value"] == 2500.0
    assert cells[(1, 0, "ok")]["bool_value"] is True and cells[(1, 0, "ok")]["long_value"] is None
    assert cells[(1, 5, "note")]["text_value"] is None
    assert cells[(2, 3, "qty")]["long_value"] == 3
    assert cells[(3, 0, "only")]["column_type"] == "double"
    assert [tuple(r) for r in uploads.repeated_uploads(spark, odd_dir).collect()] == [(4, 1)]


def test_chart_suggestions(spark, odd_dir):
    got = {(r["upload_id"], r["suggestion"]): r["columns"] for r in uploads.chart_suggestions(spark, odd_dir).collect()}
    assert got[(1, "histogram")] == ["id", "price"]
    assert got[(1, "bar")] == ["note"]
    assert got[(1, "box_or_violin_by_category")] == ["note", "id", "price"]
    assert (2, "scatter") not in got and got[(2, "bar")] == ["code", "when"]
    assert got[(3, "histogram")] == ["only"] and (3, "bar") not in got


def test_text_shares_by_upload(spark, folder):
    schema, _, rows = _brute(folder)
    got = {(r["upload_id"], r["column_name"], r["value"]): (r["n"], r["pct"]) for r in uploads.text_shares_by_upload(spark, folder).collect()}
    exp = {}
    for uid, j, name, t, n_rows, n_missing in schema:
        if t != "string":
            continue
        vals = [f[j] for _, f in rows[uid] if f[j] is not None and f[j] not in MISSING_TOKENS]
        for v, n in collections.Counter(vals).items():
            exp[(uid, name, v)] = (n, float(np.rint(1000.0 * n / len(vals)) / 10))
    assert got == exp


def test_correlations_inside_each_upload(spark, tmp_path):
    # Made-up uploads: one with a text column and gaps, one with a single numeric column.
    files = {1: ["a,b,note,c", "1,2,x,5", "2,4,y,5", "3,NA,z,5", "4,1,,5"], 2: ["a,note", "1,x"]}
    rows = [(u, i, line) for u, text in files.items() for i, line in enumerate(text)]
    spark.createDataFrame(rows, "upload_id bigint, line_no int, line string").write.parquet(f"{tmp_path}/upload_lines.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in uploads.correlations_by_upload(spark, str(tmp_path)).collect()}
    assert len(got) == 9 and {k[0] for k in got} == {1}
    assert got[1, "a", "a"] == (4, 1.0) and got[1, "c", "c"] == (4, None) and got[1, "a", "c"] == (4, None)
    assert got[1, "a", "b"] == got[1, "b", "a"] == (3, pytest.approx(-0.5))
