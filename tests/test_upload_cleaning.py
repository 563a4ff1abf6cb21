"""Cleaned uploads and dashboards against plain Python, on made-up files and given uploads."""

import csv
import glob
import io
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest

from framewise.operators import dashboards
from framewise.plans import uploads
from framewise.sources.uploads import MISSING_TOKENS

#: Made-up files: repeated records, all kinds of gaps, quotes, one column without values, header only.
FILES = {
    1: ["a,b c,t", "1,x,NA", "1,x,", "2,,u", "30,y,u", ",y,v", "2.5,x,v", '4,"q, ""r"" ",', "", "5,z"],
    2: ["n,empty", "1,NA", "2,", "3,null", "nan,NULL", "-1e2,n/a"],
    3: ["only,header"],
    4: ['x,y', '1,"line\nbreak"', '1,"line\nbreak"', "2,True"],
}


def write_lines(spark, folder, files):
    rows = [(i, n, line) for i, lines in files.items() for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "upload_id long, line_no int, line string").write.parquet(f"{folder}/upload_lines.parquet")


def parsed(line):
    return next(csv.reader(io.StringIO(line, newline="")))


def is_number(field):
    try:
        float(field)
    except ValueError:
        return False
    return not any(c in field.lower() for c in "naif_ ")


def plainly_cleaned(files):
    cells, dropped = [], {}
    for upload, lines in files.items():
        names = parsed(lines[0])
        records = [parsed(x) for x in lines[1:] if x]
        records = [tuple(None if f in MISSING_TOKENS else f for f in (r + [""] * len(names))[: len(names)]) for r in records]
        numeric = [all(is_number(r[c]) for r in records if r[c] is not None) for c in range(len(names))]
        counts = Counter(records)
        kept = [(n, r) for n, r in enumerate(records) if counts[r] == 1]
        dropped[upload] = len(records) - len(kept)
        for c, name in enumerate(names):
            present = [r[c] for _, r in kept if r[c] is not None]
            if numeric[c]:
                s = pd.Series([float(x) for x in present], dtype=float)
                odd = len(s) > 1 and s.std() > 0 and ((s - s.mean()).abs().max() / s.std() > 3 or abs(s.skew()) > 0.5)
                fill = 0.0 if s.empty else statistics.median(s) if odd else s.mean()
            else:
                fill = min(Counter(present).items(), key=lambda x: (-x[1], x[0]))[0] if present else "MISSING"
            for n, r in kept:
                value = fill if r[c] is None else float(r[c]) if numeric[c] else r[c]
                cells.append((upload, n, name, value if numeric[c] else None, None if numeric[c] else value, r[c] is None))
    return sorted(cells, key=str), dropped


def check_cleaning(spark, data_dir, scratch, files):
    rows = sorted(map(tuple, uploads.cleaned_files(spark, data_dir, f"{scratch}/out").collect()), key=str)
    cells, dropped = plainly_cleaned(files)
    assert sorted((r[:3] + r[4:] for r in rows), key=str) == sorted((r[:3] + r[4:] for r in cells), key=str)
    numbers = {r[:3]: r[3] for r in cells}
    assert all(r[3] == pytest.approx(numbers[r[:3]], rel=1e-12) for r in rows if r[3] is not None)
    report = pd.concat(pd.read_csv(f) for f in glob.glob(f"{scratch}/out/dropped/*.csv"))
    assert dict(zip(report.upload_id, report.n_dropped, strict=True)) == dropped
    by_record = defaultdict(dict)
    for upload, n, name, number, text, _ in rows:
        by_record[upload, n][name] = text if number is None else number
    for upload, lines in files.items():
        (path,) = glob.glob(f"{scratch}/out/files/upload_id={upload}/*.txt")
        with open(path, newline="") as file:
            header, *records = csv.reader(file)
        assert header == parsed(lines[0])
        expected = [by_record[key] for key in sorted(by_record) if key[0] == upload]
        assert len(records) == len(expected)
        for record, values in zip(records, expected, strict=True):
            assert [float(f) if isinstance(values[n], float) else f for n, f in zip(header, record, strict=True)] == [values[n] for n in header]


def test_made_up_files_are_cleaned_and_written_back(spark, scratch):
    write_lines(spark, scratch, FILES)
    check_cleaning(spark, scratch, scratch, FILES)


def test_given_uploads_are_cleaned(spark, small_dir, scratch):
    table = pd.read_parquet(f"{small_dir}/upload_lines.parquet").sort_values(["upload_id", "line_no"])
    check_cleaning(spark, small_dir, scratch, {i: list(part.line) for i, part in table.groupby("upload_id")})


def test_every_suggested_chart_has_its_data(spark, small_dir):
    suggested = {(r.upload_id, r.suggestion) for r in uploads.chart_suggestions(spark, small_dir).collect()}
    data = uploads.dashboard_data(spark, small_dir).toPandas()
    assert set(zip(data.upload_id, data.suggestion, strict=True)) == suggested


def test_dashboard_figures(spark, scratch):
    write_lines(spark, scratch, FILES)
    data = uploads.dashboard_data(spark, scratch).toPandas()
    one = data[data.upload_id == 1]
    a = [1, 1, 2, 30, 2.5, 4, 5]
    bins = one[(one.suggestion == "histogram") & (one.column_name == "a")]
    assert (bins.y.sum(), bins.x.min(), bins.x_end.max()) == (len(a), 1, 30)
    boxes = one[(one.suggestion == "box") & (one.column_name == "a")].set_index("figure").y
    assert (boxes["median"], boxes["n"], boxes["n_fliers"]) == (statistics.median(a), 7, 1)
    bars = one[(one.suggestion == "bar") & (one.column_name == "b c")].set_index("category").y
    assert bars.to_dict() == {"x": 3, "y": 2, 'q, "r" ': 1, "z": 1}
    split = one[(one.suggestion == "box_or_violin_by_category") & (one.by_column == "b c") & (one.category == "x")].set_index("figure").y
    assert (split["n"], split["median"]) == (3, 1)
    assert data[data.upload_id == 3].y.isna().all()


def test_dashboards_deal_out_each_file_once_per_chart(spark, small_dir, monkeypatch):
    whole = uploads.dashboard_data(spark, small_dir)
    assert whole._jdf.queryExecution().sparkPlan().toString().count("Join") <= 1
    exchanges = whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert exchanges <= 9  # six charts, and what finds the charts without data
    monkeypatch.setattr(dashboards, "WHOLE_FILE_RECORDS", 20)
    assert Counter(uploads.dashboard_data(spark, small_dir).collect()) == Counter(whole.collect())
