"""Combined files and set-aside records against plain Python, on made-up files and given uploads."""

import csv
import datetime as dt
import glob
import io
import json
import re
from collections import Counter

import pandas as pd
import pytest

from framewise.plans import uploads
from framewise.sources.uploads import MISSING_TOKENS

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", re.ASCII)

#: Made-up files: one header three times (one a copy), defects of both kinds, quotes, header only.
FILES = {
    4: ["a,b", "1,x", "2,NA", "oops,3", "+4.5,y", "5"],
    2: ["a,b", "1,2", "1,2", "", "7,8,9", ".5e1,"],
    3: ["a,b", "1,x", "2,NA", "oops,3", "+4.5,y", "5"],
    5: ["b,a", '"q, ""r""",1', '"line\nbreak",x'],
    6: ["only,header"],
}


def write_files(spark, folder, files):
    rows = [(i, n, line) for i, lines in files.items() for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "upload_id long, line_no int, line string").write.parquet(f"{folder}/upload_lines.parquet")
    # The later the id, the earlier the upload.
    times = [(i, dt.datetime(2026, 1, 30 - i)) for i in files]
    spark.createDataFrame(times, "upload_id long, uploaded_at timestamp_ntz").write.parquet(f"{folder}/upload_files.parquet")


def parsed(line):
    return next(csv.reader(io.StringIO(line, newline="")))


def present(record, c):
    return record[c] if c < len(record) and record[c] not in MISSING_TOKENS else None


def contents(files):
    return {i: (tuple(parsed(lines[0])), [parsed(x) for x in lines[1:] if x]) for i, lines in files.items()}


def plain_defects(files):
    out = Counter()
    for i, (names, records) in contents(files).items():
        for n, record in enumerate(records):
            if len(record) != len(names):
                out[i, n, "field_count", None, None] += 1
        for c, name in enumerate(names):
            values = [(n, present(r, c)) for n, r in enumerate(records) if present(r, c) is not None]
            bad = [(n, v) for n, v in values if not NUMBER.fullmatch(v)]
            if 2 * len(bad) < len(values):
                out.update((i, n, "not_numeric", name, v) for n, v in bad)
    return out


def plain_tables(files, uploaded):
    first, skipped = {}, {}
    for i in sorted(files, key=lambda i: (uploaded[i], i)):
        earlier = first.setdefault(tuple(files[i]), i)
        if earlier != i:
            skipped[i] = earlier
    taken = {i: c for i, c in contents(files).items() if i not in skipped}
    cells = {}
    for names in {names for names, _ in taken.values()}:
        mine = {i: records for i, (heads, records) in taken.items() if heads == names}
        for c, name in enumerate(names):
            numeric = all(NUMBER.fullmatch(present(r, c) or "0") for records in mine.values() for r in records)
            for i, records in mine.items():
                for n, r in enumerate(records):
                    v = present(r, c)
                    cells[i, n, name] = (min(mine), float(v) if numeric and v else None, None if numeric else v)
    return cells, skipped


def check(spark, data_dir, out, files, uploaded):
    defects = uploads.quarantined_records(spark, data_dir, f"{out}/checked")
    expected = plain_defects(files)
    assert Counter(map(tuple, defects.collect())) == expected
    bad = {key[:2] for key in expected}
    counts = pd.concat(pd.read_csv(f) for f in glob.glob(f"{out}/checked/counts/*.csv")).set_index("upload_id")
    assert counts.n_quarantined.to_dict() == {i: sum(key[0] == i for key in bad) for i in files}
    assert (counts.n_kept + counts.n_quarantined).to_dict() == {i: len(r) for i, (_, r) in contents(files).items()}
    assert spark.read.parquet(f"{out}/checked/quarantine").count() == len(bad)
    kept = [p for p in glob.glob(f"{out}/checked/kept/*/*.txt")]
    assert sum(len(open(p).readlines()) for p in kept) == counts.n_kept.sum()

    rows = uploads.combined_tables(spark, data_dir, f"{out}/combined").collect()
    cells, skipped = plain_tables(files, uploaded)
    assert {(r.upload_id, r.record_no, r.column_name): (r.table_id, r.number, r.text) for r in rows} == cells
    assert len(rows) == len(cells)
    copies = [pd.read_csv(f) for f in glob.glob(f"{out}/combined/copies/*.csv")]
    assert {i: f for t in copies for i, f in zip(t.upload_id, t.first_upload_id)} == skipped
    written = Counter()
    for path in glob.glob(f"{out}/combined/tables/*/*.txt"):
        table = int(path.split("table_id=")[1].split("/")[0])
        with open(path) as lines:
            written.update((table, name, value) for line in lines for name, value in json.loads(line).items())
    assert written == Counter((t, name, text if number is None else number) for (_, _, name), (t, number, text) in cells.items())


def test_made_up_files(spark, scratch):
    write_files(spark, scratch, FILES)
    check(spark, scratch, scratch, FILES, {i: -i for i in FILES})


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_given_uploads(spark, data_root, scratch, size):
    table = pd.read_parquet(f"{data_root}/{size}/upload_lines.parquet").sort_values(["upload_id", "line_no"])
    times = pd.read_parquet(f"{data_root}/{size}/upload_files.parquet").set_index("upload_id").uploaded_at
    check(spark, f"{data_root}/{size}", scratch, {i: list(part.line) for i, part in table.groupby("upload_id")}, times.to_dict())
