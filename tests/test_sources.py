import glob
import os

import pytest

from framewise.sources import sinks
from framewise.sources.csv_files import read_csv_inferred
from framewise.sources.sinks import read_csv_export, read_json_lines, write_csv, write_json_lines
from framewise.sources.uploads import split_fields

MESSY = 'id,unit.price,flag,ship date,note,code\n1,1.5,True,2024-01-01,"a ""q"", b",1d\nNA,2.5,False,2024-01-02,None,2F\n3,,True,2024-01-03, padded ,3d\n'


def test_read_csv_inferred(spark, scratch):
    path = os.path.join(scratch, "messy.csv")
    with open(path, "w") as fh:
        fh.write(MESSY)
    df = read_csv_inferred(spark, path)
    assert [t for _, t in df.dtypes] == ["bigint", "double", "boolean", "string", "string", "string"]
    rows = df.orderBy("ship date").collect()
    assert [r["id"] for r in rows] == [1, None, 3]
    assert [r["unit.price"] for r in rows] == [1.5, 2.5, None]
    assert [r["note"] for r in rows] == ['a "q", b', None, " padded "]
    assert [r["flag"] for r in rows] == [True, False, True]


def test_csv_and_json_round_trip_keep_text_and_nulls(spark, scratch):
    # made-up rows with awkward text: quotes, commas, line breaks, padding, accents, emoji
    rows = [
        (1, None, float("nan")),
        (2, "", 1.5),
        (3, " pad ", None),
        (4, 'a "q", b\nline2\r\nx', -0.0),
        (5, "Quai Émile \U0001F600", 2.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, s string, d double")
    back = read_csv_export(spark, write_csv(df, os.path.join(scratch, "csv")), df.schema)
    got = {r["id"]: r for r in back.collect()}
    assert [got[i]["s"] for i in range(1, 6)] == [r[1] for r in rows]
    header_lines = [open(f).readline() for f in glob.glob(os.path.join(scratch, "csv", "*.csv"))]
    assert all(h == "id,s,d\n" for h in header_lines)
    jback = read_json_lines(spark, write_json_lines(df, os.path.join(scratch, "json")), df.schema)
    got = {r["id"]: r for r in jback.collect()}
    assert [got[i]["s"] for i in range(1, 6)] == [r[1] for r in rows]
    text = "".join(open(f).read() for f in glob.glob(os.path.join(scratch, "json", "*.json")))
    assert '"s":null' in text


def test_csv_export_is_cut_into_files_of_a_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "RECORDS_PER_FILE", 10, raising=False)
    df = spark.range(35).selectExpr("id", "concat('line\\nbreak ', id) AS note").coalesce(1)
    path = write_csv(df, os.path.join(scratch, "csv"))
    sizes = [spark.read.options(header=True, multiLine=True).csv(f).count() for f in glob.glob(f"{path}/*.csv")]
    assert sorted(sizes) == [5, 10, 10, 10]
    assert sorted(read_csv_export(spark, path, df.schema).collect()) == sorted(df.collect())


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("a,,c,", ["a", "", "c", ""]),
        (",a", ["", "a"]),
        (",,", ["", "", ""]),
        ('"x, y","say ""hi""",z', ["x, y", 'say "hi"', "z"]),
        ('"multi\nline",2', ["multi\nline", "2"]),
        ('"  padded  ",NA', ["  padded  ", "NA"]),
    ],
)
def test_split_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields(df["line"])).collect()[0][0] == fields
