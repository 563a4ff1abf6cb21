"""Suggested charts of uploaded CSV files, and the data behind each of them.

All files are parsed once.  Every chart of every file is computed from that one
table of records, so a dashboard can open without reading its file.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.operators.charts import box_by, box_within, histogram_by, histogram_within
from framewise.operators.correlation import mirrored_correlations
from framewise.sources import uploads as U
from framewise.sources.tables import staged

#: Files of at most so many records are dealt out whole; a task gets about TASK_RECORDS of them.
WHOLE_FILE_RECORDS = 20_000
TASK_RECORDS = 50_000
FIGURES = ["n", "whisker_lo", "q1", "median", "q3", "whisker_hi", "n_fliers"]
#: Columns of ``chart_data`` behind upload_id and suggestion, with their types.
DATA = {"column_name": "string", "by_column": "string", "category": "string", "figure": "string", "x": "double", "x_end": "double", "y": "double"}


def suggested_charts(types: DataFrame) -> DataFrame:
    """(upload_id, suggestion, columns): chart kinds suited to each file, from its ``column_types``.

    Numeric columns (numbers, or no value at all) suggest a histogram and a box
    plot; two or more of them a correlation heatmap and a scatter plot; text
    columns a bar chart; both kinds a box or violin plot by category.  Boolean
    columns take no part.
    """
    is_num = F.col("column_type").isin(U.BIGINT, U.DOUBLE)
    is_text = F.col("column_type") == U.STRING
    per = types.groupBy("upload_id").agg(
        F.array_sort(F.collect_list(F.when(is_num, F.struct("column_position", "column_name")))).alias("_n"),
        F.array_sort(F.collect_list(F.when(is_text, F.struct("column_position", "column_name")))).alias("_t"),
    )
    per = per.select(
        "upload_id",
        F.transform("_n", lambda s: s["column_name"]).alias("num"),
        F.transform("_t", lambda s: s["column_name"]).alias("txt"),
    )
    n, t = F.size("num"), F.size("txt")
    rules = F.array(
        F.struct(F.lit("histogram").alias("suggestion"), F.col("num").alias("columns"), (n > 0).alias("ok")),
        F.struct(F.lit("box").alias("suggestion"), F.col("num").alias("columns"), (n > 0).alias("ok")),
        F.struct(F.lit("correlation_heatmap").alias("suggestion"), F.col("num").alias("columns"), (n >= 2).alias("ok")),
        F.struct(F.lit("scatter").alias("suggestion"), F.col("num").alias("columns"), (n >= 2).alias("ok")),
        F.struct(F.lit("bar").alias("suggestion"), F.col("txt").alias("columns"), (t > 0).alias("ok")),
        F.struct(
            F.lit("box_or_violin_by_category").alias("suggestion"),
            F.concat(F.col("txt"), F.col("num")).alias("columns"),
            ((n > 0) & (t > 0)).alias("ok"),
        ),
    )
    out = per.select("upload_id", F.inline(rules)).where("ok")
    return out.select("upload_id", "suggestion", "columns")


def _rows(found: DataFrame, suggestion: str, **columns) -> DataFrame:
    """Chart data in common columns; those not given are NULL."""
    given = [columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in DATA.items()]
    return found.select("upload_id", F.lit(suggestion).alias("suggestion"), *given)


def _boxes(boxes: DataFrame) -> DataFrame:
    """One row per figure of each box."""
    figures = [F.struct(F.lit(f).alias("figure"), F.col(f).cast("double").alias("y")) for f in FIGURES]
    return boxes.select("*", F.inline(F.array(*figures)))


def _typed_records(parsed: DataFrame, types: DataFrame) -> DataFrame:
    """(upload_id, n_records, n_numeric, numbers, texts): each record's present numbers and texts with their columns."""
    numeric = lambda kind: kind.isin(U.BIGINT, U.DOUBLE)
    column = F.struct("column_position", "column_name", "column_type")
    files = types.groupBy("upload_id").agg(F.array_sort(F.collect_list(column)).alias("_columns"), F.max("n_rows").alias("n_records"))
    files = files.withColumn("n_numeric", F.size(F.filter("_columns", lambda c: numeric(c.column_type))))
    cells = F.filter(F.arrays_zip("_columns", "fields"), lambda c: ~U.is_missing_field(c.fields))
    of_kind = lambda kept: F.filter(cells, lambda c: kept(c["_columns"].column_type))
    number = lambda c: F.struct(c["_columns"].column_position.alias("position"), c["_columns"].column_name.alias("name"), c.fields.try_cast("double").alias("v"))
    text = lambda c: F.struct(c["_columns"].column_name.alias("name"), c.fields.alias("field"))
    return parsed.select("upload_id", "fields").join(files, "upload_id").select(
        "upload_id", "n_records", "n_numeric",
        F.transform(of_kind(numeric), number).alias("numbers"), F.transform(of_kind(lambda kind: kind == U.STRING), text).alias("texts"),
    )


def _drawn(records: DataFrame, histograms: Callable, boxes: Callable) -> DataFrame:
    """The data of every chart of ``records``, with the given ways to draw histograms and boxes by group."""
    keys = ["upload_id", "column_name"]
    name, y = F.col("column_name"), F.col("y")
    numbers = records.select("upload_id", F.explode("numbers").alias("a")).select("upload_id", F.col("a.name").alias("column_name"), "a.v")
    texts = records.select("upload_id", F.explode("texts").alias("t")).select("upload_id", F.col("t.name").alias("column_name"), "t.field")
    bars = texts.groupBy(*keys, "field").agg(F.count(F.lit(1)).alias("y"))

    pairs = records.select("upload_id", "n_numeric", "numbers", F.explode("numbers").alias("a")).select("upload_id", "n_numeric", "a", F.explode("numbers").alias("b"))
    pairs = pairs.where("n_numeric >= 2 and a.position <= b.position").select(
        "upload_id", F.col("a.name").alias("column_x"), F.col("b.name").alias("column_y"), F.col("a.v").alias("x"), F.col("b.v").alias("y")
    )
    points = pairs.where("column_x <> column_y").groupBy("upload_id", "column_x", "column_y", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    heat = mirrored_correlations(pairs, ["upload_id"])
    split = records.select("upload_id", "numbers", F.explode("texts").alias("t")).select("upload_id", "t", F.explode("numbers").alias("b"))
    split = split.select("upload_id", F.col("t.name").alias("by_column"), F.col("t.field").alias("category"), F.col("b.name").alias("column_name"), "b.v")
    by_category = _boxes(boxes(split, ["upload_id", "by_column", "category", "column_name"]))

    drawn = [
        _rows(histograms(numbers, keys), "histogram", column_name=name, x=F.col("bin_lo"), x_end=F.col("bin_hi"), y=F.col("n")),
        _rows(_boxes(boxes(numbers, keys)), "box", column_name=name, figure=F.col("figure"), y=y),
        _rows(heat, "correlation_heatmap", column_name=F.col("column_x"), by_column=F.col("column_y"), y=F.col("r")),
        _rows(points, "scatter", column_name=F.col("column_x"), by_column=F.col("column_y"), x=F.col("x"), x_end=y, y=F.col("n")),
        _rows(bars, "bar", column_name=name, category=F.col("field"), y=y),
        _rows(by_category, "box_or_violin_by_category", column_name=name, by_column=F.col("by_column"), category=F.col("category"), figure=F.col("figure"), y=y),
    ]
    return reduce(DataFrame.unionByName, drawn)


def _without_data(suggested: DataFrame, records: DataFrame) -> DataFrame:
    """A row of NULLs for each suggested chart that no record has a value for."""
    number, text = F.size("numbers") > 0, F.size("texts") > 0
    has = records.groupBy("upload_id").agg(
        F.bool_or(number).alias("number"), F.bool_or(text).alias("text"), F.bool_or(number & text).alias("both"),
        F.bool_or(F.size(F.array_distinct("numbers.name")) > 1).alias("pair"),
    )
    needed = {"scatter": "pair", "bar": "text", "box_or_violin_by_category": "both"}
    there = F.col("number")
    for suggestion, flag in needed.items():
        there = F.when(F.col("suggestion") == suggestion, F.col(flag)).otherwise(there)
    empty = suggested.join(has, "upload_id", "left").where(~F.coalesce(there, F.lit(False)))
    return empty.select("upload_id", "suggestion", *[F.lit(None).cast(kind).alias(c) for c, kind in DATA.items()])


def chart_data(lines: DataFrame) -> DataFrame:
    """One row per bin, figure, point or bar of every suggested chart of every file.

    Returns upload_id, suggestion and the columns of DATA, used like this:

    * histogram: bins of column_name from x to x_end with y values
    * box: ``figure`` of column_name is y (n, whiskers, quartiles, n_fliers)
    * correlation_heatmap: column_name and by_column correlate by y
    * scatter: y records have x in column_name and x_end in by_column
    * bar: y records have ``category`` in column_name
    * box_or_violin_by_category: ``figure`` of column_name where by_column has ``category``

    A suggested chart without any data, as of a file with a header only, has one row
    of NULLs.

    Files of at most WHOLE_FILE_RECORDS records are dealt out whole, so that all their
    charts are drawn where their records are; larger ones are spread over all tasks.
    """
    parsed = staged(U.records(lines), "upload-records")
    types = staged(U.column_types(U.cells_of(parsed), U.headers(lines)), "upload-types")
    records = staged(_typed_records(parsed, types), "typed-records")
    whole, large = (records.where(F.col("n_records") <= WHOLE_FILE_RECORDS), records.where(F.col("n_records") > WHOLE_FILE_RECORDS))
    tasks = 1 + whole.count() // TASK_RECORDS
    data = _drawn(whole.repartition(max(tasks, lines.sparkSession.sparkContext.defaultParallelism), "upload_id"), histogram_within, box_within)
    if not large.isEmpty():
        data = data.unionByName(_drawn(large, histogram_by, box_by))
    return data.unionByName(_without_data(suggested_charts(types), records))
