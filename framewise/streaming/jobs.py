"""Structured Streaming jobs that keep profiles and cleaned outputs up to date.

Every job takes a streaming DataFrame (for example ``spark.readStream`` over a
folder where export files arrive) and a state folder.  Inside the folder:

* ``checkpoint/`` is the query's checkpoint: source offsets, commit log and
  the state store of any stateful operator.  A stopped job restarts from it.
* ``<output>/batch_id=N/`` holds what micro-batch N produced.  A batch that is
  replayed after a failure overwrites its own folder, so nothing is counted
  twice and nothing is lost.

Stateful aggregations (counts per value, per respondent or per row content,
running moments) live in Spark's state store, partitioned by key across the
cluster.  ``run_until_caught_up`` processes everything available and stops;
``start`` keeps the query running.

Jobs that follow file order rely on the stream delivering rows in row_no order
across batches, in batches of any size; rows inside a batch may come in any
order.

State that grows with the data (the per-content keys of de-duplication, the
per-respondent counts) belongs in the RocksDB state store on a cluster:
set ``spark.sql.streaming.stateStore.providerClass`` to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``
before the first start of a checkpoint.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.columns import col, is_missing, present_double, round_half_even
from framewise.functions.quantiles import exact_quantiles
from framewise.operators.impute import impute_ffill
from framewise.sources import uploads as U


def _batch_path(state_dir: str, output: str, batch_id: int) -> str:
    return f"{state_dir}/{output}/batch_id={batch_id}"


def _write_batch(df: DataFrame, state_dir: str, output: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(state_dir, output, batch_id))


def _read_outputs(spark: SparkSession, state_dir: str, output: str, schema: str) -> DataFrame:
    """All batch outputs of one kind (empty with ``schema`` before the first batch)."""
    path = f"{state_dir}/{output}"
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


def _latest_snapshot(spark: SparkSession, state_dir: str, output: str, schema: str, before: int | None = None) -> DataFrame:
    """The output of the latest batch, or of the latest one before batch ``before``.

    Snapshots rewrite the whole result, so only that batch's folder is read.  It is
    found by its number; earlier folders are listed only if that one is missing.
    """
    if before:
        try:
            return spark.read.parquet(f"{state_dir}/{output}/batch_id={before - 1}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    batches = _read_outputs(spark, state_dir, output, schema)
    ids = {int(found[1]) for file in batches.inputFiles() if (found := re.search(r"/batch_id=(\d+)/", file))}
    last = max((i for i in ids if before is None or i < before), default=-1)
    return batches.where(F.col("batch_id") == last).drop("batch_id")


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], state_dir: str, output_mode: str = "append",
          trigger: dict | None = None, name: str | None = None):
    """Start ``stream`` with a foreachBatch ``handler`` and a checkpoint under ``state_dir``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def run_until_caught_up(stream: DataFrame, handler, state_dir: str, output_mode: str = "append") -> None:
    """Process everything available now (in as many batches as the source allows), then stop."""
    query = start(stream, handler, state_dir, output_mode, trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ missing values

def missing_report_stream(stream: DataFrame, state_dir: str) -> None:
    """Keep running missing counts of every column (one stateful global aggregate)."""
    names = stream.columns
    counts = stream.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(is_missing(stream, c).cast("long")).alias(f"m{i}") for i, c in enumerate(names)],
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, state_dir, "counts", batch_id)

    run_until_caught_up(counts, handle, state_dir, output_mode="complete")


def missing_report_result(spark: SparkSession, state_dir: str, columns: Sequence[str]) -> DataFrame:
    """(column_name, n_missing, pct_missing) after the latest batch."""
    schema = "_rows long, " + ", ".join(f"m{i} long" for i in range(len(columns)))
    snap = _latest_snapshot(spark, state_dir, "counts", schema)
    rows = [F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("long").alias("n_missing")) for i, c in enumerate(columns)]
    out = snap.select("_rows", F.inline(F.array(*rows)))
    return out.select("column_name", "n_missing", round_half_even(F.try_divide(F.col("n_missing") * 100.0, F.col("_rows")), 2).alias("pct_missing"))


# ------------------------------------------------------------------ value shares

def value_shares_stream(stream: DataFrame, column: str, state_dir: str) -> None:
    """Keep running counts per present value (state: one row per value)."""
    counts = stream.where(col(column).isNotNull()).groupBy(col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, state_dir, "counts", batch_id)

    run_until_caught_up(counts, handle, state_dir, output_mode="complete")


def value_shares_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """(value, n, pct) after the latest batch."""
    snap = _latest_snapshot(spark, state_dir, "counts", "value string, n long")
    total = snap.agg(F.sum("n").alias("_t"))
    out = snap.crossJoin(F.broadcast(total))
    return out.select("value", "n", round_half_even(F.col("n") * 100.0 / F.col("_t"), 1).alias("pct")).orderBy(F.desc("n"), "value")


# ------------------------------------------------------------------ repeated keys

def duplicate_summary_stream(stream: DataFrame, key: str, order_by: str, state_dir: str) -> None:
    """Keep a running count per key in the state store; log the keys each batch touched."""
    per_key = stream.groupBy(col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, state_dir, "key_counts", batch_id)

    run_until_caught_up(per_key, handle, state_dir, output_mode="update")


def duplicate_summary_result(spark: SparkSession, state_dir: str, key_type: str = "bigint") -> DataFrame:
    """(total_duplicates, unique_rows, pct_duplicates) over everything received.

    Counts only grow, so each key's current count is its largest logged count.
    """
    log = _read_outputs(spark, state_dir, "key_counts", f"key {key_type}, n long")
    current = log.groupBy("key").agg(F.max("n").alias("n"))
    s = current.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("total_duplicates"),
        F.count_if(F.col("n") == 1).cast("long").alias("unique_rows"),
    )
    pct = F.rint(F.try_divide(F.col("total_duplicates") * 1000.0, F.col("total_duplicates") + F.col("unique_rows"))) / 10.0
    return s.select("total_duplicates", "unique_rows", pct.alias("pct_duplicates"))


# ------------------------------------------------------------------ numeric profile

MOMENTS = "column_name string, n long, mean double, m2 double"
SAMPLE_STD = "CASE WHEN n > 1 THEN sqrt(m2 / (n - 1)) END"


def _add_moments(values: DataFrame, state_dir: str, batch_id: int) -> None:
    """Write count, mean and squared deviations per column_name after adding a batch's values ``v``."""
    earlier = _latest_snapshot(values.sparkSession, state_dir, "moments", MOMENTS, before=batch_id)
    added = values.groupBy("column_name").agg(
        F.count("v").alias("_n"), F.avg("v").alias("_mean"), (F.var_pop("v") * F.count("v")).alias("_m2")
    )
    both = earlier.join(added, "column_name", "full").fillna(0)
    n, shift = F.col("n") + F.col("_n"), F.col("_mean") - F.col("mean")
    merged = both.select(
        "column_name",
        n.alias("n"),
        (F.col("mean") + shift * (F.col("_n") / n)).alias("mean"),
        (F.col("m2") + F.col("_m2") + shift * shift * F.col("n") * (F.col("_n") / n)).alias("m2"),
    )
    _write_batch(merged, state_dir, "moments", batch_id)


def numeric_profile_stream(stream: DataFrame, columns: Sequence[str], state_dir: str) -> None:
    """Running moments per column, and a log of present values for exact medians, both after every batch."""
    columns = list(columns)
    pairs = [F.struct(F.lit(c).alias("column_name"), present_double(stream, c).alias("v")) for c in columns]
    long = stream.select(F.inline(F.array(*pairs))).where(F.col("v").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        values = batch.persist()
        _write_batch(values, state_dir, "values", batch_id)
        _add_moments(values, state_dir, batch_id)
        values.unpersist()

    run_until_caught_up(long, handle, state_dir)


def numeric_profile_result(spark: SparkSession, state_dir: str, columns: Sequence[str]) -> DataFrame:
    """(column_name, n, mean, median, std) over everything received."""
    moments = _latest_snapshot(spark, state_dir, "moments", MOMENTS).withColumn("std", F.expr(SAMPLE_STD))
    values = _read_outputs(spark, state_dir, "values", "column_name string, v double")
    med = exact_quantiles(values, ["column_name"], "v", [("median", 0.5)]).drop("n")
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    out = names.join(moments, "column_name", "left").join(med, "column_name", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.orderBy(order).select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "median", "std")


# ------------------------------------------------------------------ forward fill

def ffill_stream(stream: DataFrame, order_by: str, columns: Sequence[str], state_dir: str) -> None:
    """Forward-fill gaps across batches.

    Each batch is filled with the distributed batch fill, then its leading gaps
    take the carry: the last present value of each column over all earlier
    batches, kept as a one-row table per batch.  Filled rows and the new carry
    are written under the batch id.
    """
    columns = list(columns)
    schema = ", ".join(f"`{c}` double" for c in columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(col(order_by), *[present_double(batch, c).alias(c) for c in columns]).persist()
        carry = _latest_snapshot(spark, state_dir, "carry", schema, before=batch_id)
        prev = carry.select(*[col(c).alias(f"_p{i}") for i, c in enumerate(columns)])
        filled = impute_ffill(rows, order_by, columns)
        prev_row = prev.agg(*[F.max(f"_p{i}").alias(f"_p{i}") for i in range(len(columns))])
        out = filled.crossJoin(F.broadcast(prev_row)).select(
            col(order_by), *[F.coalesce(col(c), F.col(f"_p{i}")).alias(c) for i, c in enumerate(columns)]
        )
        _write_batch(out, state_dir, "filled", batch_id)
        edge = rows.agg(*[F.max_by(col(c), F.when(col(c).isNotNull(), col(order_by))).alias(c) for c in columns])
        carry = edge.crossJoin(prev_row).select(*[F.coalesce(col(c), F.col(f"_p{i}")).alias(c) for i, c in enumerate(columns)])
        _write_batch(carry, state_dir, "carry", batch_id)
        rows.unpersist()

    run_until_caught_up(stream, handle, state_dir)


def ffill_result(spark: SparkSession, state_dir: str, order_by: str, columns: Sequence[str]) -> DataFrame:
    schema = f"`{order_by}` bigint, " + ", ".join(f"`{c}` double" for c in columns)
    return _read_outputs(spark, state_dir, "filled", schema).drop("batch_id")


# ------------------------------------------------------------------ de-duplication

def dedupe_stream(stream: DataFrame, order_by: str, state_dir: str) -> None:
    """Pass on only the first copy of each row content (all columns but ``order_by``).

    The state store keeps, per content, its first row and its smallest and largest ``order_by``.
    A batch's new contents are those whose smallest ``order_by`` is beyond every
    row of earlier batches (the high-water mark logged per batch).
    """
    keys = [c for c in stream.columns if c != order_by]
    state = stream.groupBy(*[col(k) for k in keys]).agg(
        F.min(col(order_by)).alias("_first"),
        F.max(col(order_by)).alias("_last"),
        F.min_by(F.struct(*[col(c) for c in stream.columns]), col(order_by)).alias("_row"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = _latest_snapshot(spark, state_dir, "high_water", "mark bigint", before=batch_id)
        mark = marks.agg(F.max("mark").alias("_mark"))
        touched = batch.crossJoin(F.broadcast(mark)).persist()
        new = touched.where(F.col("_mark").isNull() | (F.col("_first") > F.col("_mark")))
        _write_batch(new.select("_row.*"), state_dir, "kept", batch_id)
        hw = touched.agg(F.greatest(F.max("_last"), F.max("_mark")).alias("mark"))
        _write_batch(hw, state_dir, "high_water", batch_id)
        touched.unpersist()

    run_until_caught_up(state, handle, state_dir, output_mode="update")


def dedupe_result(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    return _read_outputs(spark, state_dir, "kept", schema).drop("batch_id")


# ------------------------------------------------------------------ outlier flags

def outlier_flags_stream(stream: DataFrame, column: str, order_by: str, state_dir: str) -> None:
    """Log each reading and keep running mean and std; flags are judged against the latest statistics."""
    x = present_double(stream, column)
    readings = stream.select(col(order_by).alias("row_no"), x.alias("value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        _write_batch(rows, state_dir, "values", batch_id)
        present = rows.where("value is not null")
        _add_moments(present.select(F.lit(column).alias("column_name"), F.col("value").alias("v")), state_dir, batch_id)
        rows.unpersist()

    run_until_caught_up(readings, handle, state_dir)


def outlier_flags_result(spark: SparkSession, state_dir: str, threshold: float = 3.0) -> DataFrame:
    latest = _latest_snapshot(spark, state_dir, "moments", MOMENTS)
    moments = latest.agg(F.max("mean").alias("mean"), F.max(F.expr(SAMPLE_STD)).alias("std"))
    values = _read_outputs(spark, state_dir, "values", "row_no bigint, value double").drop("batch_id")
    flag = F.coalesce(F.abs(F.try_divide(F.col("value") - F.col("mean"), F.col("std"))) > threshold, F.lit(False))
    return values.crossJoin(F.broadcast(moments)).select("row_no", "value", flag.alias("is_outlier"))


# ------------------------------------------------------------------ CSV uploads

def csv_ingest_stream(files: DataFrame, lines: DataFrame, state_dir: str) -> None:
    """Type every newly arrived upload and record its inferred schema.

    ``files`` streams upload records (upload_id, ...); a re-sent upload_id is
    dropped by the state store.  Each batch joins its uploads with the static
    ``lines`` table, writes the typed cells partitioned by upload and the
    per-column schema under the batch id.
    """
    arrivals = files.select("upload_id").dropDuplicates(["upload_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = lines.join(batch.select("upload_id"), "upload_id", "left_semi")
        cells = U.cells(mine)
        types = U.column_types(cells, U.headers(mine)).persist()
        _write_batch(types, state_dir, "schemas", batch_id)
        typed = U.typed_cells(cells, types)
        typed.write.mode("overwrite").partitionBy("upload_id").parquet(_batch_path(state_dir, "typed", batch_id))
        types.unpersist()

    run_until_caught_up(arrivals, handle, state_dir)


def csv_ingest_result(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = "upload_id bigint, column_position int, column_name string, column_type string, n_rows bigint, n_missing bigint, n_present bigint"
    out = _read_outputs(spark, state_dir, "schemas", schema)
    return out.select("upload_id", "column_position", "column_name", "column_type", "n_rows", "n_missing").orderBy(
        "upload_id", "column_position"
    )
