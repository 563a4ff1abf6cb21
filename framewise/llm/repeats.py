"""Removing passages that repeat across documents, found by fixed-block anchors.

Every run of 2b-1 words contains a whole block of b words, wherever blocks are
laid.  So each document's text is cut into non-overlapping blocks, and every
rolling window of block length in all documents is looked up among them.
Where a block recurs in another document, the match is extended to all longer
windows around it that recur too; together these cover the maximal repeats.

Most rolling windows recur nowhere.  A bitmap of fixed size, built from the
block hashes, drops those before the shuffle.  It can only let too much
through, never too little: the joins behind it decide.  For a corpus that fills
the bitmap, results stay the same and the shuffle grows to one row per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.llm.rows import with_own_ids
from framewise.llm.words import WordHasher, hashed_batches, run_hashes, text_batches

BITMAP_BITS = 22  # of the number of 64-bit cells: 32 MB
CELLS = "cell long, mask long"
REMOVED = "array<struct<first:int,last:int>>"


def _cells(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    one, low = np.uint64(1), np.uint64(63)
    mask = one << ((h >> np.uint64(BITMAP_BITS)) & low)
    mask |= one << ((h >> np.uint64(BITMAP_BITS + 6)) & low)
    mask |= one << ((h >> np.uint64(BITMAP_BITS + 12)) & low)
    return h & np.uint64((1 << BITMAP_BITS) - 1), mask


def _cell_rows(h: np.ndarray) -> pa.RecordBatch:
    """The bits that hashes set, as rows for ``bitmap_of``."""
    cell, mask = _cells(h)
    return pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(mask.view(np.int64))], ["cell", "mask"])


def bitmap_of(cells: DataFrame) -> np.ndarray:
    """Bitmap of the hashes behind ``cells`` (cell, mask): three bits in one cell for each hash.  Its size is fixed."""
    found = cells.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS, np.uint64)
    bitmap[found.column("cell").to_numpy()] = found.column("mask").to_numpy().view(np.uint64)
    return bitmap


def _held(bitmap: np.ndarray, h: np.ndarray) -> np.ndarray:
    cell, mask = _cells(h)
    return (bitmap[cell] & mask) == mask


def _runs(h: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, whether each lies in one document, and each word's row."""
    row = np.repeat(np.arange(len(counts)), counts)
    room = np.cumsum(counts)[row] - np.arange(len(h))
    runs = run_hashes(h, length)
    return runs, room[: len(runs)] >= length, row


def _rows(batch: pa.RecordBatch, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    ids = batch.column("doc_id").take(pa.array(row))
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], ["doc_id", *columns])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, at): starts of windows whose words also start somewhere in a document with a smaller doc_id.

    Every row of ``docs`` must have a doc_id of its own.
    """
    spark, block = docs.sparkSession, (window + 1) // 2
    texts = docs.select("doc_id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, h, first, counts in hashed_batches(batches):
            runs, whole, row = _runs(h, counts, block)
            laid = whole & ((np.arange(len(runs)) - first[row[: len(runs)]]) % block == 0)
            yield _cell_rows(runs[laid])

    # One Python step hashes the texts and makes the cells: each step in a task needs a worker, which keeps its memory.
    index = spark.sparkContext.broadcast(bitmap_of(texts.mapInArrow(blocks, CELLS)))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, h, first, counts in hashed_batches(batches):
            runs, whole, row = _runs(h, counts, block)
            row = row[: len(runs)]
            laid = (np.arange(len(runs)) - first[row]) % block == 0
            at = np.flatnonzero(whole & (laid | _held(index.value, runs)))
            yield _rows(batch, row[at], h=runs[at].view(np.int64), laid=laid[at])

    met = texts.mapInArrow(probes, "doc_id long, h long, laid boolean").groupBy("h")
    anchors = met.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bool_or("laid").alias("laid"))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _cell_rows(batch.column("h").to_numpy().view(np.uint64))

    recurring = anchors.where("laid and low < high").select("h")
    shared = spark.sparkContext.broadcast(bitmap_of(recurring.mapInArrow(cells, CELLS)))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, h, first, counts in hashed_batches(batches):
            anchor, whole, row = _runs(h, counts, block)
            hits = np.concatenate([[0], np.cumsum(whole & _held(shared.value, anchor))])
            runs, whole, _ = _runs(h, counts, window)
            n = len(runs)
            at = np.flatnonzero(whole & (hits[window - block + 1 :][:n] > hits[:n]))
            yield _rows(batch, row[at], h=runs[at].view(np.int64), at=(at - first[row[at]]).astype(np.int32))

    windows = texts.mapInArrow(extended, "doc_id long, h long, at int")
    earliest = windows.groupBy("h").agg(F.min("doc_id").alias("earliest"))
    return windows.join(earliest, "h").where("doc_id > earliest").select("doc_id", "at")


def cut_windows(schema: T.StructType, window: int):
    """mapInArrow function: cuts the words covered by the windows in ``starts`` out of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch, encoded in text_batches(batches):
            texts, words, removed, spans = [], [], [], []
            for data, starts in zip(encoded, batch.column("starts").to_pylist(), strict=True):
                begins, _ = hasher.bounds(np.frombuffer(data, np.uint8))
                words.append(len(begins))
                cuts: list[dict[str, int]] = []
                for at in sorted(starts or []):
                    if cuts and at <= cuts[-1]["last"] + 1:
                        cuts[-1]["last"] = at + window - 1
                    else:
                        cuts.append({"first": at, "last": at + window - 1})
                kept, begin = [], 0
                for cut in cuts:
                    kept.append(data[begin : begins[cut["first"]]])
                    begin = begins[cut["last"] + 1] if cut["last"] + 1 < len(begins) else len(data)
                texts.append(b"".join([*kept, data[begin:]]).decode() if cuts else None)
                removed.append(sum(c["last"] - c["first"] + 1 for c in cuts))
                spans.append(cuts)
            made = {"n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            made["removed"] = pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            cut_text = pa.array(texts, pa.string())
            made["text"] = pa.compute.coalesce(cut_text, batch.column("text").cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [made[f.name] if f.name in made else batch.column(f.name) for f in schema.fields], schema.names
            )

    return run


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, ...) without words that an earlier document already has in a repeated passage.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller doc_id.  The rest of the text keeps its white space.
    Adds ``n_words`` (before), ``n_removed`` and ``removed`` (the cut ranges of
    word positions), replacing columns of those names.  Null, empty and short texts
    stay as they are.  Of rows that share a doc_id, one after the other loses what
    those before it have; rows without a doc_id come last.  An empty table stays
    empty.  Runs of words are compared by 64-bit hashes.
    """
    rows = with_own_ids(docs.drop("n_words", "n_removed", "removed", "starts"))
    found = repeated_windows(rows.select(F.col("_row").alias("doc_id"), "text"), window)
    starts = found.groupBy(F.col("doc_id").alias("_row")).agg(F.collect_list("at").alias("starts"))
    kept = rows.join(starts, "_row", "left")
    out = kept.drop("_row", "starts").select(
        "*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast(REMOVED).alias("removed")
    ).schema
    return kept.mapInArrow(cut_windows(out, window), out)
