"""Near-duplicate documents by SimHash, found by hashing half-radius balls.

Two fingerprints that differ in at most r bits have a common neighbour within
r/2 bits of both.  So every distinct fingerprint emits all its variants within
half the radius, equal variants meet in a shuffle, and the fingerprints that
meet are verified.  A variant can only meet fingerprints of its own ball, so
no group exceeds the ball's size, and copies never multiply: they share one
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.components import connected_components
from framewise.llm.rows import with_own_ids
from framewise.sources.tables import staged

SEED = 42
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash: a bit is set if over half the shingles' XXH64 values have it."""
    from xxhash import xxh64_intdigest

    words = [] if text is None else text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), SEED)).astype(np.int64))
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLE_BLOCK):
        part = words[at : at + SHINGLE_BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False))
        values = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs`` (doc_id, text).

    Upper-case A-Z count as lower-case.  A text with fewer words than a shingle
    is one shingle; a null or wordless text has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def ball_masks(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` bits, as signed numbers."""
    bits = [1 << i for i in range(63)] + [-(1 << 63)]
    return [sum(c) for n in range(radius + 1) for c in combinations(bits, n)]


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``codes`` (fingerprint) at most ``max_bits`` apart.

    Within a ball, all fingerprints are linked to the smallest if they are near
    enough to it, else to the smallest that is.
    """
    half = (max_bits + 1) // 2
    variants = codes.select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in ball_masks(half)])).alias("mask"))
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    same = Window.partitionBy("variant")
    if max_bits % 2 == 0:  # any two members of a ball are within the radius
        pairs = variants.select("fingerprint", F.min("fingerprint").over(same).alias("other"))
    else:  # members can be one bit too far from each other: compare all within the bounded ball
        met = variants.select("fingerprint", F.collect_set("fingerprint").over(same).alias("others"))
        pairs = met.select("fingerprint", F.explode("others").alias("other"))
    pairs = pairs.where("fingerprint > other").select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included.  Null ids are ignored in that choice, so a component without
    any id has none.  Other columns of ``docs`` are ignored; an empty table gives an
    empty result.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    codes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = connected_components(near_links(codes, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = codes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest doc_id stays.

    One row stays too where rows repeat a doc_id or have none; a row with one is preferred.
    """
    rows = with_own_ids(docs)
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)
