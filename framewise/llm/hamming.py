"""Exact nearest neighbours among binary codes by multi-index hashing.

Codes and queries are dealt into blocks, and every block of queries meets every
block of codes in one task.  There, a code is cut into segments and listed under
each segment's value.  If two codes differ in at most m(s+1)-1 bits, one of their
m segments differs in at most s.  So a query looks up its segments with 0 changed
bits, then 1, then 2, and is settled for the block as soon as its k-th verified
distance lies within what has been covered.  Only the nearest codes of each block
leave the task.  Equal codes are searched once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.sources.tables import staged

CODE_BITS = 64


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector of 64 numbers: a bit for each one above 0; null if it isn't such a vector."""

    def add(code: Column, i: Column) -> Column:
        return code.bitwiseOR(F.when(F.get(vector, i) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))

    code = F.aggregate(F.sequence(F.lit(0), F.lit(CODE_BITS - 1)), F.lit(0).cast("long"), add)
    return F.when((F.size(vector) == CODE_BITS) & ~F.exists(vector, lambda x: x.isNull()), code)


class SegmentIndex:
    """Codes listed under the values of their segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray, segments: int) -> None:
        self.codes, self.ids, self.segments = codes, ids, segments
        self.width = CODE_BITS // segments
        self.masks = [np.array([sum(1 << b for b in bits) for bits in combinations(range(self.width), n)]) for n in range(self.width + 1)]
        self.order, self.starts = [], []
        for i in range(segments):
            values = self.segment(codes, i)
            self.order.append(np.argsort(values, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << self.width))]))

    def segment(self, codes: np.ndarray, i: int) -> np.ndarray:
        return ((codes >> np.uint64(i * self.width)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def listed(self, i: int, values: np.ndarray) -> np.ndarray:
        """Places of the codes whose segment ``i`` has one of ``values``."""
        first = self.starts[i][values]
        counts = self.starts[i][values + 1] - first
        shift = np.repeat(first - np.cumsum(counts) + counts, counts)
        return self.order[i][shift + np.arange(len(shift))]

    def near(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of codes among which are the nearest that hold over ``k`` ids, if there are as many."""
        met = np.zeros(len(self.codes), bool)
        for radius, masks in enumerate(self.masks):
            for i in range(self.segments):
                met[self.listed(i, self.segment(query, i) ^ masks)] = True
            places = np.flatnonzero(met)
            distances = np.bitwise_count(self.codes[places] ^ query)
            covered = distances <= self.segments * (radius + 1) - 1
            if self.ids[places[covered]].sum() > k:
                return places[covered], distances[covered]
            if len(places) == len(self.codes):
                break
        return places, distances


def nearest_in_block(k: int, segments: int):
    """Function of a table of queries and a table of codes: the k + 1 nearest codes of each query."""

    def run(queries: pa.Table, codes: pa.Table) -> pa.Table:
        found = []
        if codes.num_rows:
            code, first_id, ids = (codes.column(c).to_numpy() for c in ("code", "first_id", "ids"))
            index = SegmentIndex(code.view(np.uint64), ids, segments)
            for query in queries.column("query").to_numpy():
                places, distances = index.near(query.view(np.uint64), k)
                best = np.lexsort((first_id[places], distances))[: k + 1]
                places = places[best]
                found.append((np.full(len(places), query), code[places], first_id[places], distances[best].astype(np.int32)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, t) for t in ("i8", "i8", "i8", "i4")]
        return pa.table(dict(zip(("query", "code", "first_id", "distance"), columns, strict=True)))

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int, segments: int = 4, block_codes: int = 1 << 13) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (id, code) to each row of ``queries`` (id, code).

    Returns query_id, rank (from 1), neighbour_id and distance in bits, nearest first
    and ties by smaller id.  A query's own id is no neighbour of it.  Rows with a
    null id or code are left out; repeated rows count once; with fewer than ``k``
    other ids, all are returned.  Blocks hold about ``block_codes`` distinct codes.
    """
    vectors = vectors.where("id is not null and code is not null").select("id", "code").distinct()
    queries = queries.where("id is not null and code is not null").select("id", "code").distinct()
    # No more than k + 1 ids of one code can matter to a query.
    by_id = Window.partitionBy("code").orderBy("id")
    members = staged(vectors.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1), "members")
    codes = members.groupBy("code").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("ids"))
    asked = queries.select(F.col("code").alias("query")).distinct()

    code_blocks, query_blocks = (1 + table.count() // block_codes for table in (codes, asked))
    code_block, query_block = F.pmod(F.xxhash64("code"), F.lit(code_blocks)), F.pmod(F.xxhash64("query"), F.lit(query_blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    dealt_codes = codes.select("*", code_block.alias("code_block"), every(query_blocks).alias("query_block"))
    dealt_queries = asked.select("*", query_block.alias("query_block"), every(code_blocks).alias("code_block"))
    blocks = ["code_block", "query_block"]
    met = dealt_queries.groupBy(*blocks).cogroup(dealt_codes.groupBy(*blocks))
    found = met.applyInArrow(nearest_in_block(k, segments), "query long, code long, first_id long, distance int")
    order = Window.partitionBy("query").orderBy("distance", "first_id")
    nearest = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)

    ranked = Window.partitionBy("query").orderBy("distance", "id")
    rows = nearest.select("query", "code", "distance").join(members.select("code", "id"), "code")
    rows = rows.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1)
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    pairs = asked.join(rows, "query").where("id <> query_id")
    final = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        pairs.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")
    )
