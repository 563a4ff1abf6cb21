"""Best-fit packing of tokenised documents into fixed-length sequences.

The plan is made from the histogram of piece lengths, not from the documents:
best-fit decreasing places all pieces of one length at once, so planning takes
a number of steps bounded by the sequence length, whatever the corpus holds.
Each step gives a run of ranks within one length its sequences and offsets,
and every document piece then finds its place by its rank within its length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.sources.tables import staged

#: Memory for the ids of words that a Python worker keeps, and what an entry takes besides its bytes.
KNOWN_BYTES = 240 << 20
ENTRY_BYTES = 200
#: Printable ASCII without digits and apostrophes, and the accented letters of Latin-1, which need no normalising.
PLAIN = re.compile(r"[!-&(-/:-~À-ÖØ-öø-ÿ]*")
RUNS = re.compile(r"[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")
ACCENTED = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
RANK_BUCKET = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = ["length", "first_rank", "last_rank", "per_sequence", "first_sequence", "first_offset"]


class Known(dict):
    """A table that finds what it lacks."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        return self.find(key)


class WordIds:
    """Ids of texts as little-endian 32-bit bytes, put together from the ids of their words.

    The tokenizer splits at white space, so a text's ids are those of its
    space-separated parts in order.  Parts recur, and so do the pieces that the
    tokenizer's first steps make of them; both are kept, up to a bound.  Parts of
    ASCII or accented letters and signs are split here into runs of either, which
    saves those steps: the tokenizer must lower-case and split in that way too.  Texts that
    contain one of the tokenizer's added tokens go through the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer = tokenizer
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.model, self.normalizer, self.pre_tokenizer = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
        self.accented = {ord(c): self.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in ACCENTED}
        self.parts, self.pieces = Known(self.of_part), Known(self.of_piece)
        self.size = 0

    def keep(self, table: Known, key: str, ids: bytes) -> bytes:
        self.size += (len(key) if key.isascii() else 4 * len(key)) + len(ids) + ENTRY_BYTES
        if self.size > KNOWN_BYTES:
            self.parts.clear()
            self.pieces.clear()
            self.size = 0
        table[key] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join([i.to_bytes(4, "little") for i in ids])
        return b"".join(map(self.parts.__getitem__, text.replace("\n", " ").split(" ")))

    def of_part(self, part: str) -> bytes:
        if PLAIN.fullmatch(part):
            pieces = RUNS.findall(part.lower())
            if not part.isascii():
                pieces = [p.translate(self.accented) for p in pieces]
        else:
            lower = self.normalizer.normalize_str(part)
            pieces = [p for p, _ in self.pre_tokenizer.pre_tokenize_str(lower)]
        return self.keep(self.parts, part, b"".join([self.pieces[p] for p in pieces]))

    def of_piece(self, piece: str) -> bytes:
        return self.keep(self.pieces, piece, b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(piece)]))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The ids of words that this process has met, for all tasks that it runs."""
    return WordIds(tokenizer_json)


def cut_pieces(tokenizer_json: str, end_id: int, capacity: int):
    """mapInArrow function: (doc_id, text) -> one row per piece of at most ``capacity`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_json), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = words.of_text(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                row, piece, start, length, crc = zip(*rows, strict=True)
                columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32())]
                columns += [pa.array(c, pa.int64()) for c in (start, length, crc)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over (length, count): runs of ranks with their sequences and offsets.

    Sequences with the same fill are kept as one group.  A piece goes to the
    fullest sequence that still takes it; a group takes as many pieces of one
    length as fit before the next group is tried, which is what placing them
    one by one would do.
    """
    plan: list[tuple[int, ...]] = []
    groups: list[tuple[int, int, int]] = []  # (room left, first sequence, sequences), sorted
    next_sequence = 0
    for length in sorted((n for n, count in histogram.items() if count), reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(groups, (length, -1, -1))
            if at < len(groups):
                room, first, n = groups.pop(at)
            else:
                room, first, n = capacity, next_sequence, -(-left // (capacity // length))
                next_sequence += n
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, rank + full * each, each, first, capacity - room))
                insort(groups, (room - each * length, first, full))
                rank, left = rank + full * each, left - full * each
            if full < n:
                if left:  # fewer than fill one more sequence
                    plan.append((length, rank, rank + left, left, first + full, capacity - room))
                    insort(groups, (room - left * length, first + full, 1))
                    rank, left, full = rank + left, 0, full + 1
                if full < n:
                    insort(groups, (room, first + full, n - full))
    return plan


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text) with its sequence and its offset there.

    Every document ends with ``end_id``; only documents longer than
    ``capacity`` ids are cut.  Sequences are filled without gaps from offset 0.
    A null text counts as empty; rows with repeated or null ids are packed like
    any others; an empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    pieces = staged(docs.select("doc_id", "text").mapInArrow(cut_pieces(tokenizer_json, end_id, capacity), PIECES), "pieces")
    # At most `capacity` rows reach the planner.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = [dict(zip(PLAN, run, strict=True)) for run in plan_best_fit(histogram, capacity)]
    # As an Arrow table the plan needs no Python workers of its own.
    plan = spark.createDataFrame(pa.Table.from_pylist(runs, pa.schema([(name, pa.int64()) for name in PLAN])))

    # Rank within a length, without one task per length: hashed buckets are
    # ranked on their own and start where the earlier buckets end.
    buckets = 1 + sum(histogram.values()) // RANK_BUCKET
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        keyed.withColumn("within", F.row_number().over(within) - 1)
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("within"))
    )
    slot = F.col("rank") - F.col("first_rank")
    return (
        # The plan's size is bounded by the sequence length, not by the corpus.
        ranked.join(F.broadcast(plan), "length")
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + F.pmod(slot, F.col("per_sequence")) * F.col("length")).alias("offset"),
        )
    )
