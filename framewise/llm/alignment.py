"""Aligning the tokens of two tokenizers, and how often their tokens meet in a corpus.

Both tokenizers cut a text's bytes into tokens.  Two tokens are linked where their
bytes overlap; where tokens of both end at one byte, a group ends.  A first pass
over the documents counts the linked pairs of token ids.  The distinct pairs get a
minimal perfect hash, so counts are plain vectors indexed by slot, added up in a
tree.  A second pass aligns the documents again and looks up each link's count.

Neither tokenizer joins tokens over a single space between two words, so a text is
the sequence of its parts between such spaces.  A task aligns each part once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.perfect_hash import HASH_VALUES, INDEX, PerfectHash, hash_bucket, spread
from framewise.llm.words import text_batches
from framewise.sources.tables import staged

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = re.compile(r"(?<=\S) (?=\S)").split

KNOWN_PARTS = 400_000
KNOWN_CHARS = 16_000_000
BUCKET_PAIRS = 4096
#: Pairs whose keys and counts a task holds at once: 128 MB.  More are looked up in further passes.
HELD_PAIRS = 1 << 23
SEGMENT = 1 << 16
FAN_IN = 32

STATS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
COUNTS = "segment int, vector int, counts binary"


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Token ids of many short texts by both tokenizers, and the bytes of each token."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        import sentencepiece
        import tiktoken

        described = json.loads(byte_level_json)
        added = {t["id"] for t in described["added_tokens"]}  # their strings in a text are ordinary text
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in described["model"]["vocab"].items() if i not in added}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of " " + part by both, and whether both give back the same bytes; ids are empty where not."""
        encode, a_bytes, b_bytes = self.a.encode_ordinary, self.a_bytes.__getitem__, self.b_bytes.__getitem__
        spaced = [" " + p for p in parts]
        a, b = [encode(p) for p in spaced], self.b.encode(parts, num_threads=1)
        same = np.ones(len(parts), bool)
        for i, part in enumerate(spaced):
            data = part.encode()
            if b"".join(map(b_bytes, b[i])) != data or b"".join(map(a_bytes, a[i])) != data:
                a[i], b[i], same[i] = [], [], False
        return a, b, same


class Aligner:
    """Alignments of parts of texts, each worked out when it is first seen."""

    def __init__(self, byte_level_json: str, piece_model: bytes, held: tuple[PerfectHash, np.ndarray, np.ndarray] | None = None) -> None:
        self.tokenizers = Tokenizers(byte_level_json, piece_model)
        self.a_sizes = np.array([len(t) for t in self.tokenizers.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.tokenizers.b_bytes])
        n_a, n_b = len(self.a_sizes), len(self.b_sizes)
        self.held = held
        if held is not None:  # ids that the corpus doesn't have are no links' best
            self.held = (*held[:2], np.pad(held[2], (0, n_b - len(held[2]))))
        self.signs = [f"{i}{end}" for n, ends in ((n_a, ",|"), (n_b, ",;\n")) for end in ends for i in range(n)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        self.stats = np.zeros((0, len(STATS)), np.int64)
        self.same = np.zeros(0, bool)
        self.pairs: list[np.ndarray] = []

    def full(self, parts: set[str]) -> bool:
        return bool(self.known) and (len(self.known) + len(parts) > KNOWN_PARTS or self.chars > KNOWN_CHARS)

    def learn(self, parts: set[str]) -> None:
        new = [p for p in parts if p not in self.known]
        if not new:
            return
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.chars += sum(map(len, new))
        a, b, same = self.tokenizers.encode(new)
        stats, pairs, groups = self.align(a, b)
        self.stats, self.same = np.concatenate([self.stats, stats]), np.concatenate([self.same, same])
        self.pairs.append(pairs)
        self.groups += groups

    def align(self, a: list[list[int]], b: list[list[int]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """STATS of each part, the linked pairs of all parts in order, and each part's groups as text."""
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b)))
        ends_a, ends_b = np.cumsum(self.a_sizes[ids_a]), np.cumsum(self.b_sizes[ids_b])
        part_a, part_b = np.repeat(np.arange(len(a)), n_a), np.repeat(np.arange(len(b)), n_b)
        # Token i of one side is linked to tokens first[i] to last[i] of the other.
        first = np.searchsorted(ends_b, ends_a - self.a_sizes[ids_a], side="right")
        n_links = np.searchsorted(ends_b, ends_a, side="left") - first + 1
        link_a = np.repeat(np.arange(len(ids_a)), n_links)
        link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(n_links) - n_links - first, n_links)
        pairs = ids_a[link_a] << 32 | ids_b[link_b]

        cut_a, cut_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        per_part = lambda part, weights=None: np.bincount(part, weights, len(a)).astype(np.int64)
        stats = np.zeros((len(a), len(STATS)), np.int64)
        stats[:, :4] = np.transpose([n_a, n_b, per_part(part_a[cut_a]), per_part(part_a[link_a])])
        if self.held is None:
            return stats, pairs, []

        table, counts, best = self.held
        slots = table.slots(pairs)
        found = np.where(slots >= 0, counts[slots], 0) if len(counts) else np.zeros(len(pairs), np.int64)
        ends = np.cumsum(stats[:, 3])
        for column, values in ((4, (slots >= 0) & (found == best[ids_b[link_b]])), (5, found)):
            total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            stats[:, column] = total[ends] - total[ends - stats[:, 3]]

        # Each id with the sign behind it: A's ids of a group, then B's.
        size_a, size_b = len(self.a_sizes), len(self.b_sizes)
        last_b = np.zeros(len(ids_b), bool)
        last_b[np.cumsum(n_b)[n_b > 0] - 1] = True
        signs = np.concatenate([ids_a + size_a * cut_a, 2 * size_a + ids_b + size_b * (cut_b * 1 + last_b)])
        group = np.concatenate([2 * (np.cumsum(cut_a) - cut_a), 2 * (np.cumsum(cut_b) - cut_b) + 1])
        text = "".join(map(self.signs.__getitem__, signs[np.argsort(group, kind="stable")].tolist()))
        texts = iter(text.split("\n"))
        return stats, pairs, [next(texts) if n else "" for n in n_b.tolist()]


def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[str]], set[str]]]:
    """Slices of rows with the parts of each text, none for an empty text, and all their different parts."""
    for batch, encoded in text_batches(batches):
        parts = [PARTS(t.decode()) if t else [] for t in encoded]
        yield batch, parts, set().union(*parts)


def count_pairs(byte_level_json: str, piece_model: bytes):
    """mapInArrow function: texts -> (hash, pair, n), the links of each pair of ids; a task may repeat a pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_json, piece_model)
        times = np.zeros(0, np.int64)

        def counted() -> Iterator[pa.RecordBatch]:
            pairs = np.concatenate([np.zeros(0, np.int64), *aligner.pairs])
            seen = np.repeat(times, aligner.stats[:, 3])
            pairs, seen = pairs[seen > 0], seen[seen > 0]
            if len(pairs):
                order = np.argsort(pairs)
                pairs, seen = pairs[order], seen[order]
                first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
                found = [spread(pairs[first]), pairs[first], np.add.reduceat(seen, first)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["hash", "pair", "n"])

        for _, texts, parts in parted(batches):
            if aligner.full(parts):
                yield from counted()
                aligner.forget()
                times = times[:0]
            aligner.learn(parts)
            times = np.concatenate([times, np.zeros(len(aligner.known) - len(times), np.int64)])
            for text in texts:
                codes = np.array(list(map(aligner.known.__getitem__, text)), np.int64)
                if aligner.same[codes].all():
                    np.add.at(times, codes, 1)
        yield from counted()

    return run


def dense_counts(table):
    """mapInArrow function: (pair, n) -> the task's counts by slot, in segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = table.value, None
        for batch in batches:
            if counts is None:
                counts = np.zeros(len(held.keys), np.int64)
            np.add.at(counts, held.slots(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        if counts is not None:
            for segment, at in enumerate(range(0, len(counts), SEGMENT)):
                vector = TaskContext.get().partitionId()
                columns = [pa.array([segment], pa.int32()), pa.array([vector], pa.int32()), pa.array([counts[at : at + SEGMENT].tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "vector", "counts"])

    return run


def add_vectors(vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v, np.int64) for v in vectors.column("counts").to_pylist())
    return pa.table([*(vectors.column(c)[:1] for c in ("segment", "vector")), pa.array([total.tobytes()])], ["segment", "vector", "counts"])


def tree_sum(found: DataFrame, table, vectors: int) -> np.ndarray:
    """Counts by slot over all rows of ``found`` (pair, n): one vector from each of ``vectors`` tasks, added in a tree."""
    dense = found.select("pair", "n").coalesce(vectors).mapInArrow(dense_counts(table), COUNTS)
    while vectors > 1:
        dense = dense.withColumn("vector", F.floor(F.col("vector") / FAN_IN).cast("int"))
        dense = dense.groupBy("segment", "vector").applyInArrow(add_vectors, COUNTS)
        vectors = -(-vectors // FAN_IN)
    # One row per segment of at most HELD_PAIRS slots.
    rows = sorted(dense.select("segment", "counts").collect())
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r.counts, np.int64) for r in rows)])


def look_up(byte_level_json: str, piece_model: bytes, held, best: np.ndarray):
    """mapInArrow function: (row, doc_id, text) -> STATS and the digest of the groups of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_json, piece_model, (*held.value, best))
        for batch, texts, parts in parted(batches):
            if aligner.full(parts):
                aligner.forget()
            aligner.learn(parts)
            stats, digests = np.zeros((len(texts), len(STATS)), np.int64), []
            for i, text in enumerate(texts):
                codes = list(map(aligner.known.__getitem__, text))
                if codes and aligner.same[codes].all():
                    stats[i] = aligner.stats.take(codes, axis=0).sum(axis=0)
                    digests.append(hashlib.sha256(";".join(map(aligner.groups.__getitem__, codes)).encode()).hexdigest())
                else:
                    digests.append("")
            columns = [batch.column("row"), batch.column("doc_id"), *map(pa.array, stats.T.copy()), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", *STATS, "groups_sha256"])

    return run


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how the tokens of two tokenizers lie to each other.

    Token A comes from a byte-level vocabulary (a tokenizer's JSON file), token B
    from a sentencepiece model; both see the text behind one space.  Returns doc_id,
    n_a and n_b tokens, n_groups, n_links, n_best (links whose pair of ids is the
    commonest in the corpus for its B id, ties included), count_sum (corpus-wide
    counts of the links' pairs, added up) and groups_sha256, the digest of the ids by
    group, written ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts whose
    tokens don't give back their bytes, have no tokens: zeros and an empty digest;
    they don't count in the corpus either.  Rows with repeated or null ids count like
    any others, other columns are ignored, and an empty table gives an empty result.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level_json = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = staged(texts.mapInArrow(count_pairs(byte_level_json, piece_model), "hash int, pair long, n long"), "pairs")
    distinct = staged(found.select("hash", "pair").distinct(), "distinct-pairs")
    rows, pairs = found.count(), distinct.count()
    buckets = min(HASH_VALUES, 1 + pairs // BUCKET_PAIRS)
    bucket = F.pmod("hash", F.lit(buckets))
    index = staged(distinct.select(bucket.alias("bucket"), "pair").groupBy("bucket").applyInArrow(hash_bucket, INDEX), "pair-index")

    held, best = [], np.zeros(0, np.int64)
    slab = max(1, buckets * held_pairs // max(pairs, 1))
    for first in range(0, buckets, slab):
        last = min(first + slab, buckets) - 1
        table = PerfectHash(index.where(F.col("bucket").between(first, last)).toArrow(), first, last, buckets)
        # No more vectors than hold as many numbers as there are rows to add.
        counts = tree_sum(found.where(bucket.between(first, last)), context.broadcast(table), 1 + rows // max(pairs, 1))
        ids = table.keys & 0xFFFFFFFF
        best = np.pad(best, (0, max(0, 1 + int(ids.max(initial=-1)) - len(best))))
        np.maximum.at(best, ids, counts)
        held.append(context.broadcast((table, counts)))

    schema = ", ".join(["row long", "doc_id long", *(f"{s} long" for s in STATS), "groups_sha256 string"])
    if len(held) > 1:
        texts = staged(texts, "numbered-texts")  # all passes must see the same row numbers
    parts = [texts.mapInArrow(look_up(byte_level_json, piece_model, part, best), schema) for part in held]
    if len(parts) == 1:
        return parts[0].drop("row")
    passes = parts[0]
    for part in parts[1:]:
        passes = passes.unionByName(part)
    added = ["n_best", "count_sum"]
    same = [F.first(c).alias(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")]
    return passes.groupBy("row").agg(*same, *[F.sum(c).alias(c) for c in added]).select("doc_id", *STATS, "groups_sha256")
