"""Packing documents beside lexically similar ones, found by BM25.

Documents that share rare tokens are dealt into the same shard by weighted MinHash,
and every shard gets an inverted index of its own.  There, a document opens a
window; its nearest unused neighbours by BM25 fill it, best first.  The one that
doesn't fit whole is cut, and what is left of it opens the next window.  So every
window is full but the last of a task, which ends as windows of a power of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.packing import word_ids
from framewise.sources.tables import staged

#: BM25's usual saturation of repeated terms and weight of lengths.
K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 768
TEXTS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, topic long, ids binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def token_ranks(size: int, seed: int) -> np.ndarray:
    """Random numbers by token, smaller for later tokens: their merges are rarer."""
    draws = np.random.default_rng(seed).exponential(size=size)
    return (draws / np.arange(1, size + 1)).astype(np.float32)


def id_type(vocabulary: int) -> str:
    """The narrowest type for the ids of a vocabulary."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def tokenised(tokenizer_json: str, vocabulary: int, end_id: int, capacity: int):
    """mapInArrow function: (doc_id, text) -> full windows of long documents, and what is left with its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_json), end_id.to_bytes(4, "little")
        first, second, wide = token_ranks(vocabulary, 1), token_ranks(vocabulary, 2), id_type(vocabulary)
        names = [field.split(" ")[0] for field in TEXTS.split(", ")]
        types = [pa.int32(), *[pa.int64()] * 5, pa.binary()]
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                data = words.of_text(text or "") + end
                ids = np.frombuffer(data, "<u4")
                full = len(ids) - len(ids) % capacity
                rows += [(row, at, capacity, zlib.crc32(data[4 * at : 4 * (at + capacity)]), len(ids), None, None) for at in range(0, full, capacity)]
                if full < len(ids):
                    rest = ids[full:]
                    topic = int(rest[np.argmin(first[rest])]) << 32 | int(rest[np.argmin(second[rest])])
                    rows.append((row, full, len(rest), None, len(ids), topic, rest.astype(wide).tobytes()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(columns[0]), *columns[1:]], names)

    return run


class InvertedIndex:
    """BM25 over a shard of documents, given as arrays of token ids."""

    def __init__(self, documents: list[np.ndarray]) -> None:
        n = self.documents = len(documents)
        sizes = np.array([len(d) for d in documents])
        postings = np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), sizes)
        postings.sort()
        first = np.flatnonzero(np.concatenate([[True], postings[1:] != postings[:-1]]))
        times = np.diff(np.append(first, len(postings)))
        term, self.owner = np.divmod(postings[first], n)
        at = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
        self.terms, self.starts = term[at], at
        self.counts = np.diff(np.append(at, len(term)))
        # A term that over half of the documents have tells nothing: no weight.
        rarity = np.maximum(np.log((n - self.counts + 0.5) / (self.counts + 0.5)), 0)
        length = K1 * (1 - B + B * sizes / sizes.mean())
        self.weights = np.repeat(rarity, self.counts) * times * (K1 + 1) / (times + length[self.owner])
        self.tells = rarity > 0

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Score of every document for the distinct tokens of ``query``."""
        query = np.unique(query)
        term = np.minimum(np.searchsorted(self.terms, query), len(self.terms) - 1)
        term = term[(self.terms[term] == query) & self.tells[term]]
        counts = self.counts[term]
        postings = np.repeat(self.starts[term] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(self.owner[postings], self.weights[postings], self.documents)


class Windows:
    """Fills windows one after the other; pieces leave when their window is full."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.filled, self.query = 0, None
        self.open: list[tuple] = []
        self.done: list[tuple] = []

    def add(self, row: tuple, ids: np.ndarray) -> bool:
        """Places a document from where the window ends; whether that opened another window."""
        at, opened = 0, False
        while at < len(ids):
            if not self.open:
                self.query, opened = ids, True
            part = ids[at : at + self.capacity - self.filled]
            self.open.append((row, at, part, self.filled))
            at, self.filled = at + len(part), self.filled + len(part)
            if self.filled == self.capacity:
                self.close()
        return opened

    def close(self) -> None:
        for (doc_id, start, doc_tokens), at, part, offset in self.open:
            crc = zlib.crc32(part.astype("<u4").tobytes())
            self.done.append((doc_id, start + at, len(part), crc, doc_tokens, self.sequence, offset))
        self.sequence += 1
        self.open, self.filled = [], 0

    def finish(self) -> None:
        """Ends the open window as sequences whose lengths are powers of two."""
        pieces, left = self.open[::-1], self.filled
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            self.open, self.filled = [], 0
            while self.filled < size:
                row, at, part, _ = pieces.pop()
                taken, rest = np.split(part, [size - self.filled])
                self.open.append((row, at, taken, self.filled))
                self.filled += len(taken)
                if len(rest):
                    pieces.append((row, at + len(taken), rest, 0))
            self.close()


def fill_windows(capacity: int, wide: str):
    """mapInArrow function: documents shorter than a window, similar ones near each other -> their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(capacity, TaskContext.get().partitionId() << 40)

        def fill(rows: list[tuple], documents: list[np.ndarray]) -> None:
            index, unused = InvertedIndex(documents), np.ones(len(rows), bool)
            while unused.any():
                if windows.query is None:
                    best = np.flatnonzero(unused)[:1]
                else:
                    scores = np.where(unused, index.scores(windows.query), -1)
                    best = np.argsort(-scores, kind="stable")[: unused.sum()]
                for i in best.tolist():
                    unused[i] = False
                    if windows.add(rows[i], documents[i]):
                        break
                    if not windows.open:  # full to the last token: the next document opens a window
                        windows.query = None
                        break

        def placed() -> pa.RecordBatch:
            columns = zip(*windows.done, strict=True) if windows.done else [[]] * 7
            windows.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split(" ")[0] for f in PIECES.split(", ")])

        rows, documents = [], []
        for batch in batches:
            for *row, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids")), strict=True):
                rows.append(tuple(row))
                documents.append(np.frombuffer(ids, wide))
                if len(rows) == SHARD_DOCUMENTS:
                    fill(rows, documents)
                    rows, documents = [], []
                    yield placed()
        if rows:
            fill(rows, documents)
        windows.finish()
        yield placed()

    return run


def pack_with_neighbours(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text), with its place in a sequence of similar documents.

    Returns doc_id, start (the document's ids before the piece), length, ids_crc32,
    doc_tokens (the document's ids, ``end_id`` behind them included), sequence_id and
    offset.  Sequences hold ``capacity`` ids, or a smaller power of two at the end of a
    task, so none needs padding if ``capacity`` is a power of two.  A document of
    ``capacity`` ids or more fills sequences alone, and only what is left of it meets
    others.  A null text counts as empty; rows with repeated or null ids are packed
    like any others; other columns are ignored; an empty table gives an empty result.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocabulary = 1 + max(end_id, *tokenizer.get_vocab(with_added_tokens=True).values())
    texts = staged(docs.select("doc_id", "text").mapInArrow(tokenised(tokenizer.to_str(), vocabulary, end_id, capacity), TEXTS), "token-ids")
    alone = texts.where("ids is null").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    # Documents of one topic may be many: they are ordered by id behind it.
    order = ["topic", "doc_id", "start", "length", "ids"]
    short = texts.where("ids is not null").select("topic", "doc_id", "start", "length", "doc_tokens", "ids")
    near = short.repartitionByRange("topic", "doc_id").sortWithinPartitions(*order)
    return alone.unionByName(near.mapInArrow(fill_windows(capacity, id_type(vocabulary)), PIECES))
