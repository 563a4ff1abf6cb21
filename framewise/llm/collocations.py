"""Phrases whose words belong together, mined from a parse of the corpus into shared chunks.

A text is cut into chunks wherever the hash of a few consecutive words says so, so
equal passages give equal chunks wherever they stand.  Neighbouring chunks overlap
by those words; a phrase belongs to the chunk that owns its first word, so it
counts once.  The distinct chunks and their frequencies form a dictionary: what
copies repeat is counted in one chunk, weighted.

Phrases are counted in two steps.  Sums over phrase hashes, which can only be too
high, tell which shorter phrases may be frequent; then only phrases made of such are
counted by their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.bitmaps import bitmap_of, held
from framewise.llm.words import WordHasher, mix, run_hashes, text_batches
from framewise.sources.tables import staged

#: Characters between which words of one phrase can't stand, and white space between words.
STOPS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
STOP = 0x0A

#: A chunk has so many words on average, and those it shares with the next.
CHUNK_WORDS = 16
HELD_HASHES = 1 << 21
TOP_BUCKETS = 64


def plain_bytes() -> np.ndarray:
    """Every byte as it counts: A-Z lower-case, one byte for all stops, one for all spaces."""
    plain = np.arange(256, dtype=np.uint8)
    plain[0x41:0x5B] += 0x20
    plain[list(STOPS)], plain[list(SPACES)] = STOP, 0x20
    return plain


class Words:
    """Words of a batch of texts that have plain bytes, with their hashes."""

    def __init__(self, hasher: WordHasher, data: np.ndarray, sizes: list[int]) -> None:
        self.data = data
        self.starts, self.ends = hasher.bounds(data)
        self.hashes = hasher.hashes(data, self.starts, self.ends)
        first = np.searchsorted(self.starts, np.cumsum([0, *(n + 1 for n in sizes)]))
        self.first, self.counts = first[:-1], np.diff(first)
        self.row = np.repeat(np.arange(len(sizes)), self.counts)


def chunks(words_shared: int):
    """mapInArrow function: (lang, text) -> chunks; the first ``n_words`` words of a chunk are its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, plain = WordHasher(), plain_bytes()
        for batch, encoded in text_batches(batches):
            data = plain[np.frombuffer(b"\n".join(encoded), np.uint8)]
            words = Words(hasher, data, [len(t) for t in encoded])
            n = len(words.row)
            begins = np.zeros(n, bool)
            begins[words.first[words.counts > 0]] = True
            opens = begins.copy()
            trigger = run_hashes(words.hashes, words_shared)
            whole = words.row[: len(trigger)] == words.row[n - len(trigger) :]
            opens[: len(trigger)] |= whole & (trigger % np.uint64(CHUNK_WORDS) == 0)
            at = np.flatnonzero(opens)
            after = np.append(at[1:], n)[: len(at)]
            ends_text = np.append(begins, True)[after]
            final = np.where(ends_text, after - 1, after + words_shared - 1)
            raw = data.tobytes()
            found = [raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[final].tolist(), strict=True)]
            columns = [batch.column("lang").take(pa.array(words.row[at])), pa.array(found, pa.binary()), pa.array((after - at).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "n_words"])

    return run


class Phrases:
    """Hashes of a batch of chunks' phrases, by number of words, with the language mixed in."""

    def __init__(self, hasher: WordHasher, batch: pa.RecordBatch, encoded: list[bytes], max_words: int) -> None:
        self.words = words = Words(hasher, np.frombuffer(b"\n".join(encoded), np.uint8), [len(t) for t in encoded])
        langs = batch.column("lang").dictionary_encode()
        salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
        salt = np.array(salts, np.uint64)[langs.indices.to_numpy()][words.row]
        own = np.arange(len(words.row)) - words.first[words.row] < batch.column("n_words").to_numpy()[words.row]
        # Words between which no stop lies; chunks are joined by stops.
        part = np.cumsum(words.data == STOP)[words.starts]
        self.hashes, self.own = [], []
        for k in range(1, max_words + 1):
            run = run_hashes(words.hashes, k)
            together = part[: len(run)] == part[len(part) - len(run) :]
            self.hashes.append(mix(run, salt[: len(run)] + np.uint64(k)))
            self.hashes[-1][~together] = 0
            self.own.append(own[: len(run)] & together)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each stands first, and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], order[first], np.add.reduceat(weights[order], first) if len(keys) else weights[:0]


def hashed_counts(max_words: int):
    """mapInArrow function: chunks -> (h, n) for the phrases of up to ``max_words`` words; hashes may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keys, weights, size = WordHasher(), [], [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            h, _, n = summed(np.concatenate(keys), np.concatenate(weights))
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["h", "n"])

        for batch, encoded in text_batches(batches, "chunk"):
            phrases = Phrases(hasher, batch, encoded, max_words)
            times = batch.column("times").to_numpy()[phrases.words.row]
            for h, own in zip(phrases.hashes, phrases.own, strict=True):
                keys.append(h[own])
                weights.append(times[: len(own)][own])
                size += len(keys[-1])
            if size > HELD_HASHES:
                yield from counted()
                keys, weights, size = [], [], 0
        if keys:
            yield from counted()

    return run


def frequent_phrases(frequent, max_words: int):
    """mapInArrow function: chunks -> (lang, phrase, words, n) for phrases whose parts may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch, encoded in text_batches(batches, "chunk"):
            phrases = Phrases(hasher, batch, encoded, max_words)
            words, raw = phrases.words, phrases.words.data.tobytes()
            times = batch.column("times").to_numpy()[words.row]
            passed = np.zeros(0, bool)
            for k, (h, own) in enumerate(zip(phrases.hashes, phrases.own, strict=True), 1):
                if k < max_words or k == 1:
                    passed = held(frequent.value, h)
                else:  # a phrase is as frequent as its parts at most
                    passed = passed[:-1] & passed[1:]
                at = np.flatnonzero(own & passed[: len(own)])
                _, first, n = summed(h[at], times[at])
                at = at[first]
                found = [raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at + k - 1].tolist(), strict=True)]
                if k > 1:
                    found = [b" ".join(p.split()) if b"  " in p else p for p in found]
                columns = [batch.column("lang").take(pa.array(words.row[at])), pa.array(found, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(at), k, np.int32)), pa.array(n)], ["lang", "phrase", "words", "n"])

    return run


def part_of(phrase: Column, first: Column, last: Column) -> Column:
    """Words ``first`` to ``last`` (from 1) of a phrase."""
    return F.array_join(F.slice(F.split(phrase, " "), first, last - first + 1), " ")


def scored(counts: DataFrame, totals: DataFrame, longer_percent: int) -> DataFrame:
    """Candidates of ``counts`` (lang, phrase, words, a) with the lowest score of their cuts."""
    phrases = counts.where("words > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.select("lang", "phrase", "words", "a", cut)
    cuts = cuts.withColumns({"left": part_of(F.col("phrase"), F.lit(1), F.col("cut")), "right": part_of(F.col("phrase"), F.col("cut") + 1, F.col("words"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    # Exact beyond 64 bits: counts below 10**15 give products below 10**36.
    square, product = (f"cast({x} as decimal(15,0)) * cast({y} as decimal(15,0))" for x, y in ("aa", "lr"))
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * ({square})) div ({product})")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    best = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    # Every phrase inside a longer one, with the count of the most frequent such.
    size = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    inner = phrases.where("words > 2").select("lang", "phrase", "words", F.col("a").alias("longer"), size)
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.withColumn("phrase", part_of(F.col("phrase"), F.col("first"), F.col("first") + F.col("size") - 1))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {longer_percent} * a")
    return kept.join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, top: int = 2000, longer_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of every language in ``docs`` (text, lang).

    Returns lang, rank, phrase, a (its count), l and r (the counts of the two parts
    of its weakest cut), n (words of the language) and score, a million times
    a * a / (l * r) rounded down.  Upper-case A-Z count as lower-case; phrases don't
    cross the STOPS.  Only phrases that occur ``least`` times count, and one goes if
    a longer such phrase around it occurs at least ``longer_percent`` percent as often.
    Equal scores rank by count, then by the phrase's bytes.  A null text has no words,
    a null language is ``und``, repeated rows count each time, and other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parsed = texts.mapInArrow(chunks(max(1, max_words - 1)), "lang string, chunk binary, n_words int")
    dictionary = staged(parsed.groupBy("lang", "chunk", "n_words").agg(F.count(F.lit(1)).alias("times")), "chunks")
    totals = staged(dictionary.groupBy("lang").agg(F.sum(F.col("n_words") * F.col("times")).alias("n")), "language-words")

    sums = dictionary.mapInArrow(hashed_counts(max(1, max_words - 1)), "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    frequent = staged(sums.where(F.col("n") >= least).select("h"), "frequent-hashes")
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(frequent, frequent.count()))
    found = dictionary.mapInArrow(frequent_phrases(bitmap, max_words), "lang string, phrase string, words int, n long")
    counts = staged(found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "frequent-phrases")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of some buckets first, so no task ranks all phrases of a language.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_BUCKETS))).orderBy(*order)
    ranked = scored(counts, totals, longer_percent).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
