"""Quality classifier: a byte-level convolutional network trained and run in numpy.

Learned filters slide over a text's raw bytes.  As input bytes are categories, a
filter is a table with one weight per position and byte value, and convolving
is looking up and adding.  Overlapping chunks cover the whole text; each filter's
highest response in a chunk is kept, and the mean and the maximum over chunks
are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
FILTERS = 16
CHUNK = 512
BLOCK_CHUNKS = 128
#: A long text is learned from by passages of so many sections.
SECTIONS = 8


@dataclass
class Network:
    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    weights: np.ndarray  # (2 * FILTERS,)
    bias: float

    def chunk_peaks(self, data: bytes, with_places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Highest response of each filter in each chunk (and where); chunks overlap by a filter's width."""
        x = np.frombuffer(data.ljust(WIDTH, b"\0"), np.uint8)
        peaks, places = [], []
        for at in range(0, len(x) - WIDTH + 1, CHUNK * BLOCK_CHUNKS):
            part = x[at : at + CHUNK * BLOCK_CHUNKS + WIDTH - 1]
            n = len(part) - WIDTH + 1
            response = self.filters[0].take(part[:n], axis=0)
            for k in range(1, WIDTH):
                response += self.filters[k].take(part[k : k + n], axis=0)
            starts = np.arange(0, n, CHUNK)
            peaks.append(np.maximum.reduceat(response, starts, axis=0))
            if with_places:
                places += [at + s + response[s : s + CHUNK].argmax(axis=0) for s in starts]
        return np.concatenate(peaks), np.array(places) if with_places else None

    def score(self, data: bytes) -> float:
        peaks = np.tanh(self.chunk_peaks(data)[0])
        pooled = np.concatenate([peaks.mean(axis=0), peaks.max(axis=0)])
        return float(1 / (1 + np.exp(-(pooled @ self.weights + self.bias))))


def train(texts: list[bytes], labels: list[int], epochs: int = 12, seed: int = 0) -> Network:
    """Fit a network by stochastic gradient steps (Adam) on the log loss."""
    rng = np.random.default_rng(seed)
    filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    params = [filters, rng.normal(0, 0.3, 2 * FILTERS), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, batch, offsets, columns = 0, 16, np.arange(WIDTH)[:, None, None], np.arange(FILTERS)
    for epoch in range(epochs):
        rate = 0.02 * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in params]
            for i in order[at : at + batch]:
                network = Network(params[0], params[1], params[2][0])
                raw, places = network.chunk_peaks(texts[i], with_places=True)
                peaks = np.tanh(raw)
                top = peaks.argmax(axis=0)
                pooled = np.concatenate([peaks.mean(axis=0), peaks.max(axis=0)])
                error = 1 / (1 + np.exp(-(pooled @ params[1] + params[2][0]))) - labels[i]
                grads[1] += error * pooled
                grads[2] += error
                back = np.repeat((error * params[1][:FILTERS] / len(peaks))[None], len(peaks), axis=0)
                back[top, columns] += error * params[1][FILTERS:]
                back *= 1 - peaks**2
                x = np.frombuffer(texts[i].ljust(WIDTH, b"\0"), np.uint8)
                np.add.at(grads[0], (offsets, x[places[None] + offsets], columns), back[None].astype(np.float32))
            step += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                g = g / batch + 1e-5 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(p.dtype)
    return Network(params[0], params[1], float(params[2][0]))


def excerpt(text: Column, max_bytes: int, seed: int) -> Column:
    """A text of at most ``max_bytes`` bytes as it is; of a longer one, a seeded passage from each of some equal sections."""
    size = max_bytes // (4 * SECTIONS)  # characters have up to four bytes
    section = F.floor(F.char_length(text) / SECTIONS).cast("int")

    def passage(i: Column) -> Column:
        room = F.greatest(section - size, F.lit(0)) + 1
        return F.substring(text, i * section + F.pmod(F.xxhash64(F.char_length(text), i, F.lit(seed)), room).cast("int") + 1, F.lit(size))

    parts = F.transform(F.sequence(F.lit(0), F.lit(SECTIONS - 1)), passage)
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(F.array_join(parts, ""))


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = 800, max_bytes: int = 16_384, seed: int = 0) -> Network:
    """Network fitted to a seeded sample of labelled documents.

    At most ``rows_per_label`` rows of each label (0 and 1) reach the driver, each of
    at most ``max_bytes`` bytes: of longer texts, passages from all their sections.
    Repeated rows and labels may be drawn more than once, rows without a text are
    not, and other columns are ignored.  The bias is then
    moved from the balanced sample to the labels' true shares.  Without rows of both
    labels, every text scores the share of label 1 (0.5 if there are none).
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    texts = docs.where("text is not null").select("doc_id", "text")
    drawn = None
    for label in (0, 1):
        ids = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(2 * rows_per_label)
        drawn = ids if drawn is None else drawn.unionByName(ids)
    # The sample's ids are bounded by its size.
    found = texts.join(F.broadcast(drawn), "doc_id").select("label", excerpt(F.col("text"), max_bytes, seed).alias("text"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    rows = []
    for label in (0, 1):
        rows += found.where(F.col("label") == label).orderBy("draw", "text").limit(rows_per_label).collect()
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if len({r["label"] for r in rows}) < 2:
        return Network(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS), float(np.log(share / (1 - share))))
    network = train([r["text"].encode() for r in rows], [r["label"] for r in rows], seed=seed)
    good = sum(r["label"] for r in rows)
    network.bias += float(np.log(share / (1 - share)) - np.log(good / (len(rows) - good)))
    return network


def score(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text), repeated rows included.

    A null text counts as empty, other columns are ignored, and an empty table gives
    an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score((t or "").encode()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
