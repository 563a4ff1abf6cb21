"""Words of whole texts as numpy arrays, and hashes of runs of words.

A word is a run of bytes other than the space and the control characters tab
to carriage return.  Word hashes are polynomials over the bytes modulo 2**64,
computed for many documents at once; texts are worked through in slices, so
memory stays a small multiple of one slice plus eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 19
BATCH_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash two arrays of 64-bit hashes into one, in order."""
    h = a * np.uint64(0xC2B2AE3D27D4EB4F) + b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def run_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries of ``h``."""
    if len(h) < length:
        return h[:0]
    out, done, power, size = None, 0, h, 1
    while True:
        if length & size:
            if out is None:
                out = power
            else:
                out = mix(out[: len(h) - done - size + 1], power[done : len(h) - size + 1])
            done += size
        if done == length:
            return out
        power = mix(power[:-size], power[size:])
        size *= 2


class WordHasher:
    """Splits encoded texts into words and hashes each word."""

    def __init__(self) -> None:
        self.is_gap = np.zeros(256, bool)
        self.is_gap[[0x20, *range(0x09, 0x0E)]] = True
        self.powers = self._powers(BASE)
        self.inverse = self._powers(pow(BASE, -1, 1 << 64))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        steps = np.full(SLICE_BYTES, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def bounds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of the words in an array of bytes."""
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = self.is_gap[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        return edges[0::2], edges[1::2]

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            low = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
            if ends[i] - low > SLICE_BYTES:  # one giant word
                total = np.uint64(0)
                for at in range(low, ends[i], SLICE_BYTES):
                    part = data[at : min(at + SLICE_BYTES, ends[i])].astype(np.uint64) + np.uint64(1)
                    total = mix(np.array([total]), np.array([(part * self.powers[: len(part)]).sum()], np.uint64))[0]
                out[i] = total
                i += 1
                continue
            part = data[low : ends[j - 1]].astype(np.uint64)
            part += np.uint64(1)
            part *= self.powers[: len(part)]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, out=sums[1:])
            s = starts[i:j] - low
            out[i:j] = (sums[ends[i:j] - low] - sums[s]) * self.inverse[s]
            i = j
        return mix(out, (ends - starts).astype(np.uint64))


def text_batches(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive rows holding about BATCH_BYTES of encoded text each; a null text has no bytes."""
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary())
        sizes = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy()
        part = np.cumsum(sizes) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else []
        for start, end in pairwise(cuts):
            encoded = [b"" if t is None else t for t in column.slice(start, end - start).to_pylist()]
            yield batch.slice(start, end - start), encoded


def hashed_batches(batches: Iterable[pa.RecordBatch], text: str = "text"):
    """(rows, word hashes of all rows in order, index of each row's first word, words of each row)."""
    hasher = WordHasher()
    for batch, encoded in text_batches(batches, text):
        data = np.frombuffer(b"\n".join(encoded), np.uint8)
        starts, ends = hasher.bounds(data)
        offsets = np.cumsum([0] + [len(e) + 1 for e in encoded])
        first = np.searchsorted(starts, offsets)
        yield batch, hasher.hashes(data, starts, ends), first[:-1], np.diff(first)
