"""Minimal perfect hashing of 64-bit keys, built bucket by bucket on the cluster.

A bucket's keys are thrown into a field of cells.  Keys that land alone stay, the
others are thrown again into a smaller field, until all have a cell.  A key's
slot is the number of taken cells before its own, so n keys get the numbers 0 to
n-1 for about four bits each.  The keys are kept in the order of their slots, so
that a key which was never in the table is told apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from framewise.llm.words import mix

#: Hash values by which keys are dealt into buckets.
HASH_VALUES = 1 << 20
CELLS_PER_KEY = 2
INDEX = "bucket int, keys binary, fields array<int>, taken binary"


def spread(keys: np.ndarray) -> np.ndarray:
    """A number below HASH_VALUES for each key."""
    return (mix(keys.view(np.uint64), np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int32)


def _cell(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    return (mix(keys.view(np.uint64), np.uint64(2 * level + 1)) % np.asarray(size, np.uint64)).astype(np.int64)


def hash_bucket(bucket: pa.Table) -> pa.Table:
    """Index row of one bucket: its keys by slot, the sizes of its fields, and their taken cells as bits."""
    left = bucket.column("pair").to_numpy()
    keys, fields, taken = [], [], []
    while len(left):
        size = CELLS_PER_KEY * len(left)
        cell = _cell(left, len(fields), size)
        alone = np.bincount(cell, minlength=size) == 1
        stays = alone[cell]
        keys.append(left[stays][np.argsort(cell[stays])])
        fields.append(size)
        taken.append(alone)
        left = left[~stays]
    bits = np.packbits(np.concatenate(taken)).tobytes()
    columns = [bucket.column("bucket")[:1].cast(pa.int32()), pa.array([np.concatenate(keys).tobytes()]), pa.array([fields], pa.list_(pa.int32()))]
    return pa.table([*columns, pa.array([bits])], ["bucket", "keys", "fields", "taken"])


class PerfectHash:
    """Slots of the keys of consecutive buckets."""

    def __init__(self, index: pa.Table, first_bucket: int, last_bucket: int, buckets: int) -> None:
        self.first, self.buckets = first_bucket, buckets
        rows = sorted(zip(*(index.column(c).to_pylist() for c in ("bucket", "fields", "taken", "keys")), strict=True))
        levels = max((len(fields) for _, fields, _, _ in rows), default=0)
        self.fields = np.zeros((last_bucket - first_bucket + 1, levels), np.int64)
        self.starts = np.zeros(last_bucket - first_bucket + 1, np.int64)
        taken, at = [np.zeros(0, bool)], 0
        for bucket, fields, bits, _ in rows:
            self.fields[bucket - first_bucket, : len(fields)] = fields
            self.starts[bucket - first_bucket] = at
            taken.append(np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(fields)).astype(bool))
            at += sum(fields)
        self.taken = np.concatenate(taken)
        self.before = np.cumsum(self.taken, dtype=np.int32) - self.taken
        self.keys = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(keys, np.int64) for *_, keys in rows)])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for keys that are not in these buckets."""
        out = np.full(len(keys), -1, np.int64)
        bucket = spread(keys) % self.buckets - self.first
        left = np.flatnonzero((bucket >= 0) & (bucket < len(self.starts)))
        at = self.starts[bucket[left]]
        for level in range(self.fields.shape[1]):
            size = self.fields[bucket[left], level]
            left, at, size = left[size > 0], at[size > 0], size[size > 0]
            cell = at + _cell(keys[left], level, size)
            here = self.taken[cell]
            out[left[here]] = self.before[cell[here]]
            left, at = left[~here], (at + size)[~here]
        found = out >= 0
        out[found] = np.where(self.keys[out[found]] == keys[found], out[found], -1)
        return out
