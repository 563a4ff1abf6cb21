"""Sets of 64-bit hashes as bitmaps small enough for every task.

A hash sets three bits in one 64-bit cell.  A bitmap lets every hash of its set
through, and a few others: callers decide exactly behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells, as powers of two: a larger set than fits the largest lets more through.
LEAST_BITS, MOST_BITS = 10, 23
HASHES_PER_CELL = 5


def cells(h: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and mask of each hash in a bitmap of 2**bits cells."""
    one, low = np.uint64(1), np.uint64(63)
    mask = one << ((h >> np.uint64(46)) & low)
    mask |= one << ((h >> np.uint64(52)) & low)
    mask |= one << (h >> np.uint64(58))
    return h & np.uint64((1 << bits) - 1), mask


def bitmap_of(hashes: DataFrame, count: int) -> np.ndarray:
    """Bitmap of the ``count`` hashes in column h."""
    bits = min(max((count // HASHES_PER_CELL).bit_length(), LEAST_BITS), MOST_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, mask = cells(batch.column("h").to_numpy().view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(mask.view(np.int64))], ["cell", "mask"])

    found = hashes.select("h").mapInArrow(run, "cell long, mask long").groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
    bitmap = np.zeros(1 << bits, np.uint64)
    bitmap[found.column("cell").to_numpy()] = found.column("mask").to_numpy().view(np.uint64)
    return bitmap


def held(bitmap: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set of ``bitmap``."""
    cell, mask = cells(h, len(bitmap).bit_length() - 1)
    return (bitmap[cell] & mask) == mask
