"""Linear regression with Huber's loss on numbers and labels, by reweighted least squares.

Each pass weighs every row by how far it lies from the fit so far, adds up the weighted
products of all columns and solves for a better fit.  A few passes do, whatever the number
of rows.  Spark deals the rows; a task adds up its own with numpy.  Labels come as slots,
numbers below a fixed limit, so the sums stay small however many labels there are.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: Residuals beyond so many times the scale count by their size, not by its square.
BEND = 1.35
#: The fit ends when a pass lowers the loss by less than this share, or after MOST_PASSES.
TOLERANCE = 1e-4
MOST_PASSES = 100
#: Keeps columns that depend on each other solvable; it slows a pass, but doesn't move the fit.
RIDGE = 1e-9


@dataclass(frozen=True)
class Fit:
    """Coefficients: a constant, one per number, one per number's gap, one per slot in ``used``."""

    numbers: Sequence[str]
    labels: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray
    used: np.ndarray
    coefficients: np.ndarray
    scale: float
    least_scale: float

    def estimate(self) -> Column:
        """The fitted value, from the columns ``numbers`` and ``labels``."""
        k = len(self.numbers)
        constant, slopes, gaps, slots = np.split(self.coefficients, [1, 1 + k, 1 + 2 * k])
        total = F.lit(float(constant[0]))
        for name, centre, slope, gap in zip(self.numbers, self.centre, slopes / self.spread, gaps):
            total += F.coalesce((F.col(name) - float(centre)) * float(slope), F.lit(float(gap)))
        by_slot = np.zeros(self.used.max(initial=0) + 1)
        by_slot[self.used] = slots
        effects = F.split(F.lit(",".join(map(repr, by_slot.tolist()))), ",").cast("array<double>")
        for name in self.labels:
            total += F.coalesce(F.get(effects, F.col(name)), F.lit(0.0))
        return total


def _weighted_products(fit: Fit) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` on value, numbers, labels: the task's sums, by row of the matrix of products.

    The matrix has a row per coefficient and a last one for the residual.  Row -1 holds the
    number of rows, of those beyond the bend, their distances, and the squares of the others.
    """
    k, slots = len(fit.numbers), len(fit.used)
    dense = 1 + 2 * k
    centre, spread, constants, effects = fit.centre, fit.spread, fit.coefficients[:dense], fit.coefficients[dense:]
    place = np.zeros(fit.used.max(initial=0) + 1, dtype=np.int64)
    place[fit.used] = np.arange(slots)
    bend = BEND * fit.scale
    # Not by matrix products: their own threads would compete with the other tasks.
    times = lambda *args: np.einsum(*args, optimize=False)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper, cross, pairs = np.zeros((dense + 1, dense + 1)), np.zeros((slots, dense + 1)), np.zeros(slots * slots)
        tally = np.zeros(4)
        for batch in batches:
            value, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.ones((dense + 1, len(value)))
            for i, column in enumerate(columns[:k]):
                gap = np.isnan(column)
                x[1 + i] = np.where(gap, 0.0, (column - centre[i]) / spread[i])
                x[1 + k + i] = gap
            at = [place[c] for c in columns[k:]]
            off = value - times("i,in->n", constants, x[:dense]) - sum(effects[a] for a in at)
            x[dense] = off
            far = np.abs(off)
            beyond = far > bend
            weight = np.where(beyond, bend / np.maximum(far, bend), 1.0)
            tally += len(value), beyond.sum(), far[beyond].sum(), np.square(off[~beyond]).sum()
            weighted = x * weight
            upper += times("in,jn->ij", weighted, x)
            for i, a in enumerate(at):
                for j in range(dense + 1):
                    cross[:, j] += np.bincount(a, weighted[j], minlength=slots)
                np.add.at(pairs, a * (slots + 1), weight / 2)
                for b in at[:i]:
                    np.add.at(pairs, a * slots + b, weight)
        square = pairs.reshape(slots, slots)
        order = [*range(dense), *range(dense + 1, dense + 1 + slots), dense]  # the residual last
        total = np.block([[upper, cross.T], [cross, square + square.T]])[np.ix_(order, order)]
        yield pa.record_batch([pa.array([-1], pa.int32()), pa.array([tally])], names=["i", "sums"])
        for at in range(0, len(total), 512):
            part = total[at : at + 512]
            ends = np.arange(len(part) + 1, dtype=np.int32) * len(total)
            yield pa.record_batch([pa.array(np.arange(at, at + len(part), dtype=np.int32)), pa.ListArray.from_arrays(ends, part.ravel())], names=["i", "sums"])

    return add_up


def start(rows: DataFrame, value: str, quartiles: Sequence[float], numbers: Sequence[str], labels: Sequence[str]) -> Fit:
    """The median of ``value`` for every row, the fit that ``improved`` starts from."""
    deviation, *moments = rows.agg(F.stddev_pop(value), *(f(c) for c in numbers for f in (F.avg, F.stddev_pop))).first()
    centre, spread = (np.array(moments[i::2], dtype=float) for i in (0, 1))
    # A column of one value tells nothing; an infinite spread makes it zero everywhere.
    varies = np.isfinite(centre) & np.isfinite(spread) & (spread > 1e-9 * np.abs(centre))
    slots = rows.select(F.explode(F.array(*labels)).alias("slot")).distinct().collect() if labels else []
    used = np.array(sorted(r.slot for r in slots), dtype=np.int64)
    coefficients = np.zeros(1 + 2 * len(numbers) + len(used))
    low, coefficients[0], high = quartiles
    scale = next(s for s in ((high - low) / BEND, deviation, 1.0) if 0 < s < np.inf)
    return Fit(numbers, labels, np.where(varies, centre, 0.0), np.where(varies, spread, np.inf), used, coefficients, scale, scale * 1e-6)


def improved(fit: Fit, rows: DataFrame, value: str) -> Fit:
    """``fit`` brought to the least loss over ``rows``."""
    narrow = rows.select(value, *fit.numbers, *fit.labels)
    last = np.inf
    for _ in range(MOST_PASSES):
        parts = narrow.mapInArrow(_weighted_products(fit), "i int, sums array<double>")
        sums = {i: v.toArray() for i, v in parts.groupBy("i").agg(Summarizer.sum(array_to_vector("sums"))).collect()}
        n, beyond, distance, squares = sums.pop(-1, np.zeros(4))
        if not n:
            return fit
        products = np.array([sums[i] for i in range(len(sums))])
        loss = fit.scale + (squares / fit.scale + 2 * BEND * distance - beyond * BEND**2 * fit.scale) / n
        size = np.sqrt(np.diag(products)[:-1])
        there = size > 0
        size = size[there]
        among, towards = products[:-1, :-1][np.ix_(there, there)], products[:-1, -1][there]
        step = np.linalg.solve(among / np.outer(size, size) + RIDGE * np.eye(len(size)), towards / size) / size
        coefficients = fit.coefficients.copy()
        coefficients[there] += step
        # The scale that suits the residuals, less by what the step takes off them.
        before = products[-1, -1]
        left = max(before - step @ towards, 0.0) / before if before > 0 else 0.0
        inside = n - beyond * BEND**2
        scale = np.sqrt(squares / inside * left) if inside > 0.1 * n else 2 * fit.scale
        fit = replace(fit, coefficients=coefficients, scale=max(float(scale), fit.least_scale))
        if abs(last - loss) <= TOLERANCE * loss:
            break
        last = loss
    return fit
