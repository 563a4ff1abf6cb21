"""Sums that a task keeps for all its rows: co-moments of column pairs, densities on a grid.

Spark deals the rows; each task reads Arrow batches, adds them up with numpy and
returns a few rows at its end.  No row is multiplied, whatever the number of pairs
or grid points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

MOMENTS = ["n", "mean_x", "mean_y", "sxx", "syy", "sxy", "least_x", "least_y", "most_x", "most_y"]
MOMENT_SCHEMA = "i int, j int, " + ", ".join(f"{m} double" for m in MOMENTS)


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments (along the last axis as in ``MOMENTS``) of two sets of rows together."""
    n = a[..., 0] + b[..., 0]
    share = np.divide(b[..., 0], n, out=np.zeros_like(n), where=n > 0)
    dx, dy = b[..., 1] - a[..., 1], b[..., 2] - a[..., 2]
    weight = a[..., 0] * share
    return np.stack(
        [
            n, a[..., 1] + dx * share, a[..., 2] + dy * share,
            a[..., 3] + b[..., 3] + dx * dx * weight, a[..., 4] + b[..., 4] + dy * dy * weight, a[..., 5] + b[..., 5] + dx * dy * weight,
            *(np.fmin(a[..., k], b[..., k]) for k in (6, 7)), *(np.fmax(a[..., k], b[..., k]) for k in (8, 9)),
        ],
        axis=-1,
    )


def _moments(values: np.ndarray) -> np.ndarray:
    """Moments of every pair of columns of ``values``, over the rows that have both (NaN: missing)."""
    there = ~np.isnan(values)
    # [i, j]: the extremes of column i where column j is present; they tell a constant column from a tiny spread.
    least, most = (
        np.column_stack([end.reduce(np.where(there[:, [j]], values, np.nan), axis=0) for j in range(values.shape[1])]) for end in (np.fmin, np.fmax)
    )
    counts = there.sum(axis=0)
    filled = np.where(there, values, 0.0)
    centre = np.divide(filled.sum(axis=0), counts, out=np.zeros(values.shape[1]), where=counts > 0)
    away, there = np.where(there, values - centre, 0.0), there.astype(float)
    n = there.T @ there
    each = np.divide(1.0, n, out=np.zeros_like(n), where=n > 0)
    sx = away.T @ there
    sxx = (away * away).T @ there - sx * sx * each
    sxy = away.T @ away - sx * sx.T * each
    means = centre[:, None] + sx * each
    return np.stack([n, means, means.T, sxx, sxx.T, sxy, least, least.T, most, most.T], axis=-1)


def pair_moments(columns: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: one row per pair (i <= j) of the task's ``columns`` double columns."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((columns, columns, len(MOMENTS)))
        total[..., 6:] = np.nan
        for batch in batches:
            if batch.num_rows:
                values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
                total = _merged(total, _moments(values))
        i, j = np.triu_indices(columns)
        yield _moment_rows(i, j, total[i, j])

    return add_up


def merge_pair_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` on rows dealt by pair: one row per pair."""
    total: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        pairs = zip(*(batch.column(k).to_pylist() for k in ("i", "j")))
        for pair, row in zip(pairs, np.column_stack([batch.column(m).to_numpy() for m in MOMENTS])):
            total[pair] = _merged(total[pair], row) if pair in total else row
    if total:
        i, j = zip(*total)
        yield _moment_rows(i, j, np.array(list(total.values())))


def _moment_rows(i: Sequence[int], j: Sequence[int], moments: np.ndarray) -> pa.RecordBatch:
    indices = [pa.array(np.asarray(k), pa.int32()) for k in (i, j)]
    return pa.RecordBatch.from_arrays([*indices, *(pa.array(m) for m in moments.T)], names=["i", "j", *MOMENTS])


def grid_densities(points: int, groups_held: int = 1_000) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` on (x, v, g0, step, h): per x, the Gaussian kernel sums of v at ``points`` grid points.

    Equal values of a batch are worked out once.  A task holds the sums of ``groups_held``
    groups and passes them on when there are more.
    """
    steps = np.arange(points)
    pieces = 4_096

    def rows(held: dict, kind: pa.DataType) -> pa.RecordBatch:
        sums = pa.array([s.tolist() for s in held.values()], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(list(held), kind), sums], names=["x", "sums"])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            groups = batch.column("x").dictionary_encode()
            codes = groups.indices.to_numpy()
            v, g0, step, h = (batch.column(c).to_numpy() for c in ("v", "g0", "step", "h"))
            order = np.argsort(codes, kind="stable")
            for mine in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
                if not len(mine):
                    continue
                first = mine[0]
                grid = g0[first] + steps * step[first]
                values, counts = np.unique(v[mine], return_counts=True)
                total = np.zeros(points)
                for start in range(0, len(values), pieces):
                    u = (grid[:, None] - values[None, start : start + pieces]) / h[first]
                    total += np.exp(-0.5 * u * u) @ counts[start : start + pieces]
                x = groups.dictionary[int(codes[first])].as_py()
                held[x] = held[x] + total if x in held else total
            if len(held) > groups_held:
                yield rows(held, batch.column("x").type)
                held = {}
            kind = batch.column("x").type
        if held:
            yield rows(held, kind)

    return add_up
