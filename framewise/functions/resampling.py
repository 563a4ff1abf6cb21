"""Per-task kernel of the Poisson bootstrap, shipped to executors with the job.

In a Poisson bootstrap every row gets an independent Poisson(1) weight per
replicate.  Rows that share a (category, value) pair can be merged first: the
sum of c independent Poisson(1) weights is exactly Poisson(c).  So Spark first
reduces the rows to a (category, value, count) table, and this kernel draws
one Poisson(count) weight per distinct value and replicate.

Draws are deterministic: the uniform for (seed, value key, replicate) comes
from a 64-bit hash, and is turned into a Poisson(count) draw by inverting its
cumulative distribution, so reruns and retried tasks give the same result.

This module is pickled by value, so executors need numpy and pandas but not
this package.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mix64(z: np.ndarray) -> np.ndarray:
    """splitmix64 finalizer: a fast, well-mixed 64-bit hash."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def uniforms(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Uniform [0, 1) draws, shape (len(keys), replicates), from (seed, key, replicate)."""
    with np.errstate(over="ignore"):
        base = _mix64(keys.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
        b = np.arange(replicates, dtype=np.uint64)
        h = _mix64(base[:, None] ^ (b[None, :] * np.uint64(0xD1B54A32D192ED03) + np.uint64(1)))
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def poisson_table(lam: float) -> tuple[int, np.ndarray]:
    """(first k, cumulative probabilities) of Poisson(lam) over lam ± 12 standard deviations."""
    sd = math.sqrt(lam)
    lo = max(0, int(lam - 12 * sd - 10))
    hi = int(lam + 12 * sd + 10)
    k = np.arange(lo, hi + 1, dtype=np.float64)
    log_fact = np.array([math.lgamma(v + 1.0) for v in k])
    logp = k * math.log(lam) - lam - log_fact
    cdf = np.cumsum(np.exp(logp - logp.max()))
    return lo, cdf / cdf[-1]


def poisson_weights(keys: np.ndarray, counts: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Poisson(count) weights, shape (len(keys), replicates)."""
    u = uniforms(keys, replicates, seed)
    out = np.empty_like(u)
    distinct, inverse = np.unique(counts, return_inverse=True)
    for j, c in enumerate(distinct):
        rows = inverse == j
        lo, cdf = poisson_table(float(c))
        out[rows] = lo + np.searchsorted(cdf, u[rows], side="right")
    return out


def bootstrap_partials(replicates: int, seed: int, chunk: int = 2048, held_groups: int = 1000):
    """mapInPandas function: (x, y, c, key) rows -> per-(x, replicate) sums of weights and weighted values.

    Sums are kept for the whole partition and handed on at its end, or whenever
    they cover ``held_groups`` values of x, which bounds their memory.
    """

    def table(sums):
        totals = np.concatenate(list(sums.values()), axis=1)
        replicate = np.tile(np.arange(replicates, dtype=np.int32), len(sums))
        return pd.DataFrame({"x": np.repeat(np.array(list(sums), dtype=object), replicates), "b": replicate, "sw": totals[0], "sy": totals[1]})

    def run(batches):
        sums = {}
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start : start + chunk]
                codes, cats = pd.factorize(part["x"], sort=False)
                w = poisson_weights(part["key"].to_numpy(), part["c"].to_numpy(), replicates, seed)
                onehot = np.zeros((len(cats), len(part)))
                onehot[codes, np.arange(len(part))] = 1.0
                both = np.stack([onehot @ w, onehot @ (w * part["y"].to_numpy()[:, None])], axis=1)
                for cat, added in zip(cats, both):
                    sums[cat] = sums[cat] + added if cat in sums else added
                if len(sums) >= held_groups:
                    yield table(sums)
                    sums = {}
        if sums:
            yield table(sums)

    return run
