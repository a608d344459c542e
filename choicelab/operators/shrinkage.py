"""Steadier shares for groups with few answers, drawn towards the level of all groups."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bounds of the number of answers that the common level counts for.
WEAKEST, STRONGEST = 1.0, 100_000.0

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for x > 0."""
    x, below = np.array(x, float), 0.0
    for _ in range(10):
        low = x < 10
        below = below + np.where(low, 1 / x, 0)
        x = np.where(low, x + 1, x)
    s = 1 / (x * x)
    return np.log(x) - 0.5 / x - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s * (1 / 240 - s / 132)))) - below


def _slopes(mean: np.ndarray, strength: np.ndarray, k: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the log-likelihood changes with the mean and with the strength, for each pair of these."""
    mean, strength = mean[:, None], strength[:, None]
    a, b = mean * strength, (1 - mean) * strength
    hit, miss = digamma(k + a) - digamma(a), digamma(n - k + b) - digamma(b)
    every = digamma(n + strength) - digamma(strength)
    return (hit - miss).sum(axis=1), (mean * hit + (1 - mean) * miss - every).sum(axis=1)


def _best_means(strength: np.ndarray, k: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The most likely mean for each strength, by halving."""
    low, high = np.zeros(len(strength)), np.ones(len(strength))
    for _ in range(45):
        middle = (low + high) / 2
        up = _slopes(middle, strength, k, n)[0] > 0
        low, high = np.where(up, middle, low), np.where(up, high, middle)
    return (low + high) / 2


def _fits(mean: np.ndarray, strength: np.ndarray, k: np.ndarray, n: np.ndarray) -> np.ndarray:
    a, b, c = (mean * strength)[:, None], ((1 - mean) * strength)[:, None], strength[:, None]
    return (_log_gamma(k + a) - _log_gamma(a) + _log_gamma(n - k + b) - _log_gamma(b) - _log_gamma(n + c) + _log_gamma(c)).sum(axis=1)


def fit_prior(k: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Mean and strength of the beta distribution of true shares that makes ``k`` of ``n`` most likely.

    The best of a grid of strengths is narrowed down to where the likelihood stops rising.
    """
    if not k.any():
        return 0.0, STRONGEST
    if (k == n).all():
        return 1.0, STRONGEST
    grid = np.geomspace(WEAKEST, STRONGEST, 31)
    fits = _fits(_best_means(grid, k, n), grid, k, n)
    at = int(np.flatnonzero(fits >= fits.max() - 1e-9)[-1])
    for _ in range(7):
        grid = np.geomspace(grid[max(at - 1, 0)], grid[min(at + 1, len(grid) - 1)], 16)
        rising = np.flatnonzero(_slopes(_best_means(grid, k, n), grid, k, n)[1] > 0)
        at = int(rising[-1]) if len(rising) else 0
    best = grid[at : at + 1]
    return float(_best_means(best, k, n)[0]), float(best[0])


def _prior(counts: pa.Table) -> pa.Table:
    counts = counts.sort_by([("n", "ascending"), ("k", "ascending")])
    mean, strength = fit_prior(counts["k"].to_numpy().astype(float), counts["n"].to_numpy().astype(float))
    return pa.table({"factor": counts["factor"][:1], "prior_mean": [mean], "strength": [strength]})


def shrink_shares(counts: DataFrame) -> DataFrame:
    """Add share ``p``, ``prior_mean`` and ``p_shrunken`` to counts ``k`` of ``n`` per country and ``factor``.

    Per factor, a beta distribution is fitted to all countries with answers. It stands for
    as many answers at the common level as the countries' likeness warrants, and these are
    added to each country's own. A task fits one factor, whose rows are the country list.
    """
    priors = counts.where("n > 0").select("factor", "k", "n").groupBy("factor").applyInArrow(_prior, "factor string, prior_mean double, strength double")
    return counts.join(priors, "factor", "left").select(
        *counts.columns, F.try_divide("k", "n").alias("p"), "prior_mean",
        ((F.col("k") + F.col("strength") * F.col("prior_mean")) / (F.col("n") + F.col("strength"))).alias("p_shrunken"))
