"""Types of respondents that answer alike over all factors.

A mixture model: each type has a chance of favouring the default side for every factor, and
each respondent belongs to every type with some probability. Expectation-maximisation
fits both: a pass over all respondents weighs them by the current types, and the sums of that pass
give the next types. Such passes creep where types overlap, so every two of them are followed by a
leap in their direction, which is taken back if it fits worse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.factors import SIX_FACTORS
from choicelab.operators.preferences import answer_counts

#: Respondents from which the fit starts, and starts tried on them. All respondents take part in the passes that follow.
START_USERS = 20_000
STARTS = 12
#: A pass that gains less mean log-likelihood than this ends the fit.
LEAST_GAIN = 1e-6
K, N = [f"k_{f.name}" for f in SIX_FACTORS], [f"n_{f.name}" for f in SIX_FACTORS]
#: Weights, and shares with a row per type and a column per factor.
Types = tuple[np.ndarray, np.ndarray]


def respondent_counts(responses: DataFrame) -> DataFrame:
    """Per ``UserID`` and factor, the eligible answers ``n_<f>`` and those that favour it, ``k_<f>``.

    An answer is a scenario, however many of its panel rows or copies are there.
    """
    return answer_counts(responses, ["UserID"])


def memberships(k: np.ndarray, n: np.ndarray, weights: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each respondent's probability of every type, and its log-likelihood."""
    fit = k @ np.log(shares).T + (n - k) @ np.log1p(-shares).T + np.log(weights)
    top = fit.max(axis=1, keepdims=True)
    part = np.exp(fit - top)
    total = part.sum(axis=1, keepdims=True)
    return part / total, (top + np.log(total))[:, 0]


def next_types(sums: np.ndarray, users: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and shares from the summed probabilities (first column), favouring and eligible answers of each type."""
    k, n = np.split(sums[:, 1:], 2, axis=1)
    shares = np.divide(k, n, out=np.full_like(k, 0.5), where=n > 0)
    return np.maximum(sums[:, 0] / users, 1e-12), np.clip(shares, 1e-9, 1 - 1e-9)


def _weighted(k: np.ndarray, n: np.ndarray, times: np.ndarray, weights: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    chance, fit = memberships(k, n, weights, shares)
    chance = chance * times[:, None]
    return np.column_stack([chance.sum(axis=0), chance.T @ k, chance.T @ n]), float(fit @ times)


def start_types(k: np.ndarray, n: np.ndarray, types: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of several fits from random starts."""
    rng, best = np.random.default_rng(seed), (-np.inf, None)
    times = np.ones(len(k))
    overall = (k.sum(axis=0) + 1) / (n.sum(axis=0) + 2)
    for _ in range(STARTS):
        spread = rng.normal(size=(types, len(overall))) + np.log(overall / (1 - overall))
        found, last = (np.full(types, 1 / types), 1 / (1 + np.exp(-spread))), -np.inf
        for _ in range(500):
            sums, fit = _weighted(k, n, times, *found)
            found = next_types(sums, len(k))
            if fit - last < 1e-7 * len(k):
                break
            last = fit
        best = max(best, (fit, found), key=lambda x: x[0])
    return best[1]


def leap(first: Types, second: Types, third: Types) -> Types:
    """Types further along the way from ``first`` over ``second`` to ``third`` (squared extrapolation, on log-odds)."""
    a, b, c = (np.column_stack([np.log(w), np.log(q) - np.log1p(-q)]) for w, q in (first, second, third))
    step, bend = b - a, c - 2 * b + a
    length = max(1.0, np.linalg.norm(step) / max(np.linalg.norm(bend), 1e-12))
    there = a + 2 * length * step + length**2 * bend
    weights = np.exp(there[:, 0] - there[:, 0].max())
    return np.maximum(weights / weights.sum(), 1e-12), np.clip(1 / (1 + np.exp(-np.clip(there[:, 1:], -30, 30))), 1e-9, 1 - 1e-9)


def _matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy() for c in columns]).astype(float)


def fit_types(counts: DataFrame, types: int = 3, seed: int = 42, most_passes: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and shares (a row per type, a column per factor) of the types that make the answers most likely.

    ``counts`` are ``respondent_counts``, read in every pass: pass a stored table. Random
    starts are tried on a sample of at most about ``START_USERS`` respondents, chosen by
    their id; passes over all of them settle the result.
    """
    columns = [*K, *N, "times"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([_matrix(batch, columns).tobytes()], pa.binary())], names=["part"])

    # Respondents with the same counts are one row that counts several times. Each pass reads them as ready matrices.
    patterns = counts.groupBy(*K, *N).agg(F.count("*").alias("times")).select(columns).mapInArrow(packed, "part binary").persist()
    try:
        users = counts.count()
        part = F.pmod(F.xxhash64("UserID", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, START_USERS / max(users, 1)) * (1 << 30))
        sample = counts.where(part).orderBy("UserID").select(*K, *N).toArrow()
        if not users:
            return np.full(types, 1 / types), np.full((types, len(K)), 0.5)

        def one_pass(found: Types) -> tuple[Types, float]:
            """The types that follow from ``found``, and the mean log-likelihood of ``found``."""

            def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for own in batch["part"]:
                        k, n, times = np.split(np.frombuffer(own.as_buffer()).reshape(-1, len(columns)), [len(K), 2 * len(K)], axis=1)
                        sums, fit = _weighted(k, n, times[:, 0], *found)
                        yield pa.record_batch([pa.array(range(types), pa.int32()), pa.array(list(sums)), pa.array([fit / types] * types)], names=["type", "sums", "fit"])

            width = range(1 + 2 * len(K))
            totals = patterns.mapInArrow(summed, "type int, sums array<double>, fit double").groupBy("type").agg(F.array(*[F.sum(F.col("sums")[i]) for i in width]).alias("sums"), F.sum("fit").alias("fit"))
            rows = sorted(totals.collect())
            return next_types(np.array([r["sums"] for r in rows]), users), sum(r["fit"] for r in rows) / users

        way, before_leap, last = [start_types(_matrix(sample, K), _matrix(sample, N), types, seed)], None, -np.inf
        for _ in range(most_passes):
            found, fit = one_pass(way[-1])
            if before_leap and fit < last:
                way, before_leap = [before_leap], None
                continue
            if not before_leap and fit - last < LEAST_GAIN:
                return found
            way, before_leap, last = [*way, found], None, fit
            if len(way) == 3:
                way, before_leap = [leap(*way)], found
        return before_leap or way[-1]
    finally:
        patterns.unpersist()


def assign_types(counts: DataFrame, weights: np.ndarray, shares: np.ndarray) -> DataFrame:
    """``UserID``, ``type`` and the ``probability`` that the respondent is of that type, for every respondent and type."""
    types = len(weights)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, _ = memberships(_matrix(batch, K), _matrix(batch, N), weights, shares)
            users = batch["UserID"].take(pa.array(np.repeat(np.arange(len(chance)), types)))
            yield pa.record_batch([users, pa.array(np.tile(np.arange(types, dtype=np.int32), len(chance))), pa.array(chance.ravel())], names=["UserID", "type", "probability"])

    return counts.select("UserID", *K, *N).mapInArrow(assigned, "UserID string, type int, probability double")
