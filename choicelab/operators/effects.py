"""How preferences move with respondents' own traits, within countries."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.functions.codes import code, stated_age
from choicelab.operators.preferences import COUNTRY, preference_counts, to_long

TRAITS = ("male", "age", "political", "religious")
PAIRS = tuple(combinations_with_replacement(range(len(TRAITS)), 2))


def trait_columns() -> dict[str, Column]:
    """A respondent's traits as numbers; NULL where not stated or outside the scale."""
    gender = F.lower(F.trim("Review_gender"))
    slider = lambda c: F.when(code(c).between(0, 1), code(c))
    return {
        "male": F.when(gender == "male", 1.0).when(gender == "female", 0.0),
        "age": stated_age("Review_age").cast("double"),
        "political": slider("Review_political"),
        "religious": slider("Review_religious"),
    }


def trait_counts(responses: DataFrame) -> DataFrame:
    """``k`` and ``n`` per factor, country, respondent and traits, where all of them are known.

    The regression needs no more than these counts, as all rows of a group share their traits.
    """
    keys = [COUNTRY, "UserID", *TRAITS]
    known = responses.withColumns(trait_columns()).dropna(subset=[COUNTRY, *TRAITS])
    return to_long(preference_counts(known, keys), keys).where("n > 0")


def _symmetric(values: list[float]) -> np.ndarray:
    out = np.zeros((len(TRAITS), len(TRAITS)))
    for (i, j), v in zip(PAIRS, values):
        out[i, j] = out[j, i] = v
    return out


def _inverse(products: np.ndarray, squares: np.ndarray) -> np.ndarray | None:
    """The inverse of the traits' centred products, None if a trait is constant or follows from others."""
    scale = np.sqrt(np.diag(products))
    if (scale <= 1e-10 * np.sqrt(squares)).any():
        return None
    likeness = products / np.outer(scale, scale)
    if np.linalg.eigvalsh(likeness)[0] < 1e-10:
        return None
    return np.linalg.inv(likeness) / np.outer(scale, scale)


def demographic_effects(counts: DataFrame) -> DataFrame:
    """Per factor and trait, the change in the chance of favouring the default side, other traits and country held constant.

    A linear least-squares fit with an intercept per country. ``counts`` are
    ``trait_counts``, which are read three times: pass a stored table. Subtracting country
    means removes the intercepts, so that sums of products, added up by Spark, give the fit; only
    one small matrix per factor is solved here. Answers of one respondent are not
    independent, so the standard error is clustered: a respondent's summed deviations
    count as one observation. Both estimates are NULL where the traits do not determine them.
    """
    means = counts.groupBy("factor", COUNTRY).agg(
        (F.sum("k") / F.sum("n")).alias("_y"), *[(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(f"_{c}") for c in TRAITS])
    apart = counts.join(means, ["factor", COUNTRY]).select(
        "factor", "UserID", "n", *TRAITS, (F.col("k") - F.col("n") * F.col("_y")).alias("y"), *[(F.col(c) - F.col(f"_{c}")).alias(f"x{i}") for i, c in enumerate(TRAITS)])
    x = [F.col(f"x{i}") for i in range(len(TRAITS))]
    total = lambda values: F.array(*[F.sum(v) for v in values])
    sums = apart.groupBy("factor").agg(
        F.sum("n").alias("n"), total([F.col("n") * x[i] * x[j] for i, j in PAIRS]).alias("products"),
        total([v * F.col("y") for v in x]).alias("with_y"), total([F.col("n") * F.col(c) * F.col(c) for c in TRAITS]).alias("squares"))

    fits = {}
    for r in sums.collect():
        inverse = _inverse(_symmetric(r["products"]), np.array(r["squares"]))
        slopes = np.zeros(len(TRAITS)) if inverse is None else inverse @ np.array(r["with_y"])
        fits[r["factor"]] = r["n"], inverse, slopes
    spark = counts.sparkSession
    slopes = spark.createDataFrame([(f, *map(float, fit[2])) for f, fit in fits.items()], "factor string, b0 double, b1 double, b2 double, b3 double")
    left = F.col("y") - F.col("n") * sum((v * F.col(f"b{i}") for i, v in enumerate(x)), F.lit(0.0))
    scores = apart.join(slopes, "factor").groupBy("factor", "UserID").agg(*[F.sum(v * left).alias(f"s{i}") for i, v in enumerate(x)])
    spread = scores.groupBy("factor").agg(F.count("*").alias("users"), total([F.col(f"s{i}") * F.col(f"s{j}") for i, j in PAIRS]).alias("products"))

    rows = []
    for r in spread.collect():
        n, inverse, fit = fits[r["factor"]]
        errors = None if inverse is None else np.sqrt(np.maximum(np.diag(inverse @ _symmetric(r["products"]) @ inverse), 0))
        for i, trait in enumerate(TRAITS):
            estimate = (None, None) if errors is None else (float(fit[i]), float(errors[i]))
            rows.append((r["factor"], trait, *estimate, n, r["users"]))
    return spark.createDataFrame(rows, "factor string, predictor string, coefficient double, std_error double, n bigint, users bigint")
