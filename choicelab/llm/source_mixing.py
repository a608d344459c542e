"""Samples documents so that sources, languages and topics reach target weights.

Tokens are counted per combination of source, language and topic. Iterative
proportional fitting ("raking") scales the combinations' weights until the sums of
each dimension meet its targets, never above the tokens a combination has. Targets that
the tokens can't meet are logged, the widest misses first. A document
is then kept with its combination's calibrated probability, decided by a hash of its
key and the seed, so a rerun or another partitioning keeps the same documents.

Targets not given are the dimension's own token shares, raised to ``flatten`` and
scaled to 1, which lifts small sources and languages. Raking works on the table of
combinations; documents are read twice and never shuffled for it while that table is
small enough for Spark to broadcast.

Edge cases: NULL is a value of its own in every dimension. NULL and empty texts have
no tokens and follow their combination's probability, or ``fraction`` where it has no
tokens at all. Repeated rows with equal keys are kept or left together. An empty table
gives an empty sample. Targets for values that do not occur are ignored.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

DIMENSIONS = ("source", "lang", "topic")
FLATTEN = 0.7
FRACTION = 0.7
ROUNDS = 100
CLOSE = 1e-3
STILL = 1e-5
FINE = 1 << 30
REPORTED = 20

log = logging.getLogger(__name__)


def token_count(text: Column) -> Column:
    """Tokens of a text, taken as its runs of text between single spaces or line breaks."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text == "", 0).otherwise(F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).cast("long")


def text_length_topic(text: Column) -> Column:
    """Note, article or long read: a stand-in topic for tables that have no topic column."""
    size = F.length(F.coalesce(text, F.lit("")))
    return F.when(size < 1000, "note").when(size < 5000, "article").otherwise("long read")


def target_shares(cells: DataFrame, dimension: str, given: dict[str, float] | None, flatten: float) -> DataFrame:
    """``cells`` with the column ``to_<dimension>``: the share of all tokens its value should get."""
    own = Window.partitionBy(dimension)
    held = F.sum("tokens").over(own)
    if given is None:
        goal = F.pow(held, F.lit(flatten))
    else:
        goal = F.coalesce(F.create_map(*[F.lit(x) for pair in given.items() for x in pair])[F.col(dimension)], F.lit(0.0))
    goals = cells.withColumn("goal", goal).withColumn("part", F.when(held > 0, F.col("goal") * F.col("tokens") / held).otherwise(0.0))
    total = goals.agg(F.sum("part")).first()[0] or 1.0
    return goals.withColumn(f"to_{dimension}", F.col("goal") / F.lit(float(total))).drop("goal", "part")


def rake(cells: DataFrame, dimensions: tuple[str, ...], fraction: float, rounds: int = ROUNDS) -> DataFrame:
    """Fits ``weight`` of each combination to the ``to_<dimension>`` shares of ``fraction`` of all tokens.

    ``got_<dimension>`` is the share that the fitted weights give the combination's value.
    Rounds end when all targets are met, or when weights stay as they are because the
    tokens that exist can't meet them.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    budget = F.lit(float(total * fraction) or 1.0)
    cells = cells.withColumn("weight", F.col("tokens") / budget * fraction)
    held = {d: F.sum("weight").over(Window.partitionBy(d)) for d in dimensions}
    for i in range(rounds):
        cells = cells.withColumn("before", F.col("weight"))
        for d in dimensions:
            scaled = F.when(F.col("held") > 0, F.col("weight") * F.col(f"to_{d}") / F.col("held")).otherwise(0.0)
            cells = cells.withColumn("held", held[d]).withColumn("weight", F.least(scaled, F.col("tokens") / budget))
        cells = stored(cells.withColumns({f"got_{d}": held[d] for d in dimensions}).drop("held"), f"mix-{i}")
        gap = F.greatest(F.lit(0.0), *[F.abs(F.col(f"got_{d}") - F.col(f"to_{d}")) for d in dimensions])
        worst, moved = cells.agg(F.max(gap), F.max(F.abs(F.col("weight") - F.col("before")))).first()
        if worst is None or worst < CLOSE or moved < STILL:
            break
    probability = F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") * budget / F.col("tokens"))).otherwise(fraction)
    return cells.withColumn("probability", probability).drop("before")


def unmet_targets(fitted: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``dimension, value, target, reached`` of each value whose share of the tokens misses its target by ``CLOSE`` or more."""
    sides = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), F.col(f"to_{d}").alias("target"), F.col(f"got_{d}").alias("reached"))
        for d in dimensions])
    values = fitted.select(F.inline(sides)).groupBy("dimension", "value").agg(F.max("target").alias("target"), F.max("reached").alias("reached"))
    return values.where(F.abs(F.col("target") - F.col("reached")) >= CLOSE)


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    topic: Column | None = None,
    targets: dict[str, dict[str, float]] | None = None,
    fraction: float = FRACTION,
    flatten: float = FLATTEN,
    seed: int = 11,
) -> DataFrame:
    """The sampled rows of ``docs``, all columns kept, with ``topic``, ``n_tokens`` and ``probability`` added.

    ``targets`` maps a dimension (source, lang, topic) to wanted shares by value;
    ``fraction`` is the part of all tokens to keep. Columns of those added names that
    ``docs`` already has are replaced.
    """
    topic = text_length_topic(F.col("text")) if topic is None else topic
    marked = docs.withColumn("topic", topic).withColumn("n_tokens", token_count(F.col("text"))).drop("probability")
    cells = marked.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    cells = stored(cells, "mix-cells")
    for d in DIMENSIONS:
        cells = target_shares(cells, d, (targets or {}).get(d), flatten)
    fitted = rake(stored(cells, "mix-targets"), DIMENSIONS, fraction)
    for miss in unmet_targets(fitted).orderBy(F.desc(F.abs(F.col("target") - F.col("reached")))).limit(REPORTED).collect():
        log.warning("%s %s should get %.4f of the tokens and gets %.4f", *miss)
    chance = stored(fitted.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], "probability"), "mix-probabilities")
    same = F.lit(True)
    for d in DIMENSIONS:
        same &= F.col(d).eqNullSafe(F.col(f"_{d}"))
    ticket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(FINE)) / FINE
    return marked.join(chance, same).where(ticket < F.col("probability")).drop(*[f"_{d}" for d in DIMENSIONS])
