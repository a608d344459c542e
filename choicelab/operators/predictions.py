"""Predicts which panel of a scenario is spared, with and without the respondent's country.

A prediction is the share of others who spared the left panel of a like scenario. Scenarios are
alike in steps: the same levels on both sides, then also the same swerve and signals, then
also the same country. Each step's share is drawn towards that of the step before it, the more
so the fewer answers it rests on.

Respondents are dealt into folds by their id, and a fold is predicted from the answers of the
others only, so nobody's own answers are used. All of this works on counts: one aggregation
of the scenarios, and one join that looks up their predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.operators.preferences import COUNTRY
from choicelab.operators.quality import pair_panels

FOLDS = 10
LEVELS = ("left_level", "right_level")
DESIGN = ("left_Intervention", "left_CrossingSignal", "right_CrossingSignal", "left_Barrier", "right_Barrier")
#: Answers that the share of the step before counts for: levels, design, country.
STRENGTHS = (2.0, 20.0, 100.0)


def decided_scenarios(responses: DataFrame) -> DataFrame:
    """Scenarios with exactly one of two panels spared: ``left_spared`` and what the respondent saw."""
    pairs = pair_panels(responses, ("Intervention", "CrossingSignal", "Barrier"))
    decided = pairs.where("panels = 2 AND left_saved IN (0, 1) AND right_saved = 1 - left_saved")
    return decided.select("ResponseID", "UserID", COUNTRY, *LEVELS, *DESIGN, (F.col("left_saved") == 1).alias("left_spared"))


def _text_key(*columns: str) -> Column:
    """One text for the values of several columns, NULL being a value of its own."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def predict_choices(scenarios: DataFrame, folds: int = FOLDS, strengths: tuple[float, float, float] = STRENGTHS) -> DataFrame:
    """``ResponseID``, ``left_spared`` and its predicted chance without (``p_base``) and with the country (``p_country``).

    ``scenarios`` are ``decided_scenarios``, which are read twice: pass a stored table.
    """
    keyed = scenarios.select(
        "ResponseID", "left_spared", F.pmod(F.xxhash64("UserID"), F.lit(folds)).alias("fold"),
        _text_key(*LEVELS).alias("levels"), _text_key(*DESIGN).alias("design"), _text_key(COUNTRY).alias("country"))
    steps = ["levels", "design", "country"]
    cells = keyed.groupBy("fold", *steps).agg(F.count_if("left_spared").alias("k"), F.count("*").alias("n"))

    def others(c: str, keys: list[str]) -> Column:
        """The sum of ``c`` over all folds but the row's own."""
        return F.sum(c).over(Window.partitionBy(*keys)) - F.sum(c).over(Window.partitionBy(*keys, "fold"))

    share = F.lit(0.5)
    for i, strength in enumerate(strengths):
        cells = cells.withColumn(f"p{i}", (others("k", steps[: i + 1]) + strength * share) / (others("n", steps[: i + 1]) + strength))
        share = F.col(f"p{i}")
    found = cells.select("fold", *steps, F.col("p1").alias("p_base"), F.col("p2").alias("p_country"))
    return keyed.join(found, ["fold", *steps]).select("ResponseID", "left_spared", "p_base", "p_country")


def prediction_losses(predictions: DataFrame) -> DataFrame:
    """One row: ``scenarios``, and the mean logarithmic loss of both predictions (``loss_base``, ``loss_country``)."""
    loss = lambda p: -F.avg(F.ln(F.when(F.col("left_spared"), F.col(p)).otherwise(1 - F.col(p))))
    return predictions.agg(F.count("*").alias("scenarios"), loss("p_base").alias("loss_base"), loss("p_country").alias("loss_country"))
