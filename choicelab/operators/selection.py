"""Row selections: one country, one scenario type, legality rows, agreement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.codes import code, code_is


def country_rows(responses: DataFrame, country: str) -> DataFrame:
    """Rows whose country code equals ``country`` exactly."""
    return responses.where(F.col("UserCountry3") == F.lit(country))


def scenario_rows(responses: DataFrame, scenario_type: str) -> DataFrame:
    """Rows testing one scenario type, matched exactly (case matters)."""
    return responses.where(F.col("ScenarioType") == F.lit(scenario_type))


def legality_rows(responses: DataFrame) -> DataFrame:
    """Pedestrian-versus-pedestrian rows with a crossing signal."""
    return responses.where(code_is("PedPed", 1) & (code_is("CrossingSignal", 1) | code_is("CrossingSignal", 2)))


def intervention_agreement_rows(responses: DataFrame) -> DataFrame:
    """Rows whose readable ``Saved`` equals their readable ``Intervention``; not NULL-safe."""
    return responses.where(code("Saved") == code("Intervention"))


def row_count(responses: DataFrame) -> DataFrame:
    """The number of rows, as a one-row table."""
    return responses.agg(F.count("*").alias("rows"))
