"""Column-level steps of the analysis: projections, renames, typed codes, missing answers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.codes import unstated, whole_code

# The columns the preference measures read.
ANALYSIS_COLUMNS = (
    "UserID", "UserCountry3", "Saved", "Intervention", "CrossingSignal", "PedPed", "ScenarioType", "AttributeLevel",
)
# The self-reported demographics.
DEMOGRAPHIC_COLUMNS = (
    "Review_age", "Review_education", "Review_gender", "Review_income", "Review_political", "Review_religious",
)


def project_columns(df: DataFrame, which: str | Sequence[str] = "analysis") -> DataFrame:
    """Keep the analysis columns, those plus demographics ('profile'), a given list, or all ('all')."""
    if which == "all":
        return df
    if which == "analysis":
        return df.select(*ANALYSIS_COLUMNS)
    if which == "profile":
        return df.select(*ANALYSIS_COLUMNS, *DEMOGRAPHIC_COLUMNS)
    if isinstance(which, str):
        return df.select(which)
    return df.select(*which)


def rename_columns(df: DataFrame, names: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by a mapping of old to new names, or by position from a full list of names."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def cast_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace text codes by integers where they read as whole numbers, else NULL."""
    return df.withColumns({c: whole_code(c) for c in columns})


def filter_stated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose every listed answer is stated: not NULL, empty or the text 'null'."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~unstated(c)
    return df.where(cond)


def drop_unusable_groups(long: DataFrame, value: str = "p", count: str = "n") -> DataFrame:
    """Drop group rows with an empty sample or a missing share, judged on this factor only."""
    return long.where((F.col(count) != 0) & F.col(count).isNotNull() & F.col(value).isNotNull())
