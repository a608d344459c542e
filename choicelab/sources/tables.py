"""Declared schemas of the survey tables and loaders for a folder of them.

Responses are raw as logged: every code is text, as a header-only CSV reader
gives it, and only ``submitted_at`` is a timestamp. Declaring the schema instead
of inferring it keeps reads cheap (no sampling pass) and stable across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESPONSE_TEXT_COLUMNS = (
    "ResponseID",
    "ExtendedSessionID",
    "UserID",
    "ScenarioOrder",
    "Intervention",
    "PedPed",
    "Barrier",
    "CrossingSignal",
    "AttributeLevel",
    "ScenarioTypeStrict",
    "ScenarioType",
    "DefaultChoice",
    "NonDefaultChoice",
    "DefaultChoiceIsOmission",
    "NumberOfCharacters",
    "DiffNumberOFCharacters",
    "Saved",
    "Template",
    "DescriptionShown",
    "LeftHand",
    "UserCountry3",
    "Review_age",
    "Review_education",
    "Review_gender",
    "Review_income",
    "Review_political",
    "Review_religious",
)

RESPONSES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RESPONSE_TEXT_COLUMNS]
    + [T.StructField("submitted_at", T.TimestampType(), True)]
)

CLUSTERS_SCHEMA = T.StructType(
    [
        T.StructField("ISO3", T.StringType(), True),
        T.StructField("Country", T.StringType(), True),
        T.StructField("Cluster", T.IntegerType(), True),
    ]
)

INDICES_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType(), True)
        for c in ("hdi_rank", "country", "country_code", "gii_2015", "gini_2015", "cpi_2015")
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The responses table of ``base_dir`` under the declared all-text schema."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(table_path(base_dir, "responses"))


def read_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country list with each country's cultural cluster."""
    return spark.read.schema(CLUSTERS_SCHEMA).parquet(table_path(base_dir, "country_clusters"))


def read_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw development-index sheet, every column text."""
    return spark.read.schema(INDICES_SCHEMA).parquet(table_path(base_dir, "country_indices"))
