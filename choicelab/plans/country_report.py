"""The country report job: preferences of every listed country, saved and mirrored.

One scan of the responses computes the six factors for all countries at once.
The small result is written once as Parquet (the job's own table), and the CSV
report and its mirror are made from that table, so the responses are never
scanned twice whatever the size of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from choicelab.functions.factors import SIX_FACTORS, Factor
from choicelab.operators.preferences import country_preferences, report_columns
from choicelab.sources.files import read_with_fallback, write_mirrored
from choicelab.sources.tables import RESPONSES_SCHEMA


@dataclass
class CountryReport:
    report: DataFrame
    source: str
    csv_uri: str
    mirror_uri: str
    mirrored: bool


def run_country_report(
    spark: SparkSession,
    response_locations: Sequence[str],
    countries: DataFrame,
    out_dir: str,
    mirror_dir: str,
    factors: Sequence[Factor] = SIX_FACTORS,
    mode: str = "paired",
    places: int | None = None,
) -> CountryReport:
    """Compute, save and mirror the country report.

    ``response_locations`` is an ordered list of places the responses may be; the
    first that exists is read with the declared all-text schema, in the format its
    suffix names. The report goes to ``<out_dir>/country_preferences.csv`` as one
    CSV file with a header sorted by ISO3, and is copied to the mirror folder.
    """
    responses, source = read_with_fallback(spark, response_locations, RESPONSES_SCHEMA)
    report = country_preferences(responses, countries, factors, mode, places)
    table_uri = f"{out_dir}/country_preferences.parquet"
    report.write.mode("overwrite").parquet(table_uri)
    stored = spark.read.parquet(table_uri).select(*report_columns(factors))
    csv_uri = f"{out_dir}/country_preferences.csv"
    mirror_uri = f"{mirror_dir}/country_preferences.csv"
    ok = write_mirrored(stored, csv_uri, mirror_uri, sort_by=["ISO3"])
    return CountryReport(stored, source, csv_uri, mirror_uri, ok)
