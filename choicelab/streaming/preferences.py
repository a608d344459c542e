"""Streaming preference counts: per country, per UTC day and country, distinct respondents.

Each job reads response files as they arrive with the declared all-text schema,
keeps its running aggregates in Spark's state store, and after every micro-batch
writes the changed rows to a changelog table. The checkpoint folder records both
the files already read and the state, so a restart neither loses nor double
counts rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from choicelab.functions.codes import utc_day
from choicelab.functions.factors import SIX_FACTORS
from choicelab.operators.preferences import COUNTRY, count_columns, to_long, with_share
from choicelab.sources.files import csv_header_schema, typed_by_name
from choicelab.sources.tables import RESPONSES_SCHEMA
from choicelab.streaming.changelog import changelog_writer, current_rows


@dataclass
class StreamSettings:
    """Where a stream reads and writes, and how it is triggered."""

    source: str
    table_dir: str
    checkpoint_dir: str
    file_format: str = "parquet"
    max_files_per_trigger: int | None = None
    available_now: bool = True
    processing_time: str | None = None


def response_stream(spark: SparkSession, s: StreamSettings) -> DataFrame:
    """Response files as they arrive; CSV columns are found by the header of the files already there."""
    csv = s.file_format == "csv"
    schema = csv_header_schema(spark, s.source) if csv else RESPONSES_SCHEMA
    reader = spark.readStream.schema(schema).format(s.file_format)
    if csv:
        reader = reader.options(header="true", enforceSchema="false", escape='"')
    if s.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", s.max_files_per_trigger)
    rows = reader.load(s.source)
    return typed_by_name(rows, RESPONSES_SCHEMA) if csv else rows


def start_stream(rows: DataFrame, s: StreamSettings, name: str, write: Callable[[DataFrame, int], None],
                 output_mode: str = "update") -> StreamingQuery:
    """Hand every micro-batch of ``rows`` to ``write``, triggered as the settings say."""
    w = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", s.checkpoint_dir)
        .queryName(name)
    )
    if s.processing_time:
        w = w.trigger(processingTime=s.processing_time)
    elif s.available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _start(agg: DataFrame, s: StreamSettings, name: str) -> StreamingQuery:
    return start_stream(agg, s, name, changelog_writer(s.table_dir))


def start_country_preferences(spark: SparkSession, s: StreamSettings) -> StreamingQuery:
    """Running factor counts per country, updated after each batch."""
    rows = response_stream(spark, s).where(F.col(COUNTRY).isNotNull())
    agg = rows.groupBy(COUNTRY).agg(*count_columns(SIX_FACTORS))
    return _start(agg, s, "country_preferences_stream")


def country_preferences_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """``UserCountry3, factor, k, n, p`` from the stream's table, factors with ``n > 0``."""
    wide = current_rows(spark, table_dir, [COUNTRY])
    long = to_long(wide, [COUNTRY], SIX_FACTORS).where(F.col("n") > 0)
    return with_share(long).select(COUNTRY, "factor", "k", "n", "p")


def start_daily_preferences(spark: SparkSession, s: StreamSettings, lateness: str = "21 days") -> StreamingQuery:
    """Per UTC day and country, factor counts with late answers counted in their own day.

    Event time is ``submitted_at``; a day's state is kept until the watermark,
    the latest event time seen minus ``lateness``, passes its end.
    """
    rows = response_stream(spark, s).where(F.col(COUNTRY).isNotNull())
    agg = (
        rows.withWatermark("submitted_at", lateness)
        .groupBy(F.window("submitted_at", "1 day").alias("w"), COUNTRY)
        .agg(*count_columns(SIX_FACTORS))
        .select(utc_day(F.col("w.start")).alias("day"), "*")
        .drop("w")
    )
    return _start(agg, s, "daily_preferences_stream")


def daily_preferences_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """``day, UserCountry3, factor, k, n, p`` from the daily stream's table."""
    wide = current_rows(spark, table_dir, ["day", COUNTRY])
    long = to_long(wide, ["day", COUNTRY], SIX_FACTORS).where(F.col("n") > 0)
    return with_share(long).select("day", COUNTRY, "factor", "k", "n", "p")


def start_distinct_users(spark: SparkSession, s: StreamSettings) -> StreamingQuery:
    """Running distinct respondents per country.

    The set of respondents seen is the state of a streaming de-duplication keyed by
    ``(country, respondent)``, spread over tasks by that pair, so a large country
    does not sit in one task; the count per country is aggregated after it.
    """
    rows = response_stream(spark, s).where(F.col(COUNTRY).isNotNull()).select(COUNTRY, "UserID")
    agg = rows.dropDuplicates([COUNTRY, "UserID"]).groupBy(COUNTRY).agg(F.count("*").alias("users"))
    return _start(agg, s, "distinct_users_stream")


def distinct_users_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """``UserCountry3, users`` from the distinct-users stream's table."""
    return current_rows(spark, table_dir, [COUNTRY]).select(COUNTRY, "users")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
