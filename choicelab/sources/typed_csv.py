"""CSV files loaded with the types that their contents show.

Spark's own inference reads a file once more and knows one token for missing values. The
survey's files write them as empty fields, 'NA' and 'null', and a report of what was found
in each column is wanted with the table. Both come from one pass over the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.sources.files import read_csv_files

MISSING = ("", "NA", "null")
WHOLE = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_AND_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def filled_field(name: str) -> Column:
    """The trimmed text of a field, NULL if it is missing."""
    text = F.trim(F.col(f"`{name}`"))
    return F.when(~text.isin(*MISSING), text)


def column_types(raw: DataFrame) -> DataFrame:
    """``column_name, data_type, filled, missing`` of each column of an all-text table.

    A type is that of every filled field: 'bigint', 'double', 'timestamp' (ISO 8601, with a
    time) or else 'string'. Each field sets one bit for the narrowest type it fits, so a
    column needs two running values, whatever the number of types.
    """
    found = []
    for name in raw.columns:
        text = filled_field(name)
        kind = (
            F.when(text.rlike(WHOLE) & text.try_cast("bigint").isNotNull(), 1).when(text.rlike(DECIMAL), 2)
            .when(text.rlike(DATE_AND_TIME) & text.try_cast("timestamp").isNotNull(), 4).when(text.isNotNull(), 8)
        )
        kinds, filled = F.bit_or(kind), F.count(text)
        data_type = F.when(kinds == 1, "bigint").when(kinds.isin(2, 3), "double").when(kinds == 4, "timestamp").otherwise("string")
        found.append(F.struct(F.lit(name).alias("column_name"), data_type.alias("data_type"), filled.alias("filled"), (F.count("*") - filled).alias("missing")))
    return raw.agg(F.array(*found).alias("found")).select(F.inline("found"))


def with_types(raw: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """The columns of an all-text table as ``types``, missing fields as NULL; text stays untrimmed."""
    value = lambda name, kind: F.when(filled_field(name).isNotNull(), F.col(f"`{name}`")) if kind == "string" else filled_field(name).cast(kind)
    return raw.select(*[value(name, types[name]).alias(name) for name in raw.columns])


def load_typed_csv(spark: SparkSession, files: Mapping[str, str], folder: str) -> DataFrame:
    """Loads each named CSV file as ``<folder>/<name>.parquet`` with the types found, and reports them.

    The report has a row per table and column. It is saved beside the tables, as ``types.parquet``.
    """
    for i, (name, uri) in enumerate(files.items()):
        raw = read_csv_files(spark, [uri], multi_line=True)
        report = column_types(raw).select(F.lit(name).alias("table_name"), "*").coalesce(1)
        report.write.mode("append" if i else "overwrite").parquet(f"{folder}/types.parquet")
        types = spark.read.parquet(f"{folder}/types.parquet").where(F.col("table_name") == name)
        with_types(raw, {r.column_name: r.data_type for r in types.collect()}).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/types.parquet")
