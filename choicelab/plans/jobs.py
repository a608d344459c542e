"""Jobs that read raw files and write tables: ingest, export, extracts and reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.operators.groups import CLUSTER_NAMES
from choicelab.operators.quality import TYPED_COLUMNS, VALIDATED_CODES, quarantined, typed_responses
from choicelab.operators.sampling import limit_rows
from choicelab.sources.files import format_for_path, read_by_extension, write_by_extension
from choicelab.sources.tables import RESPONSES_SCHEMA


# NULL marker of text exports, distinct from empty text.
EXPORT_NULL = "\\N"


def typed_schema() -> T.StructType:
    codes = {c for c, _ in VALIDATED_CODES}
    fields = []
    for c in TYPED_COLUMNS:
        if c in codes:
            fields.append(T.StructField(c, T.IntegerType(), True))
        elif c == "submitted_at":
            fields.append(T.StructField(c, T.TimestampType(), True))
        else:
            fields.append(T.StructField(c, T.StringType(), True))
    return T.StructType(fields)


@dataclass
class IngestResult:
    typed: DataFrame
    quarantine: DataFrame
    typed_uri: str
    quarantine_uri: str


def ingest_responses(spark: SparkSession, source: str, target_dir: str) -> IngestResult:
    """Load raw response files into a typed table partitioned by country.

    The files are read with the declared all-text schema. Rows with a code that
    cannot be read as an allowed value go, with the failing column named, to
    ``<target_dir>/quarantine``; the rest, typed, to ``<target_dir>/responses``,
    one partition folder per country and the NULL country in its own. Both writes
    overwrite, and a job writes its files only on commit, so a rerun after a stop
    replaces the output and never duplicates rows.

    Rows are dealt to tasks by country before the write, large countries to several
    and small ones together, so the number of files follows the size of the data.
    """
    raw = read_by_extension(spark, source, RESPONSES_SCHEMA)
    quarantine_uri = f"{target_dir}/quarantine"
    typed_uri = f"{target_dir}/responses"
    quarantined(raw).write.mode("overwrite").parquet(quarantine_uri)
    typed = typed_responses(raw)
    typed.hint("rebalance", "UserCountry3").write.mode("overwrite").partitionBy("UserCountry3").parquet(typed_uri)
    stored = spark.read.schema(typed_schema()).parquet(typed_uri).select(*TYPED_COLUMNS)
    q = spark.read.parquet(quarantine_uri)
    return IngestResult(stored, q, typed_uri, quarantine_uri)


#: Characters that a line of CSV can't hold as they are, and what stands for them.
CSV_CODES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\\", "%5C"))


def _coded(df: DataFrame, codes: Iterable[tuple[str, str]]) -> DataFrame:
    """``df`` with each pair's first text replaced by its second, pair by pair, in all text columns."""
    columns = {}
    for field in df.schema:
        if field.dataType == T.StringType():
            value = F.col(field.name)
            for old, new in codes:
                value = F.replace(value, F.lit(old), F.lit(new))
            columns[field.name] = value
    return df.withColumns(columns)


def export_by_country(df: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` partitioned by country in the format ``target`` names, then read it back.

    A folder name can't tell NULL from empty text, so the country also stays in the data
    as ``country_text`` and is restored from there. CSV marks NULL as \\N and writes
    line breaks as %0A and %0D, which keeps a row on one line and files splittable.
    """
    csv = format_for_path(target) == "csv"
    rows = (_coded(df, CSV_CODES) if csv else df).withColumn("country_text", F.col("UserCountry3"))
    write_by_extension(rows.hint("rebalance", "UserCountry3"), target, mode, partition_by=["UserCountry3"], null_value=EXPORT_NULL)
    stored = T.StructType([f for f in rows.schema if f.name != "UserCountry3"])
    back = read_by_extension(df.sparkSession, target, stored, null_value=EXPORT_NULL)
    back = back.withColumn("UserCountry3", F.col("country_text")).select(*df.columns)
    return _coded(back, [(new, old) for old, new in reversed(CSV_CODES)]) if csv else back


def extract_name(source: str, lines: int) -> str:
    """``<stem>_<lines>.<ext>`` beside ``source``."""
    folder, _, name = source.rstrip("/").rpartition("/")
    stem, dot, ext = name.partition(".")
    return f"{folder}/{stem}_{lines}{dot}{ext}"


def head_extract(df: DataFrame, lines: int) -> DataFrame:
    """The first ``lines - 1`` rows in arrival order (a header counts as a line)."""
    if not isinstance(lines, int):
        raise TypeError("lines must be an integer")
    return limit_rows(df, max(lines - 1, 0))


def write_head_extract(spark: SparkSession, source: str, lines: int = 10_000,
                       target_dir: str | None = None) -> tuple[DataFrame, str]:
    """Save a trial extract of ``source`` as ``<stem>_<lines>.<ext>`` in its format.

    The extract goes beside the source unless ``target_dir`` is given. Returns the
    extract read back and its location.
    """
    format_for_path(source)
    df = read_by_extension(spark, source, RESPONSES_SCHEMA)
    target = extract_name(source, lines)
    if target_dir is not None:
        target = f"{target_dir.rstrip('/')}/{target.rpartition('/')[2]}"
    write_by_extension(head_extract(df, lines).coalesce(1), target, "overwrite")
    back = read_by_extension(spark, target, RESPONSES_SCHEMA)
    return back, target


def write_text_report(table: DataFrame, uri: str, title: str, sort_by: Sequence[str | Column]) -> None:
    """Write a small table as a title and a Markdown table in one text file, rows sorted by ``sort_by``.

    Numbers are written in full, so that ``read_text_report`` returns them unchanged. Only
    for reports of bounded size: all rows go through one task. Text must not hold ``|``.
    """
    line = lambda cells: F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    order = Window.orderBy(*sort_by)
    body = table.select(F.row_number().over(order).alias("at"), line([F.coalesce(F.col(c).cast("string"), F.lit("")) for c in table.columns]).alias("value"))
    names = "| " + " | ".join(table.columns) + " |"
    top = table.sparkSession.createDataFrame([(-2, title), (-1, names), (0, "|" + " --- |" * len(table.columns))], "at int, value string")
    top.unionByName(body).repartition(1).sortWithinPartitions("at").select("value").write.mode("overwrite").text(uri)


def read_text_report(spark: SparkSession, uri: str, schema: T.StructType) -> DataFrame:
    """The table of a text report; an empty cell is NULL."""
    head = ["| " + " | ".join(schema.names) + " |", "|" + " --- |" * len(schema)]
    lines = spark.read.text(uri).where(F.startswith("value", F.lit("| ")) & ~F.col("value").isin(head))
    cells = F.split("value", r"\|")
    return lines.select(*[F.nullif(F.trim(cells[i + 1]), F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])


def write_matrix_report(matrix: DataFrame, uri: str, title: str) -> None:
    """Write a p-value matrix between clusters as a text report, in the order of the cluster ids."""
    names = F.array(*[F.lit(CLUSTER_NAMES[c]) for c in sorted(CLUSTER_NAMES)])
    write_text_report(matrix, uri, title, [F.array_position(names, F.col("cluster_name"))])
