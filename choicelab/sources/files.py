"""Format-aware readers and writers, with fallback locations and mirrored copies.

The format of a location is its last suffix that is not a compression suffix, so
``answers.v2.csv.gz`` is CSV. Text formats always carry a header, and timestamps
are written to the microsecond so that a round trip loses nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.sources.csv_records import split_large_files

log = logging.getLogger(__name__)

FORMATS = ("csv", "json", "parquet", "orc")
COMPRESSION_SUFFIXES = ("gz", "gzip", "bz2", "zst", "zstd", "lz4", "snappy", "deflate", "xz", "zlib")
_CODEC_FOR_SUFFIX = {"gz": "gzip", "gzip": "gzip", "bz2": "bzip2", "zst": "zstd", "zstd": "zstd",
                     "lz4": "lz4", "snappy": "snappy", "deflate": "deflate", "xz": "xz", "zlib": "zlib"}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def format_for_path(uri: str) -> str:
    """The data format a location names by its suffix."""
    name = uri.rstrip("/").rsplit("/", 1)[-1]
    parts = name.lower().split(".")[1:]
    while parts and parts[-1] in COMPRESSION_SUFFIXES:
        parts.pop()
    if not parts or parts[-1] not in FORMATS:
        raise ValueError(f"cannot tell the format of {uri!r}; expected a suffix among {FORMATS}")
    return parts[-1]


def compression_for_path(uri: str) -> str | None:
    """The codec a trailing compression suffix asks for, if any."""
    name = uri.rstrip("/").rsplit("/", 1)[-1].lower()
    last = name.rsplit(".", 1)[-1] if "." in name else ""
    return _CODEC_FOR_SUFFIX.get(last)


def _text_options(fmt: str, writing: bool = False, null_value: str = "") -> dict[str, str]:
    if fmt == "csv":
        # Empty text is written as a quoted empty field. A reader maps an empty field,
        # quoted or not, to ``null_value`` first, so NULL and empty text stay apart
        # only with a distinct NULL token such as \N.
        opts = {"header": "true", "timestampFormat": TIMESTAMP_FORMAT, "nullValue": null_value, "escape": '"',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        opts["emptyValue"] = '""' if writing else ""
        return opts
    if fmt == "json":
        return {"timestampFormat": TIMESTAMP_FORMAT}
    return {}


def read_by_extension(
    spark: SparkSession, uri: str, schema: T.StructType | None = None, null_value: str = ""
) -> DataFrame:
    """Read ``uri`` in the format its suffix names; CSV has a header, whose names decide which column is which.

    Without a schema, CSV columns are all text, as a header-only reader gives them.
    """
    fmt = format_for_path(uri)
    if fmt == "csv":
        return read_csv_files(spark, [uri], schema, null_value)
    reader = spark.read.format(fmt).options(**_text_options(fmt, null_value=null_value))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def csv_header_schema(spark: SparkSession, uri: str) -> T.StructType:
    """The columns a CSV location names in its header, all text."""
    names = spark.read.csv(uri, header=True, escape='"').columns
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def typed_by_name(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from an all-text frame, found by name; a missing one is an error that names it."""
    missing = [f.name for f in schema if f.name not in raw.columns]
    if missing:
        raise ValueError(f"the CSV header lacks {', '.join(missing)}")
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def read_csv_files(
    spark: SparkSession, uris: Sequence[str], schema: T.StructType | None = None, null_value: str = "", multi_line: bool = False
) -> DataFrame:
    """One table from CSV locations that may order their columns differently.

    Each location's own header says where its columns are; files within a location
    must share one order, or reading fails. ``multi_line`` reads quoted line breaks; large
    files are then read twice, in splits.
    """
    options = _text_options("csv", null_value=null_value) | {"enforceSchema": "false", "multiLine": str(multi_line).lower()}
    alike: dict[tuple[str, ...], list[str]] = {}
    for uri in uris:
        alike.setdefault(tuple(csv_header_schema(spark, uri).names), []).append(uri)
    frames = []
    for names, own in alike.items():
        raw = spark.read.options(**options).schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(own)
        if multi_line:
            raw = split_large_files(raw, own, options)
        frames.append(raw if schema is None else typed_by_name(raw, schema))
    return reduce(DataFrame.unionByName, frames)


def read_with_fallback(
    spark: SparkSession, uris: Sequence[str], schema: T.StructType | None = None
) -> tuple[DataFrame, str]:
    """Read the first location of ``uris`` that exists.

    Only a missing path moves on to the next location; any other error is raised.
    Executors read the chosen location in place, nothing is copied through the
    driver. Returns the frame and the location used.
    """
    last: Exception | None = None
    for uri in uris:
        try:
            return read_by_extension(spark, uri, schema), uri
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            log.info("no data at %s, trying the next location", uri)
            last = err
    raise FileNotFoundError(f"none of the locations exist: {list(uris)}") from last


def write_by_extension(
    df: DataFrame,
    uri: str,
    mode: str = "overwrite",
    partition_by: Iterable[str] = (),
    null_value: str = "",
) -> None:
    """Write ``df`` in the format the suffix of ``uri`` names, with a save mode."""
    fmt = format_for_path(uri)
    writer = df.write.format(fmt).mode(mode).options(**_text_options(fmt, True, null_value))
    codec = compression_for_path(uri)
    if codec is not None:
        writer = writer.option("compression", codec)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(uri)


def write_csv_report(df: DataFrame, uri: str, sort_by: Sequence[str], mode: str = "overwrite") -> None:
    """Save a small result as one CSV file with a header, rows sorted by ``sort_by``.

    Only for reports whose size is bounded (one row per country, say): all rows go
    through one task.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*sort_by)
        .write.mode(mode)
        .options(**_text_options("csv", writing=True))
        .csv(uri)
    )


def write_mirrored(
    df: DataFrame,
    primary: str,
    mirror: str,
    mode: str = "overwrite",
    sort_by: Sequence[str] | None = None,
) -> bool:
    """Write ``df`` to ``primary``, then copy what was written to ``mirror``.

    The mirror is made from the written primary, so both hold the same rows and the
    source plan runs once. With ``sort_by`` both copies are single sorted CSV
    reports. A failure on the mirror leaves the primary in place and returns False;
    a failure on the primary is raised.
    """

    def save(frame: DataFrame, uri: str) -> None:
        if sort_by is not None:
            write_csv_report(frame, uri, sort_by, mode)
        else:
            write_by_extension(frame, uri, mode)

    save(df, primary)
    spark = df.sparkSession
    try:
        written = read_by_extension(spark, primary, df.schema)
        save(written, mirror)
    except Exception as err:  # the mirror is best effort by design
        log.warning("mirror copy to %s failed: %s", mirror, err)
        return False
    log.info("mirror copy written to %s", mirror)
    return True
