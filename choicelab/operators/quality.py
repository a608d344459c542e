"""Validation, typing and de-duplication of raw responses, and load monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.functions.codes import CODE_COLUMNS, code, whole_code

# Code columns checked on load, in the order a failure is reported, with their
# allowed whole values.
VALIDATED_CODES = (
    ("ScenarioOrder", tuple(range(1, 14))),
    ("Saved", (0, 1)),
    ("Intervention", (0, 1)),
    ("PedPed", (0, 1)),
    ("Barrier", (0, 1)),
    ("CrossingSignal", (0, 1, 2)),
    ("LeftHand", (0, 1)),
)

#: Bits of the map of panels that may have copies. They lie in two million words at most, whatever the number of rows.
MARKED_PLACES = 1 << 27

TYPED_COLUMNS = (
    "ResponseID", "ExtendedSessionID", "UserID", "ScenarioOrder", "Saved", "Intervention", "PedPed",
    "Barrier", "CrossingSignal", "LeftHand", "ScenarioType", "AttributeLevel", "Template", "UserCountry3",
    "Review_gender", "Review_age", "submitted_at",
)


def _missing_code(c: str) -> Column:
    x = F.col(c)
    return x.isNull() | (F.trim(x) == F.lit("")) | (F.trim(x) == F.lit("NA"))


def code_fails(c: str, allowed: tuple[int, ...]) -> Column:
    """True when a present code does not read as one of ``allowed``."""
    ok = code(c).isin([float(v) for v in allowed])
    return ~_missing_code(c) & ~F.coalesce(ok, F.lit(False))


def failure_reason() -> Column:
    """The name of the first code column that fails, NULL when all pass."""
    expr = None
    for c, allowed in VALIDATED_CODES:
        expr = F.when(code_fails(c, allowed), F.lit(c)) if expr is None else expr.when(
            code_fails(c, allowed), F.lit(c))
    return expr


def quarantined(responses: DataFrame) -> DataFrame:
    """Rows with an unreadable or out-of-range code, all columns kept, plus ``reason``."""
    return responses.withColumn("reason", failure_reason()).where(F.col("reason").isNotNull())


def _blank_or_null_text(c: str) -> Column:
    x = F.col(c)
    return F.when((F.trim(x) == F.lit("")) | (x == F.lit("null")), F.lit(None).cast("string")).otherwise(x)


def typed_responses(responses: DataFrame) -> DataFrame:
    """Rows that pass validation, with codes as integers and unstated text as NULL."""
    ok = responses.where(failure_reason().isNull())
    cols = []
    for c in TYPED_COLUMNS:
        if c in dict(VALIDATED_CODES):
            cols.append(whole_code(c).alias(c))
        elif c in ("UserCountry3", "Review_gender", "Review_age"):
            cols.append(_blank_or_null_text(c).alias(c))
        else:
            cols.append(F.col(c))
    return ok.select(*cols)


def mark_repeats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``_marked``, false only where no other row has the same ``keys``.

    Few panels have copies, so only hashes of the keys are shuffled to find them, and those
    that repeat are marked in a bit map. A place in it that keys share by chance marks a row
    without copies too. ``rows`` are read twice and must be the same each time.
    """
    bucket, bit = F.shiftright("_place", 6), F.expr("int(_place & 63)")
    repeated = rows.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count("*").alias("rows")).where("rows > 1")
    marks = repeated.select(F.pmod("_key", F.lit(MARKED_PLACES)).alias("_place")).groupBy(bucket.alias("_bucket")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    placed = rows.withColumn("_place", F.pmod(F.xxhash64(*keys), F.lit(MARKED_PLACES))).withColumn("_bucket", bucket)
    marked = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return placed.join(F.broadcast(marks), "_bucket", "left").select(*rows.columns, marked.alias("_marked"))


def dedupe_panels(responses: DataFrame) -> DataFrame:
    """One row per panel (``ResponseID`` and the ``LeftHand`` code); copies agree, any is kept.

    ``dropDuplicates`` compares just the rows that may have copies. The responses are read
    three times and must be the same each time.
    """
    rows = mark_repeats(responses.withColumn("_lh", code("LeftHand")), ["ResponseID", "_lh"])
    compared = rows.where("_marked").dropDuplicates(["ResponseID", "_lh"])
    return rows.where("NOT _marked").select(responses.columns).unionByName(compared.select(responses.columns))


def pair_panels(responses: DataFrame, codes: Sequence[str] = ()) -> DataFrame:
    """One row per scenario joining its panels into one choice.

    Each of the code columns ``codes`` is added for both sides, as ``left_<column>`` and
    ``right_<column>``.

    A single grouped aggregation by ``ResponseID``: copies of a panel are identical,
    so the per-side maxima are unaffected by them, and ``panels`` counts distinct
    ``LeftHand`` codes.
    """
    lh = code("LeftHand")
    saved = code("Saved").try_cast("int")
    left = lh == F.lit(1.0)
    right = lh == F.lit(0.0)
    g = responses.groupBy("ResponseID").agg(
        F.max("UserID").alias("UserID"),
        F.max("UserCountry3").alias("UserCountry3"),
        F.max("ScenarioType").alias("ScenarioType"),
        F.size(F.collect_set(F.coalesce(lh, F.lit(-1.0)))).cast("int").alias("panels"),
        F.max(F.when(left, F.col("AttributeLevel"))).alias("left_level"),
        F.max(F.when(right, F.col("AttributeLevel"))).alias("right_level"),
        F.max(F.when(left, saved)).alias("left_saved"),
        F.max(F.when(right, saved)).alias("right_saved"),
        *[F.max(F.when(side, code(c))).alias(f"{name}_{c}") for c in codes for name, side in (("left", left), ("right", right))],
    )
    spared = (
        F.when((F.col("panels") == 2) & (F.col("left_saved") == 1) & (F.col("right_saved") == 0), F.col("left_level"))
        .when((F.col("panels") == 2) & (F.col("left_saved") == 0) & (F.col("right_saved") == 1), F.col("right_level"))
    )
    return g.select("ResponseID", "UserID", "UserCountry3", "ScenarioType", "panels", "left_level", "right_level",
                    "left_saved", "right_saved", spared.alias("spared_level"),
                    *[f"{side}_{c}" for c in codes for side in ("left", "right")])


def session_summary(responses: DataFrame, full_length: int = 13) -> DataFrame:
    """Per game session: respondent, distinct scenarios, rows, completeness and time range.

    Rows are first reduced per session and scenario, then per session, so distinct
    scenarios are counted without holding a session's ids in one buffer, however
    many rows a single session id collects.
    """
    per_scenario = responses.groupBy("ExtendedSessionID", "ResponseID").agg(
        F.max("UserID").alias("UserID"),
        F.count("*").alias("rows"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    )
    g = per_scenario.groupBy("ExtendedSessionID").agg(
        F.max("UserID").alias("UserID"),
        F.count("ResponseID").alias("scenarios"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return g.select("ExtendedSessionID", "UserID", "scenarios", "rows",
                    (F.col("scenarios") >= full_length).alias("complete"), "first_at", "last_at")


def data_quality_report(responses: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty texts, 'null' texts and unreadable codes.

    One global aggregation computes every count of every column in a single scan.
    """
    aggs = [F.count("*").alias("_rows")]
    names = []
    for field in responses.schema.fields:
        c = field.name
        x = F.col(c)
        names.append(c)
        aggs.append(F.count_if(x.isNull()).alias(f"{c}__nulls"))
        if field.dataType.simpleString() == "string":
            t = F.trim(x)
            aggs.append(F.count_if(t == F.lit("")).alias(f"{c}__empties"))
            aggs.append(F.count_if(F.lower(t) == F.lit("null")).alias(f"{c}__null_texts"))
            if c in CODE_COLUMNS:
                aggs.append(F.count_if((t != F.lit("")) & code(c).isNull()).alias(f"{c}__unreadable"))
    totals = responses.agg(*aggs)

    def stat(c: str, s: str) -> Column:
        return F.col(f"{c}__{s}") if f"{c}__{s}" in totals.columns else F.lit(0).cast("bigint")

    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), stat(c, "nulls").alias("nulls"),
                 stat(c, "empties").alias("empties"), stat(c, "null_texts").alias("null_texts"),
                 stat(c, "unreadable").alias("unreadable"))
        for c in names
    ])
    return totals.select(F.inline(rows))
