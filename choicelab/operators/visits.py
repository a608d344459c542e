"""Visits: runs of a respondent's answers without a long pause, found from times alone.

Answers are first reduced to slots as long as the pause that ends a visit. Two answers
in one slot always belong to the same visit, so only slots are put in order, and a
respondent with very many rows has no more slots than the survey has time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 5


def _gap_micros(gap_minutes: float) -> int:
    return int(gap_minutes * 60_000_000)


def answer_slots(responses: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """``UserID, slot, ResponseID, first_at, last_at``: each answer once per slot, however often its rows repeat.

    Rows without a respondent or a time take no part.
    """
    slot = F.floor(F.unix_micros("submitted_at") / _gap_micros(gap_minutes)).alias("slot")
    return responses.where("UserID IS NOT NULL AND submitted_at IS NOT NULL").groupBy("UserID", slot, "ResponseID").agg(
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"))


def visits(slots: DataFrame, gap_minutes: float = GAP_MINUTES, full_length: int = 13) -> DataFrame:
    """``UserID, first_at, last_at, answers, complete`` of every visit, from ``answer_slots`` with the same gap.

    A visit ends when the respondent's next row comes more than the gap later. The slots
    may hold an answer several times; it counts once per visit.
    """
    spans = slots.groupBy("UserID", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    order = Window.partitionBy("UserID").orderBy("slot")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    placed = spans.withColumn("pause", pause).select(
        "UserID", "slot",
        F.last(F.when(F.col("pause").isNull() | (F.col("pause") > _gap_micros(gap_minutes)), F.col("first_at")), ignorenulls=True)
        .over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("visit"))
    answers = slots.join(placed, ["UserID", "slot"]).groupBy("UserID", "visit", "ResponseID").agg(F.max("last_at").alias("last_at"))
    return answers.groupBy("UserID", F.col("visit").alias("first_at")).agg(
        F.max("last_at").alias("last_at"), F.count("ResponseID").alias("answers")
    ).withColumn("complete", F.col("answers") >= full_length)
