"""A stored table of visits, kept up to date as response files arrive.

Late rows may extend a visit or join two into one, so the stream keeps all answers it
has seen, reduced to slots, and after every micro-batch works out anew the visits of the
respondents in it. Both tables are partitioned by batch and a replayed batch replaces its
own rows, so a restart neither loses nor doubles visits. A respondent's current visits
are those of the latest batch they appear in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from choicelab.operators.visits import GAP_MINUTES, answer_slots, visits
from choicelab.streaming.changelog import changelog_writer
from choicelab.streaming.preferences import StreamSettings, response_stream, start_stream

SLOTS_SCHEMA = "UserID string, slot bigint, ResponseID string, first_at timestamp, last_at timestamp, batch_id bigint"
VISITS_SCHEMA = "UserID string, first_at timestamp, last_at timestamp, answers bigint, complete boolean, batch_id bigint"


def start_visits(spark: SparkSession, s: StreamSettings, gap_minutes: float = GAP_MINUTES,
                 lateness: str | None = None) -> StreamingQuery:
    """Visits per respondent, updated after each batch; the gap must stay the same for a table's whole life.

    Every row counts, however late. With ``lateness``, for example '21 days', rows older than
    the latest time of earlier batches minus that are left out.
    """
    rows = response_stream(spark, s).select("UserID", "ResponseID", "submitted_at")
    if lateness:
        # a streaming de-duplication is what drops rows behind the watermark
        rows = rows.withWatermark("submitted_at", lateness).dropDuplicates()
    write_slots, write_visits = changelog_writer(f"{s.table_dir}/slots"), changelog_writer(f"{s.table_dir}/visits")

    def update(batch: DataFrame, batch_id: int) -> None:
        write_slots(answer_slots(batch, gap_minutes), batch_id)
        seen = batch.sparkSession.read.schema(SLOTS_SCHEMA).parquet(f"{s.table_dir}/slots").where(F.col("batch_id") <= batch_id)
        here = seen.where(F.col("batch_id") == batch_id).select("UserID").distinct()
        write_visits(visits(seen.join(here, "UserID", "left_semi"), gap_minutes), batch_id)

    return start_stream(rows, s, "visits_stream", update, "append")


def visits_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """``UserID, first_at, last_at, answers, complete`` from the stream's table, open visits included."""
    log = spark.read.schema(VISITS_SCHEMA).parquet(f"{table_dir}/visits")
    latest = log.groupBy("UserID").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["UserID", "batch_id"], "left_semi").drop("batch_id")
