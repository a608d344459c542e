"""The country report kept current as deliveries of raw responses come in.

A delivery may repeat rows, overlap earlier deliveries and hold bad rows. Loading one
writes into new folders of the store: its panels not seen before, its rows set aside with
the reason, and the report over all panels. Only then one row of the log makes all of
it count, so a load that stopped halfway leaves the earlier report in place and the
delivery can be loaded again. Deliveries are loaded one at a time.

Panels lie by month of answer, as copies of a panel agree; finding the new ones reads
only the months that the delivery covers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.functions.factors import SIX_FACTORS
from choicelab.operators.preferences import COUNTRY, count_columns, to_long, with_share
from choicelab.operators.quality import dedupe_panels, failure_reason, quarantined, typed_responses

LOG_SCHEMA = "delivery string, load string, number int, received bigint, new bigint, repeated bigint, set_aside bigint"
PANELS_SCHEMA = ("ResponseID string, LeftHand int, UserID string, UserCountry3 string, ScenarioType string, AttributeLevel string, "
                 "Saved int, Intervention int, PedPed int, CrossingSignal int, load string, month int")
REPORT_SCHEMA = "ISO3 string, factor string, k bigint, n bigint, p double, respondents bigint"


def _table(spark: SparkSession, store_dir: str, name: str, schema: str) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{store_dir}/{name}")
    return spark.read.schema(schema).parquet(f"{store_dir}/{name}")


def delivery_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per delivery loaded: its ``number`` in order and the rows received, new, repeated and set aside."""
    return _table(spark, store_dir, "log", LOG_SCHEMA)


def panel_report(panels: DataFrame, countries: DataFrame) -> DataFrame:
    """``ISO3, factor, k, n, p, respondents`` for every listed country and factor.

    Counts are made per respondent first, so that respondents are told apart without
    holding a country's in one task.
    """
    known = panels.where(F.col(COUNTRY).isNotNull())
    each = known.groupBy(COUNTRY, "UserID").agg(*count_columns(SIX_FACTORS))
    sums = [F.sum(c).alias(c) for c in each.columns if c not in (COUNTRY, "UserID")]
    people = [F.count_if((F.col(f"n_{f.name}") > 0) & F.col("UserID").isNotNull()).alias(f"u_{f.name}") for f in SIX_FACTORS]
    totals = each.groupBy(F.col(COUNTRY).alias("ISO3")).agg(*sums, *people)
    listed = countries.select("ISO3").distinct().join(totals, "ISO3", "left").fillna(0)
    respondents = F.create_map(*[x for f in SIX_FACTORS for x in (F.lit(f.name), F.col(f"u_{f.name}"))])
    long = to_long(listed.withColumn("people", respondents), ["ISO3", "people"], SIX_FACTORS)
    return with_share(long).select("ISO3", "factor", "k", "n", "p", F.col("people")[F.col("factor")].alias("respondents"))


def load_delivery(spark: SparkSession, store_dir: str, delivery: str, rows: DataFrame, countries: DataFrame) -> bool:
    """Load one delivery and replace the report; False when ``delivery`` was loaded before."""
    log = delivery_log(spark, store_dir).collect()  # one small row per delivery
    if delivery in {r.delivery for r in log}:
        return False
    load = uuid.uuid4().hex
    month = F.coalesce(F.year("submitted_at") * 100 + F.month("submitted_at"), F.lit(0))
    total = rows.agg(F.count("*").alias("received"), F.count_if(failure_reason().isNotNull()).alias("bad"),
                     F.min(month).alias("first"), F.max(month).alias("last")).first()

    stored = _table(spark, store_dir, "panels", PANELS_SCHEMA)
    counted = stored.where(F.col("load").isin([r.load for r in log]))
    earlier = counted.where(F.col("month").between(total["first"] or 0, total["last"] or 0)).select(
        F.col("ResponseID").alias("id"), F.col("LeftHand").alias("side"))
    panels = dedupe_panels(typed_responses(rows).withColumns({"load": F.lit(load), "month": month})).select(*stored.columns)
    fresh = panels.join(earlier, F.col("ResponseID").eqNullSafe(F.col("id")) & F.col("LeftHand").eqNullSafe(F.col("side")), "left_anti")
    fresh.write.mode("append").partitionBy("load", "month").parquet(f"{store_dir}/panels")
    if total.bad:
        quarantined(rows).withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(f"{store_dir}/set_aside")

    now = spark.read.schema(PANELS_SCHEMA).parquet(f"{store_dir}/panels").where(F.col("load").isin([load, *[r.load for r in log]]))
    panel_report(now, countries).coalesce(1).write.parquet(f"{store_dir}/reports/{load}")
    new = now.where(F.col("load") == load).count()
    entry = (delivery, load, len(log) + 1, total.received, new, total.received - total.bad - new, total.bad)
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store_dir}/log")
    return True


def current_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """The report saved with the latest delivery."""
    latest = delivery_log(spark, store_dir).orderBy(F.desc("number")).first()
    if latest is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{store_dir}/reports/{latest.load}")


def rows_set_aside(spark: SparkSession, store_dir: str) -> DataFrame:
    """The bad rows of all deliveries loaded, with ``reason`` and ``delivery``; fails if there never was one."""
    loads = delivery_log(spark, store_dir).select("load", "delivery")
    return spark.read.parquet(f"{store_dir}/set_aside").join(loads, "load").drop("load")
