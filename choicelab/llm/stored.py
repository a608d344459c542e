"""Intermediate results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.plans.workspace import run_folder


def stored(df: DataFrame, step: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared checkpoint root and read again.

    This cuts the lineage: losing an executor later repeats nothing before this step.
    """
    folder = f"{run_folder(df.sparkSession, 'corpus')}/{step}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, key: str, by: list[str], total: int, name: str, per_task: int = 100_000) -> DataFrame:
    """``df`` with a gapless number from 0 within each combination of ``by``.

    Rows are ordered within slices given by a hash of ``key``; each slice starts where
    the one before it ends. No task sorts more than about ``per_task`` rows, whatever
    the size of a combination.
    """
    slices = max(64, total // per_task)
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(key), F.lit("slice")), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*by, "_slice").agg(F.count("*").alias("_n")).withColumn("_from", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    order = Window.partitionBy(*by, "_slice").orderBy(key)
    ranked = cut.withColumn("_at", F.row_number().over(order) - 1)
    starts = starts.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_slice").alias("_s"), "_from")
    match = F.col("_slice") == F.col("_s")
    for c in by:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ranked.join(starts, match).withColumn(name, F.col("_from") + F.col("_at")).drop("_slice", "_s", "_from", "_at", *[f"_{c}" for c in by])

