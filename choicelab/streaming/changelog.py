"""A result table kept as a changelog of micro-batch outputs.

Each micro-batch writes the rows it changed into its own ``batch_id=<n>``
partition with dynamic partition overwrite, so replaying a batch after a restart
replaces exactly what that batch wrote. The current value of a key is its row
from the highest batch. Streaming aggregations in update mode emit the full new
value of every changed key, which is what this table needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's rows under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_dir)
        )

    return write


def current_rows(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key of a changelog table."""
    log = spark.read.parquet(table_dir)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*keys, "_latest.*")
