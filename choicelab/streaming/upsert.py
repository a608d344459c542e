"""A stored table of per-country factor counts that batches of responses merge into.

The table lives in numbered versions under one folder. Merging a batch writes
the next version: the stored counts fully outer-joined with the batch's counts,
matching keys added up and new keys inserted, together with the list of batch
ids merged so far. A version counts only once its commit marker exists, so a
merge interrupted half way leaves the previous version current, and merging a
batch id already listed changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.functions.factors import SIX_FACTORS
from choicelab.operators.preferences import COUNTRY, preference_counts, to_long, with_share

_COUNTS_SCHEMA = T.StructType([
    T.StructField(COUNTRY, T.StringType()),
    T.StructField("factor", T.StringType()),
    T.StructField("k", T.LongType()),
    T.StructField("n", T.LongType()),
])


def _fs(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _current_version(spark: SparkSession, store_dir: str) -> int:
    """The highest committed version, 0 for a new store."""
    fs, root = _fs(spark, f"{store_dir}/versions")
    if not fs.exists(root):
        return 0
    return max((int(st.getPath().getName()) for st in fs.listStatus(root)), default=0)


def stored_counts(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """The current counts, the ids of the batches merged into them (``batch_id``) and the version number."""
    number = _current_version(spark, store_dir)
    if not number:
        return spark.createDataFrame([], _COUNTS_SCHEMA), spark.createDataFrame([], "batch_id string"), 0
    where = spark.read.text(_marker(store_dir, number)).first()[0]
    counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{store_dir}/data/{where}/counts")
    return counts, spark.read.schema("batch_id string").parquet(f"{store_dir}/data/{where}/batches"), number


def _marker(store_dir: str, number: int) -> str:
    return f"{store_dir}/versions/{number:08d}"


def batch_counts(batch: DataFrame) -> DataFrame:
    """``UserCountry3, factor, k, n`` of one batch of responses."""
    wide = preference_counts(batch.where(F.col(COUNTRY).isNotNull()), [COUNTRY], SIX_FACTORS)
    return to_long(wide, [COUNTRY], SIX_FACTORS)


def merge_batch(spark: SparkSession, store_dir: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch of responses into the store; False when ``batch_id`` was merged before."""
    counts, merged, v = stored_counts(spark, store_dir)
    if not merged.where(F.col("batch_id") == batch_id).isEmpty():
        return False
    new = batch_counts(batch).select(COUNTRY, "factor", F.col("k").alias("bk"), F.col("n").alias("bn"))
    joined = counts.join(new, [COUNTRY, "factor"], "full_outer")
    updated = joined.select(
        COUNTRY, "factor",
        (F.coalesce("k", F.lit(0)) + F.coalesce("bk", F.lit(0))).cast("bigint").alias("k"),
        (F.coalesce("n", F.lit(0)) + F.coalesce("bn", F.lit(0))).cast("bigint").alias("n"),
    )
    where = uuid.uuid4().hex
    updated.write.parquet(f"{store_dir}/data/{where}/counts")
    own = spark.createDataFrame([(batch_id,)], "batch_id string")
    merged.unionByName(own).coalesce(1).write.parquet(f"{store_dir}/data/{where}/batches")
    fs, marker = _fs(spark, _marker(store_dir, v + 1))
    out = fs.create(marker, False)  # fails if another merge has committed this version meanwhile
    out.write(bytearray(where.encode()))
    out.close()
    return True


def current_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``UserCountry3, factor, k, n, p`` of the store, keys with ``n > 0``."""
    counts, _, _ = stored_counts(spark, store_dir)
    return with_share(counts.where(F.col("n") > 0)).select(COUNTRY, "factor", "k", "n", "p")
