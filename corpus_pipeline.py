"""Prepares a training corpus from raw documents, stage by stage.

Low-quality documents go first, then near copies, then documents that contain benchmark
items. What is left is sampled to the wanted mix of sources and dealt into shards. Each
stage is written to the shared checkpoint folder before the next one reads it, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.llm.balanced_shards import assign_shards
from choicelab.llm.benchmark_leaks import without_leaks
from choicelab.llm.near_copies import BROADCAST_ROWS, group_near_copies
from choicelab.llm.quality_model import fit_quality, keep_quality
from choicelab.llm.queries import GOOD_QUALITY, table
from choicelab.llm.source_mixing import mix_sources
from choicelab.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_quality(docs, fit_quality(docs, table(spark, sf_dir, "labels")), GOOD_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that repeat an id and its text are one document. Those without an id stay, once for each text.
    """
    repeats = stored(group_near_copies(docs).where("component_id <> doc_id").select("doc_id"), "repeated-documents")
    # Spark cannot tell beforehand how few they are, and would shuffle all texts.
    if repeats.count() <= BROADCAST_ROWS:
        repeats = F.broadcast(repeats)
    kept = docs.join(repeats, "doc_id", "left_anti")
    again = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select(F.col("doc_id").alias("again"))
    if again.isEmpty():
        return kept
    once = kept.join(again, kept["doc_id"].eqNullSafe(again["again"]), "left_anti")
    return once.unionByName(kept.join(again, kept["doc_id"].eqNullSafe(again["again"]), "left_semi").dropDuplicates(["doc_id", "text"]))


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which small sources, languages and lengths weigh more than before."""
    return mix_sources(docs).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard`` and their place in it."""
    # Ids may be missing or repeat, so rows are told apart by a number of their own.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    return rows.join(assign_shards(rows, carry=("_row",)).select("_row", "shard", "slot"), "_row").drop("_row")


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("benchmark leaks", unleaked_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
