"""The named queries: each takes a session and the folder of the document tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .balanced_shards import assign_shards
from .benchmark_leaks import find_leaks
from .hard_negatives import mine_negatives
from .language_profiles import fit_profiles, identify_language
from .near_copies import group_near_copies
from .quality_model import fit_quality, score_quality
from .ranked_search import rank_documents
from .repeated_passages import remove_repeats
from .source_mixing import mix_sources
from .token_counts import count_tokens
from .toxic_terms import fit_lexicon, score_toxicity
from .vector_search import nearest_vectors
from .web_archive import read_records, write_archives

GOOD_QUALITY = 0.3
TOXIC = 0.7
#: The longest text that a model with a context of 4,096 tokens reads whole.
MOST_TOKENS = 4096


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, with profiles learned from the documents of folds 0, 1 and 3 of 4."""
    docs = table(spark, sf_dir, "documents")
    profiles = fit_profiles(docs.where(fold("doc_id", 4) != 2).select("doc_id", "text", "lang"))
    return identify_language(docs, profiles).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def known_labels(spark: SparkSession, sf_dir: str, folds: int, held_out: int) -> DataFrame:
    """The labels of documents outside the held-out fold."""
    return table(spark, sf_dir, "labels").where(fold("doc_id", folds) != held_out)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside fold 0 of 5."""
    docs = table(spark, sf_dir, "documents")
    model = fit_quality(docs, known_labels(spark, sf_dir, 5, 0))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside fold 1 of 3."""
    docs = table(spark, sf_dir, "documents")
    lexicon = fit_lexicon(docs, known_labels(spark, sf_dir, 3, 1))
    return score_toxicity(docs, lexicon).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "n_terms"
    )


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents sampled to flatter source, language and topic weights, each with its probability."""
    sample = mix_sources(table(spark, sf_dir, "documents"))
    return sample.select("doc_id", "source", "lang", "topic", "n_tokens", "probability")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts together where they fit."""
    return assign_shards(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each benchmark item found in each document, with its similarity and place."""
    return find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 20, the 20 others with the highest inner product."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back by its index."""
    read = read_records(write_archives(table(spark, sf_dir, "pages")))
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when every repeated string of 400 bytes is removed, and a digest of the rest."""
    cut = remove_repeats(table(spark, sf_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 50, with a part of the labels changed as noise."""
    vectors = table(spark, sf_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The length of every document in bytes and tokens, and whether it is too long for one context."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return rank_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
