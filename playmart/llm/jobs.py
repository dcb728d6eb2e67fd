"""The package's named jobs over the input tables.

Each job takes a session and the folder of the tables, applies one operator to
a whole table with the settings used in production, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import alignment, bpe, embedding_dedup, language, lm_scoring, mixing, quality, repeated_text, secret_scan, sharding, simhash
from playmart.sources.tables import read_table


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.token_digests(bpe.encode_documents(read_table(spark, data_dir, "documents"), bpe.vocabulary_path()))


def near_copies_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-copies it is in."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, and their places."""
    return secret_scan.span_report(secret_scan.scan(read_table(spark, data_dir, "documents")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_plan(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model trained without the held-out fold."""
    return language.identify_held_out(read_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep it."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def near_copies_by_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its near-copies: links, component and whether it stays."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model that never saw the held-out fold."""
    return lm_scoring.score(read_table(spark, data_dir, "documents"), bpe.vocabulary_path())


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur again, as sizes and a digest."""
    left = repeated_text.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, in 16 shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.shard(docs, columns=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, with a digest of the groups."""
    aligned = alignment.align_documents(read_table(spark, data_dir, "documents"), alignment.tokenizer_paths(), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
