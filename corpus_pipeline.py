"""From raw documents to token ids for training a language model.

The stages run one after another over all documents that the last one kept;
each result is written as Parquet to the cluster's shared scratch folder and
read again, so a stopped run loses one stage at most and no plan grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import bpe, language, mixing, secret_scan, simhash
from playmart.session import scratch_path
from playmart.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language.keep_recognised(docs, language.learn(language.outside_fold(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.keep_first_copies(docs, simhash.near_copies(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in the texts with a mark."""
    return secret_scan.redact(docs, secret_scan.scan(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mix(docs, mixing.mix_plan(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids, and these back into the text that a model sees."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("language ID", identify_languages),
    ("near-copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns ``doc_id``, ``token_ids`` and ``decoded`` of what is left."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
