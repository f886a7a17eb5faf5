"""Each operator of this package applied to a folder of tables.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, licenses, log_bilinear, mixing, quality_classifier, quality_rules, sharding, simhash, substrings

BYTE_VOCABULARY = "byte_bpe_50k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str = BYTE_VOCABULARY) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    return bpe.encoding_digest(documents(spark, folder), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that near copies lead to."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_classifier.score_documents(documents(spark, folder), labels)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence statements and labels."""
    return licenses.scan_documents(documents(spark, folder))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of the training documents."""
    return log_bilinear.score_documents(documents(spark, folder))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules.judge_documents(documents(spark, folder), labels)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture with weights 1, 2 and 3 takes of every document."""
    return mixing.taken_words(documents(spark, folder))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return sharding.shard_documents(documents(spark, folder), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return substrings.removal_digests(documents(spark, folder))
