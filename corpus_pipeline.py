"""From raw documents to the token ids of a training mixture.

Stages run in order; what a stage returns is written and read again as the next
one's documents. Each takes the session, the documents and the folder of the
labels, and all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from districtflow.llm import bpe, mixing, quality_classifier, quality_rules, simhash
from districtflow.llm.common import stored
from districtflow.llm.queries import documents, tokenizer_file


def follow_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier takes for low quality."""
    return quality_classifier.keep_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources to reach their weights; long documents come in parts."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", classify_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded training mixture made from the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
