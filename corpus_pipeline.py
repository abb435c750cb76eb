"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Each stage takes the documents that the one before it kept, written as a table.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.bpe import encode_and_decode
from clickpulse.llm.language import in_known_language
from clickpulse.llm.mixing import in_mixed_order
from clickpulse.llm.near_copies import one_of_each_class
from clickpulse.llm.quality import of_good_quality
from clickpulse.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality is predicted to be bad."""
    return of_good_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return in_known_language(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return one_of_each_class(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read each source as often as its weight asks for, in the mix's order; a document that is read twice has two rows."""
    return in_mixed_order(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; returns its number of tokens and digests of its ids and decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("quality", good_documents),
    ("language", in_a_language),
    ("near_copies", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
