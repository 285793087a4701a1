"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet and read again:
toxic documents go, one document of each group of near copies stays, sources are mixed to their
target weights, and the result is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.llm.bounded_packing import pack_documents
from lastmile.llm.encoding import tokenizer_file
from lastmile.llm.mixing import mixed_rows
from lastmile.llm.near_documents import drop_near_copies
from lastmile.llm.toxicity import drop_toxic
from lastmile.sources.store import stable


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mixed_rows(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stable(stage(spark, docs, tables))
    return docs
