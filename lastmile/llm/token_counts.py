"""Token counts of documents, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.encoding import length_encoder, tokenizer_file
from lastmile.llm.words import each


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens ``tokenizer`` (a file of the tokenizers library) gives each text.

    Only the counts leave the Python worker. Null and empty texts have none.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = length_encoder(tokenizer)
        for texts in batches:
            yield pa.array([sum(values) for values in encoder.units(each(texts))], pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    Whole texts are counted, without added special tokens. A null text counts as empty, a null
    doc_id stays null, repeated rows are each counted, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level token counts of every document in ``tables``, with the 512-token limit marked."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
