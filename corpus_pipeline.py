"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a table, which is written and
read again before the next stage starts. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.exact_duplicates import without_exact_duplicates
from marketlake.llm.importance import only_chosen
from marketlake.llm.near_duplicates import without_near_duplicates
from marketlake.llm.packing import pack_documents
from marketlake.llm.phrase_index import without_benchmark_text
from marketlake.llm.queries import tokenizer
from marketlake.llm.tables import read, stored


def choose_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that do not resemble good ones."""
    return only_chosen(docs, read(spark, root, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of documents with the same text."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of documents that share four fifths of their runs of five words."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    return without_benchmark_text(docs, read(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of what is left into sequences."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", choose_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
