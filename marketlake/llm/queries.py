"""The corpus operators with production settings, each over a whole table.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.exact_duplicates import exact_duplicates
from marketlake.llm.forced_boundaries import decode_texts, encode_texts
from marketlake.llm.importance import resample
from marketlake.llm.language_id import fit, identify
from marketlake.llm.language_model import score_texts
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.packing import pack_documents
from marketlake.llm.phrase_index import benchmark_overlap
from marketlake.llm.repeated_passages import remove_repeats
from marketlake.llm.tables import read
from marketlake.llm.token_files import read_index, write_tokens
from marketlake.session import new_workspace


def tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer from a folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def remainder(divisor: int) -> Column:
    """A fixed remainder for each document, to hold some out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def quality_choice(spark: SparkSession, root: str) -> DataFrame:
    """Which documents resemble those labelled as good, by importance resampling."""
    return resample(read(spark, root, "documents"), read(spark, root, "labels"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a word-pair model of six sevenths of them."""
    return score_texts(read(spark, root, "documents"), remainder(7) == 2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 100-byte stretches seen earlier."""
    return remove_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain ten words in a row of a benchmark item."""
    found = benchmark_overlap(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read(spark, root, "documents"), width=2)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids and read the files back."""
    path = new_workspace(spark, "tokens")
    write_tokens(read(spark, root, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_index(spark, path)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_duplicates(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(read(spark, root, "documents"), tokenizer("word_bpe_49k.json"), end_id=1)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs, held_out = read(spark, root, "documents"), F.coalesce(remainder(4) == 2, F.lit(False))
    found = identify(docs, fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the texts that they give back."""
    definition = tokenizer("byte_bpe_50k.json")
    found = decode_texts(encode_texts(read(spark, root, "documents"), definition), definition)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
