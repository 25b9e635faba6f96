"""Token ids on disk: documents compressed one by one with a shared dictionary.

A token file is a folder of two Parquet tables, so it can lie in any store
that Spark writes to. ``dictionary`` has one row: a zstandard dictionary
trained on serialized id arrays, and its SHA-256. ``blocks`` holds documents
in ascending order of id, some megabytes to a row: the compressed documents
one after the other, where each begins, their ids and their token counts. To
read one short document, only its block's index and its own bytes are needed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tokens import encoder
from marketlake.llm.words import slices

BLOCK_BYTES = 4 << 20
# The dictionary is fitted on the first ids of this many documents at most,
# those whose ids have the smallest hashes.
SAMPLED, SAMPLED_IDS = 2000, 2048
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

_BLOCKS = (
    "part int, first_id long, last_id long, tokens_before long, tokens long, dictionary string, "
    "doc_ids array<long>, counts array<int>, starts array<int>, data binary"
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text (null counts as empty), add ``end_id``, and write a token file.

    ``tokenizer`` is the text of a tokenizer's JSON file. ``path`` must not exist.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = _train(docs, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        part, before = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            starts = np.cumsum([0, *map(len, frames)])
            known = [i for i in ids if i is not None]
            row = (part, min(known, default=None), max(known, default=None), before, sum(counts), digest, ids, counts, starts, b"".join(frames))
            return pa.record_batch([pa.array([x], field.type) for x, field in zip(row, _SCHEMA)], schema=_SCHEMA)

        for batch in slices(batches):
            for doc, found in zip(batch["doc_id"].to_pylist(), _encode(batch["text"], tokenizer, end_id)):
                ids.append(doc)
                counts.append(len(found))
                frames.append(compressor.compress(found.tobytes()))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    before += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(compress, _BLOCKS).write.parquet(f"{path}/blocks")


_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("first_id", pa.int64()),
        ("last_id", pa.int64()),
        ("tokens_before", pa.int64()),
        ("tokens", pa.int64()),
        ("dictionary", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int32())),
        ("starts", pa.list_(pa.int32())),
        ("data", pa.binary()),
    ]
)


def _encode(texts: pa.Array, tokenizer: str, end_id: int) -> list[np.ndarray]:
    end = end_id.to_bytes(4, "little")
    return [np.frombuffer(ids + end, "<u4") for ids in encoder(tokenizer).encode(texts)]


def _train(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary fitted on a bounded sample; too few documents are themselves the dictionary."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _encode(batch["text"], tokenizer, end_id)
            yield pa.record_batch([pa.array([x[:SAMPLED_IDS].tobytes() for x in found], pa.binary())], ["ids"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED)
    sample = docs.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").mapInArrow(serialize, "ids binary")
    samples = [bytes(row.ids) for row in sample.limit(SAMPLED).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def _opened(spark: SparkSession, path: str) -> tuple[DataFrame, str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(row.dictionary)
    if hashlib.sha256(dictionary).hexdigest() != row.sha256:
        raise ValueError(f"the dictionary of {path} is damaged")
    return spark.read.schema(_BLOCKS).parquet(f"{path}/blocks"), row.sha256, dictionary


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode a whole token file: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of each document."""
    blocks, digest, dictionary = _opened(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, before, doc_ids, frames in _frames(batches, digest, dictionary):
            ids = list(frames)
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            yield pa.record_batch(
                [
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(doc_ids, pa.int64()),
                    pa.array(before + np.cumsum(counts) - counts),
                    pa.array(counts),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                ],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )

    # One row for each part of the file, so the running sum is short.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("parts_before"))
    found = blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("parts_before")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents, reading only blocks that may hold them: ``doc_id``, ``ids``."""
    blocks, digest, dictionary = _opened(spark, path)
    wanted = set(doc_ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found, frames in _frames(batches, digest, dictionary, wanted):
            ids = pa.array([np.frombuffer(x, "<u4") for x in frames], pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(found, pa.int64()), ids], ["doc_id", "ids"])

    near = F.lit(False)
    for doc in wanted:
        near |= F.lit(doc).between(F.col("first_id"), F.col("last_id"))
    return blocks.where(near).mapInArrow(decode, "doc_id long, ids array<long>")


def _frames(
    batches: Iterator[pa.RecordBatch], digest: str, dictionary: bytes, wanted: set[int] | None = None
) -> Iterator[tuple[int, int, list, Iterator[bytes]]]:
    """Of each block: its part, the ids before it, and the documents with their decompressed ids."""
    reader = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
    for batch in batches:
        for i in range(batch.num_rows):
            if batch["dictionary"][i].as_py() != digest:
                raise ValueError("a block was compressed with another dictionary")
            doc_ids, starts = batch["doc_ids"][i].as_py(), batch["starts"][i].as_py()
            data = memoryview(batch["data"][i].as_buffer())
            places = [k for k, doc in enumerate(doc_ids) if wanted is None or doc in wanted]
            frames = (reader.decompress(data[starts[k] : starts[k + 1]]) for k in places)
            yield batch["part"][i].as_py(), batch["tokens_before"][i].as_py(), [doc_ids[k] for k in places], frames
