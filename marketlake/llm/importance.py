"""Choosing texts by importance resampling.

Two generative models count hashed words and word pairs: one over known good
texts, one over all texts. The logarithm of their ratio tells how much more
likely a text is among the good ones. Adding Gumbel noise and taking the top k
draws k texts without replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored, without
from marketlake.llm.words import join_hashes, mix, slices, split_words

BUCKETS = 1 << 14
# At most this many good texts are examples, those whose ids have the smallest
# hashes. The model is fitted on every other one.
EXAMPLES = 40_000
# k is the number of texts whose ratio is above that of this share of the
# examples that the model has not seen.
STRICTNESS = 0.01
_BINS = 4096


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the row of each."""
    words = split_words(texts)
    row = words.document
    pair = np.flatnonzero(row[1:] == row[:-1])
    pairs = join_hashes([words.hashes[pair], words.hashes[pair + 1]])
    return (np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[pair]])


def _log_ratio(docs: DataFrame, examples: np.ndarray) -> np.ndarray:
    """log(p good / p any) of each bucket, from the counts of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            bucket, row = _features(batch["text"])
            good = np.isin(batch["doc_id"].fill_null(0).to_numpy(), examples) & batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            counts += [np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket[good[row]], minlength=BUCKETS)]
        yield pa.record_batch([pa.array([TaskContext.get().partitionId() % 32]), pa.array([counts.tobytes()])], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, counts binary"
    parts = docs.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    every, good = sum((np.frombuffer(p.counts, np.int64).reshape(2, -1) for p in parts), np.zeros((2, BUCKETS), np.int64))
    share = (every + 1) / (every.sum() + BUCKETS)
    # Buckets that the examples hardly reach lean towards the share in all texts.
    return np.log((good + BUCKETS * share) / (good.sum() + BUCKETS)) - np.log(share)


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Choose the texts of ``docs`` (doc_id, text) that are most like good ones.

    Good examples are the ids in ``labels`` (doc_id, quality, toxic) with
    quality 1 and toxic not 1; without any, all texts are kept. Returns one row
    per row of ``docs``: ``doc_id``, ``log_ratio`` (0 for null texts and those
    without words), ``priority`` (with noise that depends only on the id) and
    ``kept``. Rows that tie for the last place are all kept.
    """
    good = labels.where("quality = 1 AND coalesce(toxic, 0) != 1 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long"))
    good = good.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    examples = np.array([row.doc_id for row in good.collect()], np.int64)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ratio, unseen = _log_ratio(docs, examples[::2]), examples[1::2]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bucket, row = _features(batch["text"])
            sums = np.bincount(row, ratio[bucket], minlength=batch.num_rows)
            ids = batch["doc_id"].fill_null(-1).to_numpy()
            even = ((mix(ids.view(np.uint64) + np.uint64(1)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
            example = pa.array(np.isin(ids, unseen))
            yield pa.record_batch([batch["doc_id"], pa.array(sums), pa.array(sums - np.log(-np.log(even))), example], ["doc_id", "log_ratio", "priority", "example"])

    scored = stored(docs.mapInArrow(score, "doc_id long, log_ratio double, priority double, example boolean"), "ratios")
    known = [row.log_ratio for row in scored.where("example").select("log_ratio").limit(EXAMPLES).collect()]
    least = float(np.quantile(known, STRICTNESS)) if known else float("-inf")
    wanted = scored.where(F.col("log_ratio") >= least).count()
    return scored.select("doc_id", "log_ratio", "priority", (F.col("priority") >= kth_largest(scored, "priority", wanted)).alias("kept"))


def kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by counting in ever finer bins."""
    low, high = table.agg(F.min(column), F.max(column)).first()
    if low is None or k < 1:
        return float("inf")
    while low < high:
        width = (high - low) / _BINS
        inside = table.where(F.col(column).between(low, high))
        bins = F.least(F.floor((F.col(column) - low) / width), F.lit(_BINS - 1)) if width else F.lit(0)
        found = inside.groupBy(bins.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in found.orderBy(F.desc("low")).collect():
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def only_chosen(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, and those without an id."""
    return without(docs, resample(docs, labels).where("NOT kept"))
