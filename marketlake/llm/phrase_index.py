"""A positional inverted index of a corpus, searched for benchmark phrases.

The index is split by document: each row holds the postings of some megabytes
of text, so every part can be built and searched on its own and a phrase never
needs postings from two places. A search starts from the postings of a
phrase's rarest word and narrows them with the lists of the other words,
shifted by their places in the phrase. Only words that the searched phrases
contain are stored; no other word can take part in a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import stored, without
from marketlake.llm.words import NOT_ALPHANUMERIC, Words, slices, split_words

# Empty positions between documents, so that no phrase or near match spans two.
GAP = 1 << 10
# Words of benchmark text sent to every executor at once (some 100 bytes for
# each); more text is searched in several passes.
MOST_WORDS = 500_000

_INDEX = "row long, doc_ids array<long>, counts array<int>, terms binary, sizes binary, places binary"


class Phrases(NamedTuple):
    """Windows of benchmark items as rows of word hashes."""

    items: np.ndarray  # the item of each window
    words: np.ndarray  # its words, padded on the right
    lengths: np.ndarray


def windows(words: Words, items: np.ndarray, width: int) -> Phrases:
    """All runs of ``width`` words; an item with fewer, but not none, is one run."""
    counts = words.counts
    lengths = np.minimum(counts, width)
    each = np.where(counts > 0, counts - lengths + 1, 0)
    item = np.repeat(np.arange(len(counts)), each)
    first = words.bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(each) - each, each)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    return Phrases(items[item], padded[first[:, None] + np.arange(width)], lengths[item])


def build_index(docs: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """Store the postings of ``terms`` (word hashes; all words if not given) in all texts.

    Null texts have no words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(None if terms is None else np.unique(terms))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = sent.value, TaskContext.get().partitionId() << 40
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            kept = np.arange(len(words.hashes)) if known is None else np.flatnonzero(_among(words.hashes, known))
            place = (kept + (words.document[kept] + 1) * GAP).astype(np.uint32)
            own, term, sizes = np.unique(words.hashes[kept], return_inverse=True, return_counts=True)
            by = np.argsort(term, kind="stable")
            steps = np.diff(place[by], prepend=np.uint32(0))
            yield pa.record_batch(
                [
                    pa.array([row]),
                    pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    pa.array([words.counts], pa.list_(pa.int32())),
                    *(pa.array([pack(x.tobytes())], pa.binary()) for x in (own, sizes, steps)),
                ],
                ["row", "doc_ids", "counts", "terms", "sizes", "places"],
            )
            row += batch.num_rows

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX), "index")


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def search(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """Find phrases whose every word lies within ``slack`` words of its place; 0 asks for exact phrases.

    Returns ``row`` (the document's number in the index), ``doc_id``,
    ``item_id``, ``first_word`` and ``n_words``; matches of one item that
    touch or overlap are one span.
    """
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                terms = np.frombuffer(unpack(batch["terms"][i].as_py()), np.uint64)
                sizes = np.frombuffer(unpack(batch["sizes"][i].as_py()), np.int64)
                places = np.cumsum(np.frombuffer(unpack(batch["places"][i].as_py()), np.uint32), dtype=np.uint32)
                window, start = _intersect(sent.value, terms, sizes, places, slack)
                yield _spans(batch, i, sent.value, window, start)

    columns = "row long, doc_id long, item_id long, first_word int, n_words int"
    return index.mapInArrow(look_up, columns)


def _intersect(
    phrases: Phrases, terms: np.ndarray, sizes: np.ndarray, places: np.ndarray, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of window and start position at which all words of the window are found."""
    if not len(terms) or not len(phrases.items):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = phrases.words.shape[1]
    term = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    used = np.arange(width) < phrases.lengths[:, None]
    often = np.where(terms[term] == phrases.words, sizes[term], 0)
    alive = np.flatnonzero(np.all((often > 0) | ~used, axis=1))
    # Rarest words first; padding comes last.
    order = np.argsort(np.where(used, often, np.iinfo(np.int64).max)[alive], axis=1, kind="stable")
    ends = np.cumsum(sizes)
    postings = np.repeat(np.arange(len(terms)), sizes) << 32 | places.astype(np.int64)
    rarest = term[alive, order[:, 0]]
    each = sizes[rarest]
    window = np.repeat(np.arange(len(alive)), each)
    place = np.arange(len(window)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(ends[rarest] - each, each)
    start = places[place].astype(np.int64) - order[window, 0]
    for rank in range(1, width):
        offset = order[window, rank]
        wanted = term[alive[window], offset] << 32 | np.maximum(start + offset - slack, 0)
        found = np.searchsorted(postings, wanted)
        near = postings[np.minimum(found, len(postings) - 1)]
        fits = (near >= wanted) & (near <= (term[alive[window], offset] << 32 | np.maximum(start + offset + slack, 0)))
        fits |= rank >= phrases.lengths[alive[window]]
        window, start = window[fits], start[fits]
    return alive[window], start


def _spans(batch: pa.RecordBatch, i: int, phrases: Phrases, window: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Join the matches of each item in each document into spans of document words."""
    counts = np.array(batch["counts"][i].as_py(), np.int64)
    begins = np.cumsum(counts) - counts + (np.arange(len(counts)) + 1) * GAP
    # A near match may begin in the gap before its document.
    document = np.searchsorted(begins - GAP // 2, start, side="right") - 1
    first = np.maximum(start - begins[document], 0)
    last = np.minimum(start - begins[document] + phrases.lengths[window], counts[document])
    item = phrases.items[window]
    by = np.lexsort((first, item, document))
    document, item, first, last = document[by], item[by], first[by], last[by]
    new = np.ones(len(by), bool)
    new[1:] = (document[1:] != document[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(by))[: len(heads)] - 1
    ids = batch["doc_ids"][i].values.take(pa.array(document[heads]))
    return pa.record_batch(
        [
            pa.array(batch["row"][i].as_py() + document[heads]),
            ids,
            pa.array(item[heads].astype(np.int64)),
            pa.array(first[heads].astype(np.int32)),
            pa.array((last[tails] - first[heads]).astype(np.int32)),
        ],
        ["row", "doc_id", "item_id", "first_word", "n_words"],
    )


def _passes(items: DataFrame, width: int) -> Iterator[Phrases]:
    """Hash the benchmark's words on the executors and take them in, a bounded number at a time."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            hashes = [words.hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            yield pa.record_batch([batch["item_id"], pa.array(hashes, pa.binary())], ["item_id", "hashes"])

    ids, hashes, size = [], [], 0
    items = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    for row in items.mapInArrow(split, "item_id long, hashes binary").toLocalIterator():
        ids.append(row.item_id)
        hashes.append(np.frombuffer(row.hashes, np.uint64))
        size += len(hashes[-1])
        if size >= MOST_WORDS:
            yield _windows_of(ids, hashes, width)
            ids, hashes, size = [], [], 0
    yield _windows_of(ids, hashes, width)


def _windows_of(ids: list[int], hashes: list[np.ndarray], width: int) -> Phrases:
    words = Words(np.concatenate([np.zeros(0, np.uint64), *hashes]), np.cumsum([0, *map(len, hashes)]))
    return windows(words, np.array(ids, np.int64), width)


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Find runs of ``width`` words of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    An item with fewer words, but not none, counts as one run. Returns one row
    per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    match), ``item_ids`` (items found, in the order of their decimal text) and
    ``contaminated``. Null texts have no words; items without an id are left
    out; items that share one count as one.
    """
    passes = _passes(items, width)
    first, second = next(passes), next(passes, None)
    index = build_index(docs, first.words[np.arange(width) < first.lengths[:, None]] if second is None else None)
    matches = search(index, first)
    for phrases in chain([second] if second else [], passes):
        matches = matches.unionByName(search(index, phrases))
    # Words under several matches count once.
    before = Window.partitionBy("row").orderBy("first_word", "n_words", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("first_word") + F.col("n_words")
    fresh = end - F.greatest("first_word", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = (
        matches.withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    rows = index.select("row", F.posexplode(F.arrays_zip("doc_ids", "counts")).alias("place", "doc")).select(
        (F.col("row") + F.col("place")).alias("row"), "doc.doc_ids", "doc.counts"
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(hits, "row", "left").select(
        F.col("doc_ids").alias("doc_id"),
        F.col("counts").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )


def without_benchmark_text(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no run of ``width`` words of an item occurs.

    Rows without an id are told apart by a 64-bit hash of their text.
    """

    def found(rows: DataFrame) -> DataFrame:
        return benchmark_overlap(rows, items, width).where("contaminated")

    nameless = docs.where("doc_id IS NULL")
    if nameless.isEmpty():
        return without(docs, found(docs))
    text_hash = F.xxhash64("text")
    hashes = found(nameless.select(text_hash.alias("doc_id"), "text")).select(F.col("doc_id").alias("found")).distinct()
    clean = nameless.join(hashes, text_hash == hashes["found"], "left_anti")
    named = docs.where("doc_id IS NOT NULL")
    return without(named, found(named)).unionByName(clean)
