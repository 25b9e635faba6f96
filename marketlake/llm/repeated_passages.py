"""Passages that repeat across a corpus, found in run-length compressed indexes.

Every stretch of ``length`` bytes is assigned to a shard by its content, so
equal stretches meet in one shard. Neighbouring stretches mostly get the same
key and travel together as one segment, and only segments whose key occurs
twice travel at all. A shard joins its distinct segments into one text and
builds its Burrows-Wheeler transform. Match lengths are measured only where a
run of the transform begins; from there they are streamed along the text,
losing one byte at each step. In repetitive text there are few runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import pack, unpack
from marketlake.llm.tables import stored
from marketlake.llm.words import mix, slices, text_bytes

# The key of a stretch is the least hash of its runs of GRAM bytes.
GRAM = 32
# Cells of the filter that remembers repeated keys: 32 MB as bits. In a corpus
# of over some 10 GB it fills up, and segments that occur once travel too.
CELLS = 1 << 28
BYTES_A_SHARD = 8 << 20
# Ends each segment; no byte of UTF-8 text has this value.
STOP = 0xFF


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a stretch of ``length`` bytes that also starts earlier.

    Earlier means in a text with a smaller ``doc_id``, or before it in the
    same text; overlaps count, and texts are judged as they come in. Texts are
    UTF-8 bytes; null counts as empty. Returns one row per row of ``docs``:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the bytes that are left, which may end inside a
    character). A missing id comes before all others; of rows with equal ids,
    one is taken as the earlier.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    spark = docs.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            data, edges = text_bytes(batch["text"])
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            yield pa.record_batch(
                [pa.array([block]), pa.array([len(data)]), pa.array([pack(ids, edges, data)], pa.binary())],
                ["block", "size", "texts"],
            )
            block += 1

    # Blocks are stored, so that they stay the same in all passes.
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = stored(docs.mapInArrow(read, "block long, size long, texts binary"), "texts")
    shards = (blocks.agg(F.sum("size")).first()[0] or 0) // BYTES_A_SHARD + 1
    repeated = spark.sparkContext.broadcast(_repeated_keys(blocks, length))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The segments of each block that may repeat, by shard."""
        filled = np.frombuffer(repeated.value, np.uint8)
        for block, ids, edges, data in _blocks(batches):
            keys, starts, counts, inner = _segments(data, edges, length)
            cells = keys % np.uint64(CELLS)
            may = filled[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 == 1
            may |= inner
            keys, starts, counts, inner = keys[may], starts[may], counts[may], inner[may]
            owner = ids[np.searchsorted(edges, starts, side="right") - 1]
            shard = (mix(keys) % np.uint64(shards)).astype(np.int64)
            by = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[by], np.arange(shards + 1))
            for i in np.flatnonzero(np.diff(bounds)):
                own = by[bounds[i] : bounds[i + 1]]
                texts = np.concatenate([data[a : a + n + length - 1] for a, n in zip(starts[own], counts[own])])
                places = (x[own].astype(np.uint32) for x in (starts, counts))
                sent = pack(keys[own], owner[own], *places, inner[own], texts)
                yield pa.record_batch([pa.array([i]), pa.array([block]), pa.array([sent], pa.binary())], ["shard", "block", "data"])

    def answer(table: pa.Table) -> pa.Table:
        kinds = (np.uint64, np.int64, np.uint32, np.uint32, bool, np.uint8)
        marked = _mark([unpack(x.as_py(), *kinds) for x in table["data"]], table["block"].to_numpy(), length)
        return pa.table({"block": table["block"], "texts": pa.nulls(len(table), pa.binary()), "spans": pa.array(marked, pa.binary())})

    sent = blocks.select("block", "texts").mapInArrow(send, "shard long, block long, data binary")
    spans = sent.groupBy("shard").applyInArrow(answer, "block long, texts binary, spans binary")
    both = blocks.select("block", "texts", F.lit(None).cast("binary").alias("spans")).unionByName(spans)
    return both.groupBy("block").applyInArrow(
        lambda table: _cut(table, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, texts in zip(batch["block"], batch["texts"]):
            yield block.as_py(), *unpack(texts.as_py(), np.int64, np.int64, np.uint8)


class Segments(NamedTuple):
    """Runs of neighbouring stretches with the same key."""

    keys: np.ndarray
    starts: np.ndarray  # the first stretch of each
    counts: np.ndarray  # how many stretches
    inner: np.ndarray  # whether stretches may repeat within the segment


def _segments(data: np.ndarray, edges: np.ndarray, length: int) -> Segments:
    if len(data) < length:
        return Segments(*(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, bool)))
    grams = mix(np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)))
    for size in (8, 16):
        grams = mix(grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:])
    width = length - GRAM + 1
    least = _slide(np.minimum, grams, width)
    # Where a stretch holds its least hash twice, its text may repeat itself.
    ends = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.maximum, np.concatenate([ends, least, ends]), width) == grams)
    twice = chosen[1:][(grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= width)]
    # Stretches inside one text; the last ones of a text would run on into the next.
    inside = np.zeros(len(least) + 1, np.int8)
    long = np.flatnonzero(np.diff(edges) >= length)
    inside[edges[long]] += 1
    inside[edges[long + 1] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(least))
    starts, counts = starts[inside[starts] == 1], counts[inside[starts] == 1]
    inner = np.searchsorted(twice, starts + counts + width - 1) > np.searchsorted(twice, starts)
    return Segments(least[starts], starts, counts, inner)


def _slide(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = function(values[:-step], values[step:])
        size += step
    return values


def _repeated_keys(blocks: DataFrame, length: int) -> bytes:
    """A bit for each cell, set if more than one segment's key falls into it."""
    parts = 64
    width = CELLS // parts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, edges, data in _blocks(batches):
            cells = np.sort(_segments(data, edges, length).keys % np.uint64(CELLS)).astype(np.int64)
            bounds = np.searchsorted(cells, np.arange(parts + 1) * width)
            found = [pack(np.diff(cells[a:b], prepend=i * width).astype(np.uint32)) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
            yield pa.record_batch([pa.array(range(parts), pa.int64()), pa.array(found, pa.binary())], ["part", "cells"])

    def merge(table: pa.Table) -> pa.Table:
        seen, twice = np.zeros(width, bool), np.zeros(width, bool)
        for cells in table["cells"]:
            own = np.cumsum(unpack(cells.as_py(), np.uint32)[0], dtype=np.int64)
            twice[own[seen[own]]] = True
            twice[own[1:][own[1:] == own[:-1]]] = True
            seen[own] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())})

    found = blocks.select("block", "texts").mapInArrow(count, "part long, cells binary").groupBy("part").applyInArrow(merge, "part long, bits binary")
    bits = {row.part: bytes(row.bits) for row in found.toLocalIterator()}
    return b"".join(bits.get(i, bytes(width // 8)) for i in range(parts))


def _mark(parts: list[list[np.ndarray]], blocks: np.ndarray, length: int) -> list[bytes]:
    """For each part sent to a shard, the repeated stretches as first and last start."""
    keys, owners, starts, counts, inner = (np.concatenate([p[i] for p in parts]) for i in range(5))
    part = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    sizes = counts.astype(np.int64) + length - 1
    ends = np.cumsum(sizes)
    text = np.concatenate([p[5] for p in parts]).tobytes()
    _, key, times = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.lexsort((starts, blocks[part], owners))
    order = order[(times[key[order]] > 1) | inner[order]]
    first: dict[bytes, int] = {}
    copies, distinct = [], []
    for i in order.tolist():
        own = text[ends[i] - sizes[i] : ends[i]]
        if first.setdefault(own, i) == i:
            distinct.append(i)
        else:
            copies.append(i)
    distinct, copies = np.array(distinct, np.int64), np.array(copies, np.int64)
    joined = np.frombuffer(b"".join(own + bytes([STOP]) for own in first), np.uint8)
    places = np.cumsum(sizes[distinct] + 1) - sizes[distinct] - 1
    # Only stretches inside one segment count.
    inside = np.zeros(len(joined) + 1, np.int8)
    inside[places] += 1
    inside[places + counts[distinct]] -= 1
    again = repeated(joined, length) & (np.cumsum(inside[:-1], dtype=np.int8) == 1)
    again = np.concatenate([[0], again, [0]]).astype(np.int8)
    begin, end = np.flatnonzero(np.diff(again) == 1), np.flatnonzero(np.diff(again) == -1) - 1
    segment = np.searchsorted(places, begin, side="right") - 1
    found = distinct[segment]
    own = np.concatenate([part[found], part[copies]])
    spans = np.concatenate(
        [
            np.stack([starts[found] + begin - places[segment], starts[found] + end - places[segment]], 1),
            np.stack([starts[copies], starts[copies] + counts[copies] - 1], 1),
        ]
    ).astype(np.uint32)
    by = np.argsort(own, kind="stable")
    bounds = np.searchsorted(own[by], np.arange(len(parts) + 1))
    return [pack(spans[by[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in lexicographic order.

    The sorted depth doubles each time, and only suffixes that still tie are
    sorted again. Ranks are the places of the first suffix of each tie.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    rank = np.zeros(len(text) + 1, np.int64)
    places, found, depth = np.arange(len(text)), order, 8
    while len(places):
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        first = np.maximum.accumulate(np.where(new[:-1], np.arange(len(key)), 0))
        rank[found] = places[first] + 1
        tied = ~(new[:-1] & new[1:])
        places = places[tied]
        found = order[places]
        key = rank[found] << 32 | rank[np.minimum(found + depth, len(text))]
        by = np.argsort(key)
        key, found = key[by], found[by]
        order[places] = found
        depth *= 2
    return order


def repeated(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place also start earlier in ``text``."""
    if len(text) <= length:
        return np.zeros(len(text), bool)
    order = suffix_array(text)
    before = text[order - 1].astype(np.int16)
    before[order == 0] = -1
    # Runs of the transform, and the suffixes sampled where they begin.
    heads = np.concatenate([[0], np.flatnonzero(before[1:] != before[:-1]) + 1])
    sample, previous = order[heads], order[heads - 1]
    matched = np.full(len(text), -1, np.int64)
    matched[sample] = _common(text, sample, previous)
    matched[order[0]] = 0
    # A suffix inside a run matches one byte less than the suffix before it in the text.
    place = np.arange(len(text))
    head = np.maximum.accumulate(np.where(matched >= 0, place, 0))
    matched = matched[head] - (place - head)
    # Suffixes that share the wanted length stand together; all but the first in the text repeat it.
    group = np.cumsum(matched[order] < length)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1])
    earliest = np.minimum.reduceat(order, starts)
    out = np.ones(len(text), bool)
    out[earliest] = False
    return out


def _common(text: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many bytes two suffixes share, for many pairs."""
    # The end of the text differs from every byte.
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    out = np.zeros(len(one), np.int64)
    live = np.arange(len(one))
    while len(live):
        a, b = one[live] + out[live], two[live] + out[live]
        differ = eight[a] ^ eight[b]
        # The lowest set bit lies in the first byte that differs.
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, (np.frexp(lowest.astype(np.float64))[1].astype(np.int64) - 1) // 8)
        same = np.minimum(same, len(text) - np.maximum(a, b))
        out[live] += same
        live = live[same == 8]
    return out


def _cut(table: pa.Table, length: int) -> pa.Table:
    """Take the repeated stretches out of the texts of one block."""
    ids, edges, data = unpack(table["texts"].drop_null()[0].as_py(), np.int64, np.int64, np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    for spans in table["spans"].drop_null():
        spans = unpack(spans.as_py(), np.uint32)[0].astype(np.int64).reshape(-1, 2)
        np.add.at(change, spans[:, 0], 1)
        np.add.at(change, spans[:, 1] + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for id_, a, b in zip(ids.tolist(), edges[:-1], edges[1:]):
        own = gone[a:b]
        spans = np.count_nonzero(np.diff(own, prepend=False) & own)
        missing = id_ == np.iinfo(np.int64).min
        rows.append((None if missing else id_, int(b - a), int(np.count_nonzero(own)), spans, data[a:b][~own].tobytes()))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
