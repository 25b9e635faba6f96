"""Scoring texts with a word-pair language model held in Elias-Fano tries.

The model is a trie of two levels: words, and the words seen before them. It
is cut into shards by word, so that each fits in one task however large the
corpus is; very frequent words are cut further by the word before them. All texts
send their tokens to the shards, which return a sum for each text.

The probability of a word w after v is (c(v, w) + M P(w)) / (c(v) + M), where
P is the word's own smoothed frequency. Its logarithm splits into a part that
only the shard of w knows and one that only the shard of v knows, so every
token is looked up in one place. The end of a text stands for its beginning
too, as both occur once in each text.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import pack, unpack
from marketlake.llm.tables import stored
from marketlake.llm.words import Words, mix, slices, split_words

TOKENS_A_SHARD = 2_000_000
STRENGTH = 200.0
END = np.uint64(0x454E44)
# Stored log10 values: 16 bits, in steps that cover -24 to 16.
_LEAST, _STEP = -24.0, 40 / 65535


class MonotoneList:
    """A rising sequence of integers in Elias-Fano form.

    Low bits are stored as they are, in whole bytes; high bits as a bit set in
    which every value is a one and every step of the high part a zero.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.size = low, low.shape[1]
        bits = np.unpackbits(high, bitorder="little")
        zeros = np.flatnonzero(bits == 0)
        # Values before each high part.
        self.before = np.concatenate([[0], zeros - np.arange(len(zeros))])

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The low bytes, one row for each, and the bit set of the high parts."""
        top = int(values[-1]) if len(values) else 0
        planes = 0
        while top >> 8 * planes > 2 * len(values):
            planes += 1
        low = np.zeros((planes, len(values)), np.uint8)
        for i in range(planes):
            low[i] = values >> np.uint64(8 * i) & np.uint64(255)
        high = _shift(values, planes).astype(np.int64)
        bits = np.zeros(len(values) + (int(high[-1]) if len(values) else 0) + 1, np.uint8)
        bits[high + np.arange(len(values))] = 1
        return low, np.packbits(bits, bitorder="little")

    def values(self) -> np.ndarray:
        """All values, decoded."""
        high = np.repeat(np.arange(len(self.before) - 1), np.diff(self.before)).astype(np.uint64)
        return self._low(np.arange(self.size)) | _unshift(high, len(self.low))

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for i, plane in enumerate(self.low):
            out |= plane[at].astype(np.uint64) << np.uint64(8 * i)
        return out

    def successor(
        self, wanted: np.ndarray, first: np.ndarray | int = 0, last: np.ndarray | int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where the first value not below each wanted one lies between two places, and whether it is equal."""
        last = self.size if last is None else last
        high = np.minimum(_shift(wanted, len(self.low)), np.uint64(len(self.before) - 2)).astype(np.int64)
        inside = _shift(wanted, len(self.low)) == high.astype(np.uint64)
        low = wanted - _unshift(high.astype(np.uint64), len(self.low))
        start, stop = np.maximum(self.before[high], first), np.minimum(self.before[high + 1], last)
        start = np.where(inside, start, stop)
        end = stop.copy()
        while len(open_ := np.flatnonzero(start < stop)):
            middle = (start[open_] + stop[open_]) // 2
            below = self._low(middle) < low[open_]
            start[open_] = np.where(below, middle + 1, start[open_])
            stop[open_] = np.where(below, stop[open_], middle)
        found = np.flatnonzero(start < end)
        equal = np.zeros(len(wanted), bool)
        equal[found] = self._low(start[found]) == low[found]
        return start, equal


def _shift(values: np.ndarray, planes: int) -> np.ndarray:
    return values >> np.uint64(8 * planes) if planes < 8 else np.zeros(len(values), np.uint64)


def _unshift(values: np.ndarray, planes: int) -> np.ndarray:
    return values << np.uint64(8 * planes) if planes < 8 else np.zeros(len(values), np.uint64)


class Trie:
    """Words, the words before them, and quantised log10 values, mapped from files in ``folder``."""

    def __init__(self, folder: Path):
        self._folder = folder

    def build(self, words: np.ndarray, word: np.ndarray, before: np.ndarray, fallback: np.ndarray) -> None:
        """``words`` are sorted hashes; pair i is (before[i], words[word[i]]); ``fallback`` is M P(w) of each word."""
        pairs, counts = np.unique(word.astype(np.uint64) << np.uint64(32) | before, return_counts=True)
        own = (pairs >> np.uint64(32)).astype(np.int64)
        pointers = np.searchsorted(own, np.arange(len(words) + 1)).astype(np.uint64)
        for name, values in (("words", words), ("pointers", pointers), ("pairs", pairs)):
            low, high = MonotoneList.encode(values)
            self._write(f"{name}.low", low)
            self._write(f"{name}.high", high)
        seen = np.log10(counts + fallback[own])
        self._write("seen", np.round((seen - _LEAST) / _STEP).astype(np.uint16))

    def _write(self, name: str, values: np.ndarray) -> None:
        np.save(self._folder / f"{name}.npy", values)

    def _mapped(self, name: str) -> np.ndarray:
        return np.load(self._folder / f"{name}.npy", mmap_mode="r")

    def _level(self, name: str) -> MonotoneList:
        return MonotoneList(self._mapped(f"{name}.low"), self._mapped(f"{name}.high"))

    def look_up(self, words: np.ndarray, word: np.ndarray, before: np.ndarray, fallback: np.ndarray) -> np.ndarray:
        """log10(c(v, w) + M P(w)) of each pair (before[i], words[word[i]])."""
        pointers = self._level("pointers").values().astype(np.int64)
        place, known = self._level("words").successor(words)
        place = np.where(known, place, 0)[word]
        wanted = place.astype(np.uint64) << np.uint64(32) | before
        at, seen = self._level("pairs").successor(wanted, pointers[place], pointers[place + 1])
        seen = np.flatnonzero(seen & known[word])
        out = np.log10(fallback)[word]
        out[seen] = self._mapped("seen")[at[seen]] * _STEP + _LEAST
        return out


def _with_ends(words: Words) -> Words:
    """Add the end token to every text."""
    ends = words.bounds[1:]
    return Words(np.insert(words.hashes, ends, END), words.bounds + np.arange(len(words.bounds)))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of those not ``held_out``.

    Tokens are words and an end for each text; null counts as empty. Returns
    one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that the model has seen), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and
    ``score`` (log10 probability by the model).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=16 << 20):
            found, counts = np.unique(_with_ends(split_words(batch["text"])).hashes, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])

    counts = docs.where("NOT held_out").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    shards = total // TOKENS_A_SHARD + 1
    # At most as many words as there are shards can have more than a shard's share.
    frequent = {row.word: row.n for row in counts.where(F.col("n") > max(total // shards, 1)).collect()}
    words = np.sort(np.array(list(frequent), np.int64).view(np.uint64))
    often = np.array([frequent[int(w)] for w in words.view(np.int64)], np.int64)
    send, answer, gather = _shard_functions(shards, words, often, total, distinct)
    sent = docs.mapInArrow(send, "shard int, block long, texts binary, data binary")
    answers = sent.groupBy("shard").applyInArrow(answer, "block long, texts binary, data binary")
    return answers.groupBy("block").applyInArrow(
        gather,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _shard_functions(shards: int, frequent: np.ndarray, often: np.ndarray, total: int, distinct: int) -> tuple[Callable, ...]:
    """What runs on blocks of texts, on shards of the model, and again on blocks."""

    def frequency(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Put in the counts of frequent words, of which a shard sees only a part."""
        if not len(frequent):
            return counts
        place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        return np.where(frequent[place] == words, often[place], counts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of texts, the texts, and for each shard the tokens that it knows."""
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, size=16 << 20):
            tokens = _with_ends(split_words(batch["text"]))
            before = (mix(np.concatenate([[END], tokens.hashes[:-1]])) >> np.uint64(32)).astype(np.uint32)
            train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            owner = (tokens.document << 1 | train[tokens.document]).astype(np.uint32)
            words, word = np.unique(tokens.hashes, return_inverse=True)
            shard = (words % np.uint64(shards)).astype(np.int32)[word]
            split = np.isin(words, frequent)[word]
            shard[split] = mix(tokens.hashes[split] + before[split]) % np.uint64(shards)
            by = np.lexsort((word, shard))
            edges = np.searchsorted(shard[by], np.arange(shards + 1))
            known = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            texts = pack(batch["doc_id"].fill_null(0).to_numpy(), known, train, tokens.counts)
            rows = [(-1 - block % shards, block, texts, None)]
            for i in np.flatnonzero(np.diff(edges)):
                own = by[edges[i] : edges[i + 1]]
                first = np.flatnonzero(np.diff(word[own], prepend=-1))
                sizes = np.diff(first, append=len(own)).astype(np.uint32)
                rows.append((int(i), block, None, pack(words[word[own[first]]], sizes, before[own], owner[own])))
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["shard", "block", "texts", "data"])
            block += 1

    def answer(table: pa.Table) -> pa.Table:
        """Build the trie of one shard, look up all its tokens, and add up what each text gets."""
        if table["shard"][0].as_py() < 0:
            return table.select(["block", "texts", "data"])
        parts = [unpack(x.as_py(), np.uint64, np.uint32, np.uint32, np.uint32) for x in table["data"]]
        words, word = np.unique(np.concatenate([np.repeat(p[0], p[1]) for p in parts]), return_inverse=True)
        before, owner = np.concatenate([p[2] for p in parts]), np.concatenate([p[3] for p in parts])
        train = (owner & 1).astype(bool)
        counts = frequency(words, np.bincount(word[train], minlength=len(words)))
        base = np.log10((counts + 1) / (total + distinct + 1))
        fallback = STRENGTH * (counts + 1) / (total + distinct + 1)
        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(Path(folder))
            trie.build(words, word[train], before[train], fallback)
            score = trie.look_up(words, word, before, fallback) - np.log10(counts + STRENGTH)[word]
        out, at = [], 0
        for part in parts:
            mine = slice(at, at := at + len(part[2]))
            texts, text = np.unique(owner[mine] >> 1, return_inverse=True)
            sums = (np.bincount(text, x) for x in ((counts > 0)[word[mine]], base[word[mine]], score[mine]))
            out.append(pack(texts, *sums))
        return pa.table({"block": table["block"], "texts": table["texts"], "data": pa.array(out, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        """Add up the shards' answers for each text of a block."""
        ids, known, train, counts = unpack(table["texts"].drop_null()[0].as_py(), np.int64, bool, bool, np.int64)
        sums = np.zeros((3, len(ids)))
        for data in table["data"].drop_null():
            texts, *parts = unpack(data.as_py(), np.uint32, np.float64, np.float64, np.float64)
            for i, part in enumerate(parts):
                sums[i, texts] += part
        return pa.table(
            {
                "doc_id": pa.array(ids, mask=~known),
                "held_out": ~train,
                "n_tokens": counts,
                "n_known": sums[0].astype(np.int64),
                "train_tokens": np.full(len(ids), total),
                "base_score": sums[1],
                "score": sums[2],
            }
        )

    return send, answer, gather
