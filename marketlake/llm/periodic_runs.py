"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is several periods long and can't be extended. All runs of a text are
found from its suffixes: two places that agree in L words, where no other
place in between agrees with them in as many, are the first two periods of a
run if their distance is at most L. So suffixes that are neighbours in sorted
order are united by decreasing length of what they share. Each class keeps its
places in order, and only places that become neighbours there are looked at.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import slices

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_SQL = "struct<start: long, length: long, period: long>"
# Shared stretches longer than this are measured one by one.
_SHORT = 32


def periodic_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """Find the periodic runs of every text, and cut each to its first period.

    A run has at least ``least_length`` words and ``least_periods`` (2 or more)
    periods. Words are separated by ASCII white space. Returns one row for
    each row of ``docs``: ``doc_id``, ``runs`` (start as a word number from 0,
    length and period, ordered by start, then period), ``strongest`` (the run
    with the most periods, of equal ones the first; null without runs) and
    ``collapsed`` (the words outside of runs and the first period of each run,
    joined by single spaces). A null text has no words, so its ``collapsed`` is
    empty. Other columns are not read.
    """
    if least_periods < 2:
        raise ValueError("a run has at least two periods")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.as_py().encode().split() if text.is_valid else [] for text in batch["text"]]
            found = runs_of(texts, least_length, least_periods)
            names = _RUN.names
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array([[dict(zip(names, run)) for run in runs] for runs in found], pa.list_(_RUN)),
                    pa.array([dict(zip(names, _strongest(runs))) if runs else None for runs in found], _RUN),
                    pa.array([b" ".join(_collapse(*x)) for x in zip(texts, found)], pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "strongest", "collapsed"],
            )

    schema = f"doc_id long, runs array<{_RUN_SQL}>, strongest {_RUN_SQL}, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept, end = [], 0
    # Runs overlap, so what they drop is merged from left to right.
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[end:start]
        end = max(end, stop)
    return kept + words[end:]


def runs_of(texts: list[list[bytes]], least_length: int, least_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as its words."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    bounds = np.cumsum([0, *(len(words) + 1 for words in texts)])
    words = _numbered(texts, bounds)
    # A run of period q makes two places agree in length - q words.
    least = min(max(least_length - q, (least_periods - 1) * q) for q in range(1, max(least_length, 2)))
    left, right, shared = _neighbours(words, least)
    before = np.concatenate([[-1], words[:-1]])
    before[bounds[:-1]] = -1 - np.arange(len(texts))  # nothing stands before a text

    for i, j, length in _closest(left, right, shared):
        period = j - i
        if period * (least_periods - 1) <= length and period + length >= least_length and before[i] != before[j]:
            text = int(np.searchsorted(bounds, i, "right")) - 1
            found[text].append((i - int(bounds[text]), period + length, period))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def _numbered(texts: list[list[bytes]], bounds: np.ndarray) -> np.ndarray:
    """A number for each word, equal only for equal words of one text; after each text stands a number of its own."""
    known: dict[bytes, int] = {}
    flat = np.fromiter((known.setdefault(word, len(known)) for words in texts for word in [*words, b""]), np.int64, bounds[-1])
    # No word is empty, so the empty one marks the ends.
    return flat + np.repeat(np.arange(len(texts)) * len(known), np.diff(bounds))


def _neighbours(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes next to each other in sorted order that share at least ``least`` words, and how many they share."""
    size, width = len(words), 1
    order = np.argsort(words, kind="stable")
    ranks, tied = np.zeros(size, np.int64), order
    ranks[order], repeated = _groups(words[order])
    tied, deep = order[repeated], None
    while len(tied):
        if 2 * width > least and deep is None:
            deep = np.sort(tied)
        # Tied suffixes share as many words as the width, so these places exist.
        keys = ranks[tied] * size + ranks[tied + width]
        order = np.argsort(keys, kind="stable")
        tied, old = tied[order], ranks[tied[order]]
        starts, repeated = _groups(keys[order])
        ranks[tied] = old + starts - _groups(old)[0]
        tied, width = tied[repeated], 2 * width
    if deep is None:
        return (np.zeros(0, np.int64),) * 3

    sorted_places = np.empty(size, np.int64)
    sorted_places[ranks] = np.arange(size)
    right = deep[ranks[deep] > 0]
    left = sorted_places[ranks[right] - 1]
    shared = _shared(words, left, right)
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted keys: where the group of each begins, and whether it has others."""
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new[:-1])
    return np.repeat(starts, np.diff([*starts, len(keys)])), ~(new[:-1] & new[1:])


def _shared(words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words each pair of places shares; ``right`` ascends.

    Where the words before a pair are equal and the place before ``right`` is
    paired too, the pair shares one word less than that one.
    """
    follows = np.zeros(len(right), bool)
    follows[1:] = (right[1:] == right[:-1] + 1) & (left[1:] == left[:-1] + 1) & (words[right[:-1]] == words[left[1:] - 1])
    first = np.flatnonzero(~follows)
    counts, live = np.zeros(len(first), np.int64), np.arange(len(first))
    for done in range(_SHORT):
        live = live[words[left[first[live]] + done] == words[right[first[live]] + done]]
        counts[live] += 1
    for k in live:
        a, b, done, step = left[first[k]], right[first[k]], _SHORT, _SHORT
        while True:
            end = min(step, len(words) - max(a, b) - done)
            differ = words[a + done : a + done + end] != words[b + done : b + done + end]
            if differ.any():
                counts[k] = done + int(differ.argmax())
                break
            done, step = done + end, 2 * step
    chain = np.cumsum(~follows) - 1
    return counts[chain] - (right - right[first[chain]])


def _closest(left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Places that become neighbours within a class when classes are united by decreasing length."""
    order = np.argsort(-shared, kind="stable")
    classes: dict[int, list[int]] = {}
    for a, b, length in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        last = -1
        for k, place in enumerate(small):
            at = bisect_left(large, place)
            if at and large[at - 1] > last:
                yield large[at - 1], place, length
            if at < len(large) and (k + 1 == len(small) or small[k + 1] > large[at]):
                yield place, large[at], length
            last = place
        for place in small:
            insort(large, place)
            classes[place] = large
        classes[large[0]] = classes[a] = classes[b] = large


def summarize(found: DataFrame) -> DataFrame:
    """One row of figures and digests for each row of ``periodic_runs``, to compare results by.

    ``exponent_milli`` is the number of periods of the strongest run in
    thousandths, rounded down. ``runs_sha256`` covers ``start,length,period``
    and a line end for every run, ``collapsed_sha256`` the collapsed text.
    """
    run, best = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[name].alias(name) for name in _RUN.names],
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
