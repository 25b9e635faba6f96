"""Periodic runs against a plain search over all starts and periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from marketlake.llm.periodic_runs import periodic_runs, runs_of, summarize


def _plain(words, least_length, least_periods):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period:
                # Multiples of a period give the same stretch; the smallest comes first.
                found.setdefault((start, end - start), period)
            start = max(end - period, start) + 1
    wanted = [(s, n, p) for (s, n), p in found.items() if n >= max(least_length, least_periods * p)]
    return sorted(wanted, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("least_length", "least_periods"), [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_a_plain_search(least_length, least_periods):
    pick = random.Random(least_length)
    texts = []
    for _ in range(600):
        letters = [b"a", b"b", b"c"][: pick.randint(1, 3)]
        words = pick.choices(letters, k=pick.randint(0, 24))
        if pick.random() < 0.5:
            words = words[:5] + words[: pick.randint(1, 6)] * pick.randint(1, 9) + words[2:7]
        texts.append(words)
    long = [b"x"] * 500 + pick.choices([b"a", b"b"], k=7) * 60
    texts += [long, long, [b"a"] * 90]
    found = runs_of(texts, least_length, least_periods)
    assert found == [_plain(words, least_length, least_periods) for words in texts]


def test_rows_keep_their_place_whatever_they_hold(spark):
    texts = {0: None, 1: "", 2: " \n", 3: "a b c", 4: "say it " * 5 + "now", 5: "No no no no no no\tno", 6: "z " * 70_000}
    rows = [(i, text, 7, "x") for i, text in texts.items()] + [(4, texts[4], 7, "x"), (None, "q " * 6, 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, `a.b` string").repartition(3)
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "runs", "strongest", "collapsed"]
    got = sorted(found.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    assert [row.doc_id for row in got] == [0, 1, 2, 3, 4, 4, 5, 6, None]
    assert [[tuple(run) for run in row.runs] for row in got] == [[], [], [], [], [(0, 10, 2)], [(0, 10, 2)], [(1, 6, 1)], [(0, 70_000, 1)], [(0, 6, 1)]]
    assert [row.collapsed for row in got] == ["", "", "", "a b c", "say it now", "say it now", "No no", "z", "q"]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_figures_describe_the_run_with_most_periods(spark):
    text = "a a a a a a b c d c d c d c d c d c e e e e e e"
    row = summarize(periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    runs = [(0, 6, 1), (7, 11, 2), (18, 6, 1)]
    text_runs = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    best = max(runs, key=lambda run: Fraction(run[1], run[2]))
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, *best, 6000)
    assert row.runs_sha256 == hashlib.sha256(text_runs.encode()).hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c d e").hexdigest()
