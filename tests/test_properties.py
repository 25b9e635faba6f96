"""The bucketed operators equal plain per-key scans, on random inputs.

Buckets are made tiny (an hour) so that keys span many buckets and the
stitching at bucket edges is exercised. Inputs include NULL times, NULL
attributes, ties and exact duplicates.
"""

from __future__ import annotations

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import point_in_time_join, scd2

HOUR = 3600
BASE = dt.datetime(2024, 1, 1)

times = st.one_of(st.none(), st.integers(0, 30).map(lambda h: BASE + dt.timedelta(minutes=40 * h)))
obs_rows = st.lists(
    st.tuples(st.sampled_from(["K1", "K2", "K3"]), times, st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])),
    min_size=0,
    max_size=25,
)


def _key(v):
    return (v is not None, v)


def null_ranks(spark):
    """The hash rank that orders NULL-time rows, for every attribute pair used here."""
    from pyspark.sql import functions as F

    from marketlake.operators.sequence import null_rank

    pairs = [(a, b) for a in ["a", "b", None] for b in [1, 2, None]]
    df = spark.createDataFrame(pairs, "a string, b int").select(
        "a", "b", null_rank(F.lit(None).cast("timestamp"), ["a", "b"]).alias("r")
    )
    return {(r.a, r.b): r.r for r in df.collect()}


def brute_scd2(rows, ranks):
    """Plain per-key scan: the rule written out row by row."""

    def order(t, a, b):
        return (_key(t), ranks[(a, b)] if t is None else 0, _key(a), _key(b))

    out = []
    for k, grp in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        seq = sorted(grp, key=lambda r: order(r[1], r[2], r[3]))
        runs, prev = [], object()
        for _, t, a, b in seq:
            if (a, b) != prev:
                runs.append([a, b, []])
                prev = (a, b)
            runs[-1][2].append(t)
        versions = []
        for a, b, ts in runs:
            real = [t for t in ts if t is not None]
            versions.append((a, b, min(real) if real else None))
        versions.sort(key=lambda v: order(v[2], v[0], v[1]))
        for i, (a, b, start) in enumerate(versions):
            end = versions[i + 1][2] if i + 1 < len(versions) else None
            out.append((k, a, b, start, end, end is None))
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=obs_rows)
def test_scd2_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t timestamp, a string, b int")
    got = scd2(df, ["k"], "t", ["a", "b"], bucket_seconds=HOUR).collect()
    got = sorted((tuple(r) for r in got), key=lambda r: tuple(_key(v) for v in r))
    assert got == brute_scd2(rows, null_ranks(spark))


dates = st.integers(0, 120).map(lambda d: dt.date(2023, 11, 1) + dt.timedelta(days=d))
fact_rows = st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), dates), max_size=20)
dim_rows = st.lists(
    st.tuples(st.sampled_from(["S1", "S2", "s1"]), st.one_of(st.none(), dates), st.one_of(st.none(), dates), st.integers(0, 9)),
    max_size=12,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(facts=fact_rows, dims=dim_rows)
def test_point_in_time_join_equals_nested_loop(spark, facts, dims):
    f = spark.createDataFrame(facts, "symbol string, d date")
    v = spark.createDataFrame(dims, "ticker string, start date, stop date, val int")
    got = point_in_time_join(f, v, "symbol", "ticker", "d", "start", "stop").select("symbol", "d", "val").collect()
    want = []
    for s, d in facts:
        hits = [
            val
            for t, start, stop, val in dims
            if t == s and start is not None and d >= start and (stop is None or d < stop)
        ]
        if hits:
            want.extend((s, d, val) for val in hits)
        else:
            want.append((s, d, None))

    def key(r):
        return tuple(_key(v) for v in r)

    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


pull_rows = st.lists(st.tuples(st.sampled_from(["S1", "S2", None]), times), max_size=20)
start_sets = st.lists(st.tuples(st.sampled_from(["S1", "S2"]), times.filter(lambda t: t is not None)), max_size=10)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(pulls=pull_rows, starts=start_sets)
def test_latest_as_of_equals_brute_force(spark, pulls, starts):
    from marketlake.operators import latest_as_of

    # One version per distinct start and key, numbered in time order.
    versions = sorted(set(starts), key=lambda r: (r[0], r[1]))
    dim_rows = [(k, t, i) for i, (k, t) in enumerate(versions)]
    f = spark.createDataFrame(pulls, "symbol string, t timestamp")
    d = spark.createDataFrame(dim_rows, "ticker string, start timestamp, version int")
    got = latest_as_of(f, d, "symbol", "ticker", "t", "start", bucket_seconds=HOUR).select("symbol", "t", "version").collect()
    want = []
    for s, t in pulls:
        held = [v for k, st_, v in dim_rows if k == s and t is not None and st_ <= t]
        best = max(held, key=lambda v: dim_rows[v][1]) if held else None
        want.append((s, t, best))
    assert sorted((tuple(r) for r in got), key=lambda r: tuple(_key(v) for v in r)) == sorted(
        want, key=lambda r: tuple(_key(v) for v in r)
    )
