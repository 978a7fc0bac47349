"""Merge operators against plain Python versions on random rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.operators.merge import count_copies, latest_per_key, upsert

keys = st.one_of(st.none(), st.integers(0, 4))
rows = st.lists(st.tuples(keys, st.integers(0, 3), st.sampled_from(["a", "b", None])),
                min_size=0, max_size=25)
SCHEMA = "k int, o int, v string"


@settings(max_examples=20, deadline=None)
@given(rows)
def test_latest_per_key_matches_python(spark, data):
    # Order (o, v) is total except for exact copies, which are identical.
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.k, r.o, r.v) for r in latest_per_key(df, ["k"], ["o", "v"]).collect()}
    best: dict = {}
    for k, o, v in data:
        cand = (o, "" if v is None else "1" + v)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, o, v))
    assert got == {row for _, row in best.values()}


@settings(max_examples=20, deadline=None)
@given(rows, rows)
def test_upsert_matches_python_and_is_idempotent(spark, target, source):
    latest = {}
    for k, o, v in source:
        if k is not None:
            latest[k] = (k, o, v)  # one source row per key
    src_rows = list(latest.values())
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(src_rows, SCHEMA)
    once = upsert(t, s, "k")
    want = Counter([r for r in target if r[0] is None or r[0] not in latest] + src_rows)
    assert Counter(tuple(r) for r in once.collect()) == want
    twice = upsert(once, s, "k")
    assert Counter(tuple(r) for r in twice.collect()) == want


@settings(max_examples=15, deadline=None)
@given(rows)
def test_count_copies_sums_to_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.k, r.o, r.v): r.n_copies for r in count_copies(df).collect()}
    assert got == dict(Counter(data))
