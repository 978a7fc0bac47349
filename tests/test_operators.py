"""Query and ingest operators on small made-up inputs, and the load job end to end."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lakeshore.operators.ingest import list_new_objects, track_listing
from lakeshore.operators.query import chart_aggregate, count_rows, preview, sql_query
from tests import brute

UTC = dt.timezone.utc


def test_preview_orders_with_nulls_last(spark):
    df = spark.createDataFrame([(None, "b"), (2, "a"), (1, "z"), (1, None), (3, "c"), (4, "d")],
                               "k int, v string")
    got = [tuple(r) for r in preview(df, 5, order_by=["k", "v"]).collect()]
    assert got == [(1, "z"), (1, None), (2, "a"), (3, "c"), (4, "d")]
    assert preview(df, 5).schema == df.schema


def test_sql_query_with_views_and_args(spark):
    df = spark.createDataFrame([("Female", "Phd"), ("Male", "Phd")], "gender string, e string")
    out = sql_query(spark, "SELECT count(*) AS toplam FROM t WHERE gender = :g",
                    args={"g": "Female"}, views={"t": df})
    assert out.first().toplam == 1


def test_chart_aggregate_with_filter_and_null_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 5), ("b", None)], "g string, h int")
    out = chart_aggregate(df, ["g"], [("count", "*", "n"), ("sum", "h", "s"), ("avg", "h", "m")],
                          filters={"g": ["a", "b"]})
    got = {r.g: (r.n, r.s, r.m) for r in out.collect()}
    assert got == {"a": (2, 4, 2.0), "b": (1, None, None)}
    with pytest.raises(ValueError):
        chart_aggregate(df, ["g"], [("median", "h", "x")])


def test_count_rows_is_one_row_when_nothing_matches(spark):
    df = spark.createDataFrame([("x",)], "gender string")
    assert [r.n for r in count_rows(df, where={"gender": "Female"}).collect()] == [0]


def test_list_new_objects_range_min_age_and_seen(spark):
    t = dt.datetime(2025, 6, 10, tzinfo=UTC)
    rows = [
        (1, t, "b", "early", 1, t - dt.timedelta(days=20), "e1"),
        (1, t, "b", "a", 1, t - dt.timedelta(days=2), "e1"),
        (2, t + dt.timedelta(hours=1), "b", "a", 9, t - dt.timedelta(days=2), "e2"),
        (2, t + dt.timedelta(hours=1), "b", "young", 1, t + dt.timedelta(minutes=50), "e3"),
        (3, t + dt.timedelta(days=40), "b", "late_poll", 1, t, "e4"),
        (2, t + dt.timedelta(hours=1), "b", "seen", 1, t - dt.timedelta(days=1), "e5"),
    ]
    listing = spark.createDataFrame(rows, "poll_id long, polled_at timestamp, bucket string, "
                                          "name string, size long, last_modified timestamp, etag string")
    seen = spark.createDataFrame([("b", "seen", t - dt.timedelta(days=1))],
                                 "bucket string, name string, last_modified timestamp")
    out = list_new_objects(listing, dt.datetime(2025, 6, 1, tzinfo=UTC), t + dt.timedelta(hours=1),
                           min_age_seconds=1800, seen=seen)
    got = {r.name: (r.size, r.etag) for r in out.collect()}
    assert got == {"a": (1, "e1")}


@st.composite
def polls(draw):
    n = draw(st.integers(1, 8))
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    out = []
    for p in range(n):
        at = base + dt.timedelta(minutes=10 * draw(st.integers(0, 3)) + p)
        for _ in range(draw(st.integers(0, 5))):
            out.append((p, at, draw(st.sampled_from(["b1", "b2"])),
                        draw(st.sampled_from(["a", "b", "c", "d"])),
                        base + dt.timedelta(minutes=draw(st.integers(0, 40)))))
    # one listing per (poll, bucket, name): keep the first of each
    keep = {}
    for r in out:
        keep.setdefault((r[0], r[2], r[3]), r)
    return list(keep.values())


@settings(max_examples=20, deadline=None)
@given(polls())
def test_tracker_matches_sequential_replay(spark, rows):
    if not rows:
        return
    schema = "poll_id long, polled_at timestamp, bucket string, name string, last_modified timestamp"
    df = spark.createDataFrame(rows + rows[:1], schema)
    marked, _ = track_listing(df)
    got = {(r.poll_id, r.bucket, r.name): r.emitted for r in marked.collect()}
    listing = [dict(poll_id=r[0], polled_at=r[1], bucket=r[2], name=r[3], last_modified=r[4])
               for r in rows]
    want = {k: v[1] for k, v in brute.replay_listing(listing).items()}
    assert got == want
    # Tracked in two parts, with the state saved in between, it agrees too.
    order = sorted({(r[1], r[0]) for r in rows})
    cut = [poll for _, poll in order[: len(order) // 2]]
    emitted, state = set(), None
    for part in (df.where(F.col("poll_id").isin(cut)), df.where(~F.col("poll_id").isin(cut))):
        marked, state = track_listing(part, state)
        emitted |= {(r.poll_id, r.bucket, r.name) for r in marked.where("emitted").collect()}
    assert emitted == {k for k, ok in want.items() if ok}


def test_infer_csv_types_boundaries(spark):
    from lakeshore.operators.profile import infer_csv_types

    # Made-up columns: each probes one boundary of the inference rule.
    cols = {
        "ints": ["1", "-2", "+3", "", None],
        "longs": ["1", "2147483648"],
        "doubles": ["1", "2.5", "1e3"],
        "padded": [" 12", "3"],
        "comma": ["0,92"],
        "huge": ["99999999999999999999"],
        "empty": ["", None],
    }
    width = max(len(v) for v in cols.values())
    rows = [tuple(cols[c][i] if i < len(cols[c]) else None for c in cols) for i in range(width)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.column_name: r.inferred_type for r in infer_csv_types(df, list(cols)).collect()}
    assert got == {"ints": "int", "longs": "bigint", "doubles": "double", "padded": "string",
                   "comma": "string", "huge": "double", "empty": "string"}


def test_column_profile_blank_null_distinct(spark):
    from lakeshore.operators.profile import column_profile

    df = spark.createDataFrame([(" a",), ("a",), ("a ",), ("  ",), (None,), ("Ö\t",)], "c string")
    r = column_profile(df, ["c"]).first()
    assert (r.n_rows, r.n_null, r.n_blank, r.n_distinct, r.max_length) == (6, 1, 1, 3, 2)


def test_value_conflicts_prevailing_value_ties_to_smaller(spark):
    from lakeshore.operators.profile import value_conflicts

    df = spark.createDataFrame([("x", 0.5), ("x", 0.7), ("x", 0.7), ("x", 0.5), ("x", None),
                                ("y", 0.1), ("y", 0.1)], "k string, v float")
    got = [tuple(r) for r in value_conflicts(df, "k", "v").collect()]
    assert got == [("x", 2, 0.5, pytest.approx(0.7), 0.5, 0.5)]


def test_audit_attributes_pattern(spark):
    from lakeshore.operators.ingest import audit_attributes

    df = spark.createDataFrame([(1, "b", "n", 3, dt.datetime(2025, 1, 1, tzinfo=UTC))],
                               "seq long, bucket string, name string, size long, modified timestamp")
    got = sorted(tuple(r) for r in audit_attributes(df, pattern="s.*|modified").collect())
    assert got == [(1, "modified", "1735689600000"), (1, "size", "3")]
