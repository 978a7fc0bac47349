"""Object intake jobs against brute-force versions and made-up edge cases."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshore.operators.ingest import track_listing
from lakeshore.plans import listings, objects
from tests import brute
from tests.conftest import bag


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_tracked_listing_matches_sequential_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {(r.poll_id, r.bucket, r.name): (r.last_modified.replace(tzinfo=None), r.emitted)
           for r in listings.tracked_listing_emissions(spark, tables_dir).collect()}
    want = {k: (v[0].astimezone(dt.timezone.utc).replace(tzinfo=None), v[1])
            for k, v in brute.replay_listing(brute.rows(tables_dir, "object_listings")).items()}
    assert got == want


def test_tracked_listing_resumes_from_state(spark, medium_dir):
    listing = spark.read.parquet(f"{medium_dir}/object_listings.parquet")
    cut = listing.agg(F.percentile_approx(F.unix_micros("polled_at"), 0.5)).first()[0]
    first = listing.where(F.unix_micros("polled_at") <= cut)
    second = listing.where(F.unix_micros("polled_at") > cut)
    m1, state = track_listing(first)
    m2, _ = track_listing(second, state)
    whole, _ = track_listing(listing)
    split = bag(m1.unionByName(m2).select("poll_id", "bucket", "name", "emitted").collect())
    assert split == bag(whole.select("poll_id", "bucket", "name", "emitted").collect())


def test_late_and_tied_rows(spark):
    # Made-up polls: a late object, a tie at T, and a re-listed unchanged name.
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    rows = [
        (1, t + h, "b", "a", t), (1, t + h, "b", "c", t),
        (2, t + 2 * h, "b", "a", t), (2, t + 2 * h, "b", "d", t),
        (2, t + 2 * h, "b", "late", t - h),
        (3, t + 3 * h, "b", "a", t + 2 * h), (3, t + 3 * h, "b", "a2", t + 2 * h),
        (4, t + 4 * h, "b", "d", t + h),
    ]
    df = spark.createDataFrame(rows, "poll_id long, polled_at timestamp, bucket string, "
                                     "name string, last_modified timestamp")
    marked, state = track_listing(df)
    got = {(r.poll_id, r.name): r.emitted for r in marked.collect()}
    assert got == {(1, "a"): True, (1, "c"): True, (2, "a"): False, (2, "d"): True,
                   (2, "late"): False, (3, "a"): True, (3, "a2"): True, (4, "d"): False}
    assert sorted(r.name for r in state.collect()) == ["a", "a2"]


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_header_check_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.seq: (r.status, list(r.missing), list(r.extra))
           for r in objects.landed_csv_header_check(spark, tables_dir).collect()}
    want = {}
    for o in brute.rows(tables_dir, "landed_objects"):
        if o["name"].lower().endswith(".csv"):
            want[o["seq"]] = brute.header_status(brute.header_of(o["content"]), o["size"])
    assert got == {k: (s, m, e) for k, (s, m, e) in want.items()}


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_hr_rows_parse_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = bag(objects.landed_hr_rows_parse(spark, tables_dir).collect())
    want = []
    for o in brute.staged(brute.rows(tables_dir, "landed_objects")):
        if o["name"].lower().endswith(".csv"):
            for line_no, vals in brute.parse_hr_object(o["content"]):
                want.append((o["seq"], o["bucket"], o["name"], line_no, *vals))
    assert got == bag(want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_tabular_scan_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = bag(objects.tabular_csv_scan(spark, tables_dir).collect())
    want = []
    for o in brute.rows(tables_dir, "landed_objects"):
        if brute.header_of(o["content"]) != ["V1", "V2", "V3", "V4", "Class"]:
            continue
        lines = o["content"].decode("utf-8", errors="replace").split("\n")
        for i, line in enumerate(lines[1:], start=2):
            line = line[:-1] if line.endswith("\r") else line
            if not line.strip():
                continue
            fields = line.split(",")
            vals = []
            for j in range(5):
                f = fields[j].strip(" \t\r\n") if j < len(fields) else None
                if f is not None and len(f) >= 2 and f[0] == '"' and f[-1] == '"':
                    f = f[1:-1].strip(" \t\r\n")
                ok = f is not None and f.lstrip("+-").isdigit() and f.lstrip("+-").isascii() \
                    and f[:1] != "" and -2**31 <= int(f) < 2**31 and f.count("+") + f.count("-") <= 1
                vals.append(int(f) if ok else None)
            want.append((o["seq"], i, *vals))
    assert got == bag(want)


def test_object_flow_rerun_emits_nothing_new(spark, small_dir, tmp_dir):
    listing = spark.read.parquet(f"{small_dir}/object_listings.parquet")
    store = spark.read.parquet(f"{small_dir}/landed_objects.parquet")
    first = listings.run_object_flow(listing, store, f"{tmp_dir}/flow", f"{tmp_dir}/staging")
    n = first.count()
    assert n > 0
    again = listings.run_object_flow(listing, store, f"{tmp_dir}/flow", f"{tmp_dir}/staging")
    assert again.count() == 0
    import os
    staged = sum(len(files) for _, _, files in os.walk(f"{tmp_dir}/staging"))
    assert staged == n


def test_object_flow_matches_emitted_keys(spark, medium_dir):
    got = bag(listings.object_flow_batch(spark, medium_dir).collect())
    emitted = listings.tracked_listing_emissions(spark, medium_dir).where("emitted")
    landed = spark.read.parquet(f"{medium_dir}/landed_objects.parquet")
    keys = emitted.select("bucket", "name").distinct()
    latest = (landed.join(keys, ["bucket", "name"], "left_semi").groupBy("bucket", "name")
              .agg(F.max("seq").alias("seq")))
    want = landed.join(latest, ["bucket", "name", "seq"], "left_semi").select(
        "bucket", "name", "seq", "size", "content")
    assert got == bag(want.collect())


def test_dedup_manifest_keeps_first_of_each_file(spark):
    # Made-up upload form picks: the same file picked twice, an edited copy.
    existing = spark.createDataFrame(
        [(1, "a.csv", 10, 100), (2, "b.csv", 5, 50)], "seq long, name string, size long, modified long")
    incoming = spark.createDataFrame(
        [(1, "a.csv", 10, 100), (2, "a.csv", 11, 120), (3, "c.csv", 1, 1), (4, "c.csv", 1, 1)],
        "seq long, name string, size long, modified long")
    from lakeshore.operators.ingest import dedup_manifest

    got = sorted(tuple(r) for r in dedup_manifest(existing, incoming).select(
        "name", "size", "modified", "seq").collect())
    assert got == [("a.csv", 10, 100, 1), ("a.csv", 11, 120, 2), ("b.csv", 5, 50, 2),
                   ("c.csv", 1, 1, 3)]


def test_numbers_before_a_line_break_are_no_numbers(spark):
    from lakeshore.functions.text import parse_float, parse_int

    table = spark.createDataFrame([("123",), ("123\n",), ("1.5\n",), ("1.5",)], "t string")
    assert [tuple(r) for r in table.select(parse_int("t"), parse_float("t")).collect()] == [
        (123, 123.0), (None, None), (None, None), (None, 1.5)]


@pytest.mark.parametrize("threshold,join", [("10MB", "BroadcastHashJoin [seq"),
                                            ("320", "LeftAnti"), ("-1", "SortMergeJoin")])
def test_stage_replace_same_rows_whatever_is_broadcast(spark, small_dir, threshold, join):
    from lakeshore.operators.ingest import stage_replace

    log = spark.read.parquet(f"{small_dir}/landed_objects.parquet")
    want = bag(stage_replace(log).collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", threshold)
        got = stage_replace(log)
        assert bag(got.collect()) == want
        assert join in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_tabular_shape_checks_match_python(spark, small_dir):
    got = {r.rule: (r.n_checked, r.n_violations, r.n_unparsed)
           for r in objects.tabular_shape_checks(spark, small_dir).collect()}
    rows = objects.tabular_csv_scan(spark, small_dir).collect()
    rules = {
        "v1_not_above_v4": (("V1", "V4"), lambda r: r.V1 <= r.V4),
        "v3_is_250_times_v2": (("V2", "V3"), lambda r: r.V3 == 250 * r.V2),
        "class_is_1_or_2": (("Class",), lambda r: r.Class in (1, 2)),
    }
    want = {}
    for rule, (ops, holds) in rules.items():
        ok = [r for r in rows if all(r[c] is not None for c in ops)]
        want[rule] = (len(ok), sum(1 for r in ok if not holds(r)), len(rows) - len(ok))
    assert got == want
