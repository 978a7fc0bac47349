"""Approximate reports within their stated error; merges and refresh; plan checks."""

from __future__ import annotations

import math
import os

import pytest
from lakeshore.plans import hr_reports


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    approx = {r.city: (r.approx_enrollees, r.n_rows)
              for r in hr_reports.approx_distinct_enrollees_by_city(spark, tables_dir).collect()}
    exact = {r.city: (r.n_enrollees, r.n_rows)
             for r in hr_reports.enrollees_by_city(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    for city, (est, rows) in approx.items():
        true, true_rows = exact[city]
        assert rows == true_rows
        assert abs(est - true) <= (5 if true < 100 else 0.05 * true), city


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    loaded = spark.read.parquet(f"{tables_dir}/hr_loaded.parquet")
    values: dict = {}
    for r in loaded.where("training_hours IS NOT NULL").select(
            "company_size", "training_hours").collect():
        values.setdefault(r.company_size, []).append(r.training_hours)
    got = {r.company_size: r for r in hr_reports.training_hours_quantiles(spark, tables_dir).collect()}
    assert got.keys() == values.keys()
    for size, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[size]
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (size, p, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (size, p)


def test_filter_reaches_the_scan(spark, small_dir):
    plan = hr_reports.female_phd_count(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(gender,Female)" in plan
    assert "ReadSchema: struct<gender:string,education_level:string>" in plan


def test_reports_do_not_read_content(spark, small_dir):
    from lakeshore.plans import objects

    plan = objects.bucket_usage_daily(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_idempotent_load_skips_loaded_versions(spark, small_dir, tmp_dir):
    from lakeshore.plans.hr_cleaning import load_file_versions, read_loads

    raw = spark.read.parquet(f"{small_dir}/hr_raw.parquet")
    versions = raw.select("source_file", "file_modified").distinct().orderBy(
        "file_modified", "source_file").collect()
    first_half = versions[: len(versions) // 2]
    keys = spark.createDataFrame(first_half, raw.select("source_file", "file_modified").schema)
    part = raw.join(keys, ["source_file", "file_modified"], "left_semi")
    table = f"{tmp_dir}/records"
    n1 = load_file_versions(part, table).count()
    n2 = load_file_versions(raw, table).count()
    n3 = load_file_versions(raw, table).count()
    total = read_loads(spark, table).count()
    assert n3 == 0 and n1 > 0 and n2 > 0 and total == n1 + n2
    assert total == raw.select("source_file", "file_modified", "source_line").distinct().count()
    assert read_loads(spark, table, "versions").count() == len(versions)


def test_broken_off_load_is_done_again(spark, small_dir, tmp_dir):
    from lakeshore.plans.hr_cleaning import load_file_versions, read_loads

    raw = spark.read.parquet(f"{small_dir}/hr_raw.parquet")
    table = f"{tmp_dir}/records"
    assert load_file_versions(raw.limit(0), table).count() == 0 == read_loads(spark, table).count()
    n = load_file_versions(raw, table).count()
    os.remove(f"{table}/load-000002/_LOADED")  # as if it had broken off before its end
    assert read_loads(spark, table).count() == 0
    assert load_file_versions(raw, table).count() == n == read_loads(spark, table).count()


def test_profile_of_an_empty_table(spark):
    from lakeshore.operators.profile import column_profile

    rows = column_profile(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()
    assert sorted(tuple(r) for r in rows) == [("a", 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None)]
