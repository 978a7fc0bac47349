"""Charts over time from load summaries, against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshore.plans.hr_trends import load_summaries, monthly_snapshots, trailing_month_enrollees, trailing_windows
from lakeshore.operators.clean import HR_COLUMNS, clean_hr

T0 = dt.datetime(2025, 1, 31, 23, 30, tzinfo=dt.timezone.utc)


def exact_windows(rows):
    days = {r.file_modified.date() for r in rows}
    for day in days:
        own = [r for r in rows if 0 <= (day - r.file_modified.date()).days < 30]
        yield (day, {(r.source_file, r.file_modified) for r in own}, len(own),
               {r.enrollee_id for r in own} - {None}, sorted(r.training_hours for r in own if r.training_hours is not None))


def assert_close(found, rows):
    found = {r.day: r for r in found.collect()}
    exact = list(exact_windows(rows))
    assert found.keys() == {e[0] for e in exact}
    for day, loads, n, people, hours in exact:
        r = found[day]
        assert (r.n_loads, r.n_rows) == (len(loads), n)
        assert abs(r.approx_enrollees - len(people)) <= (5 if len(people) < 100 else 0.05 * len(people))
        if not hours:
            assert r.median_hours is None
            continue
        places = [i + 1 for i, h in enumerate(hours) if h == r.median_hours]
        off = 1 + 0.02 * len(hours)
        assert places and places[0] - off <= len(hours) / 2 <= places[-1] + off


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_windows_from_stored_summaries(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw = spark.read.parquet(f"{folder}/hr_raw.parquet")
    assert_close(trailing_month_enrollees(spark, folder),
                 clean_hr(raw, keep=["source_file", "file_modified"]).collect())


def made_up_rows(spark):
    rows = []
    for i in range(3000):  # made-up enrollees, half of them sent again later
        day = T0 + dt.timedelta(days=(i * 7) % 100)
        rows.append((str(i % 1500), None if i % 9 == 0 else str(i % 300), ["Phd", "Masters"][i % 2], f"f{i % 3}", i, day))
    rows.append((None, "x", None, "empty", 1, T0 + dt.timedelta(days=400)))
    df = spark.createDataFrame(rows, "enrollee_id string, training_hours string, education_level string, "
                                     "source_file string, source_line long, file_modified timestamp")
    return df.selectExpr("*", *[f"cast(null as string) as {c}" for c in HR_COLUMNS if c not in df.columns])


def test_summaries_merge_in_any_order(spark):
    raw = made_up_rows(spark)
    rows = clean_hr(raw, keep=["source_file", "source_line", "file_modified"]).collect()
    summaries = load_summaries(raw)
    assert_close(trailing_windows(summaries), rows)
    assert_close(trailing_windows(summaries.orderBy("n_rows").repartition(5)), rows)
    assert trailing_windows(summaries.limit(0)).count() == 0


def test_states_carry_over_months_without_files(spark):
    raw = made_up_rows(spark)
    found = monthly_snapshots(raw).collect()
    months = sorted({r.month for r in found})
    assert months == [dt.date(2025, m, 1) for m in range(1, 6)]
    total = [sum(r.n_enrollees for r in found if r.month == m) for m in months]
    assert total == sorted(total) and total[-1] == 1500
    assert monthly_snapshots(raw.limit(0)).count() == 0
