"""One CSV file read by several tasks gives what a reader of the whole file gives."""

from __future__ import annotations

import csv
import io
import random

import pytest
from lakeshore.session import setting
from lakeshore.sources.split_csv import csv_scan_split, range_starts, _lines

PIECES = ["a", "é", "\n", '"', ",", "\r\n", " ", "b\n\nc"]


def write(path, rows, end="\n", bom="", tail=True):
    """Write rows as CSV; returns each one after the header with its first line."""
    want, text, line = [], bom, 1
    for i, row in enumerate(rows):
        own = io.StringIO(newline="")
        csv.writer(own, lineterminator=end).writerow(row)
        if i:
            want.append((line, *[v or None for v in row]))
        line += own.getvalue().count("\n")
        text += own.getvalue()
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(text if tail else text.removesuffix(end))
    return want


@pytest.mark.parametrize("end,bom,tail", [("\n", "", True), ("\r\n", "﻿", False)])
def test_cuts_never_change_a_row(spark, tmp_dir, end, bom, tail):
    rng = random.Random(1)
    rows = [["id", "x", "y z"]] + [
        [str(i), *("".join(rng.choices(PIECES, k=300 if i % 61 == 0 else rng.randint(0, 4))) for _ in range(2))]
        for i in range(400)]
    want = write(f"{tmp_dir}/a.csv", rows, end, bom, tail)
    for size in (10_000_000, 3000, 50):
        with setting(spark, "spark.sql.files.maxPartitionBytes", str(size)):
            found = csv_scan_split(spark, f"{tmp_dir}/a.csv")
            assert found.columns == ["line_no", "id", "x", "y z"]
            assert sorted(map(tuple, found.collect())) == want
            ranges = range_starts(_lines(spark, f"{tmp_dir}/a.csv"))
            assert (len(ranges) > 1) == (size < 10_000_000)
    assert any(s.inside for s in ranges.values()) and any(s.record for s in ranges.values())


def test_other_cuts_while_reading_fail(spark, tmp_dir):
    write(f"{tmp_dir}/a.csv", [["id"]] + [[str(i)] for i in range(3000)])
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        found = csv_scan_split(spark, f"{tmp_dir}/a.csv")
    with pytest.raises(Exception, match="cut in other places"):
        found.collect()


def test_odd_files(spark, tmp_dir):
    files = {"blank": "a,b\n\n1,2\n \n3\n4,5,6\n", "open": 'a,b\n1,2\n3,"x\ny\n', "header": "a,b"}
    for name, text in files.items():
        with open(f"{tmp_dir}/{name}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    found = {name: sorted(map(tuple, csv_scan_split(spark, f"{tmp_dir}/{name}.csv").collect()))
             for name in files}
    assert found["blank"] == [(3, "1", "2"), (5, "3", None), (6, "4", "5")]
    assert found["open"][0] == (2, "1", "2") and found["open"][1][:2] == (3, "3") and len(found["open"]) == 2
    assert found["header"] == []
