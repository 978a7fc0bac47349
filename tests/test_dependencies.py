"""Determining column sets against a trial of every set."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lakeshore.operators.clean import HR_COLUMNS, clean_hr
from lakeshore.plans.hr_cleaning import hr_column_dependencies


def every_set(rows, names, share, largest=None):
    found = {}
    for size in range(len(names) if largest is None else largest + 1):
        for s in combinations(range(len(names)), size):
            for d in set(range(len(names))) - set(s):
                if any(e == d and set(t) < set(s) for t, e in found):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in s)][r[d]] += 1
                lost = len(rows) - sum(max(g.values()) for g in groups.values())
                if lost <= share * len(rows):
                    found[s, d] = lost
    return {(",".join(names[i] for i in s), names[d], n) for (s, d), n in found.items()}


def table(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        city = rng.choice(["a", "a", "a", "A", "b", None, ""])
        index = {"a": 0.5, "A": 0.0, "b": -0.0}.get(city) if rng.random() < .97 else 0.25
        rows.append((i // 2 if rng.random() < .03 else i, city, index, rng.choice(["x", None]),
                     "same" if rng.random() < .98 else None, rng.randint(0, 40)))
    return rows


NAMES = ["id", "city", "index", "kind", "constant", "hours"]
SCHEMA = "id long, city string, index double, kind string, constant string, hours int"


def test_hr_columns(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/hr_raw.parquet")
    rows = clean_hr(raw.dropDuplicates(["source_file", "file_modified", "source_line"])).select(*HR_COLUMNS)
    got = {tuple(r) for r in hr_column_dependencies(spark, small_dir).collect()}
    few = {r for r in got if r[0].count(",") < 2}
    assert few == every_set([tuple(r) for r in rows.collect()], HR_COLUMNS, 0.05, largest=2)
    assert len(got) > len(few) > 10
