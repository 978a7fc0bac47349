"""Proposed spellings against a comparison of all pairs of values."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakeshore.operators.spelling import misspelt_categories, misspelt_values
from tests import brute


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j + 1] + 1, row[j] + 1, last[j] + (x != y)))
    return row[-1]


def all_pairs(counts):
    found = {}
    for column, a in counts:
        better = []
        for (other, b), n in counts.items():
            most = 0 if len(b) < 4 else 1 if len(b) < 8 else 2
            if other == column and a != b and n >= 10 * counts[column, a] and abs(len(a) - len(b)) <= most:
                d = edits(a, b)
                better += [(d, -n, b)] if d <= most else []
        if better:
            found[column, a] = min(better)[2]

    def last(column, b):
        return last(column, found[column, b]) if (column, b) in found else b

    return {(c, a, counts[c, a], last(c, b)) for (c, a), b in found.items()}


@pytest.mark.parametrize("seed", range(3))
def test_matches_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = ["abcd", "abcde", "masters degree", "été étoile", "aaaa aaaa", "abab abab", "x" * 30 + "yz", "no"]
    values = list(words)
    for _ in range(150):  # made-up typos, and typos of typos
        w = rng.choice(values)
        for _ in range(rng.randint(1, 3)):
            i = rng.randint(0, len(w))
            w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abxé ") + w[i:], w[:i] + "b" + w[i + 1:]])
        values.append(w)
    counts = {(c, v): rng.choice([1, 2, 9, 10, 30, 100, 5000]) for v in values for c in ("p", "q") if rng.random() < .8}
    rows = spark.createDataFrame([(c, v, n) for (c, v), n in counts.items()],
                                 "column_name string, value string, n_rows long")
    got = {tuple(r) for r in misspelt_values(rows).select("column_name", "value", "n_rows", "proposal").collect()}
    assert got == all_pairs(counts) and len(got) > 20


def test_values_count_without_case_and_blanks(spark, odd_dir):
    columns = ["gender", "company_type"]
    rows = brute.rows(odd_dir, "hr_raw")
    typos = [{"gender": g, "company_type": None} for g in ["Femle", " MALEE\t", None, ""]]
    made = spark.createDataFrame([(r["gender"], r["company_type"]) for r in [*rows, *typos]],
                                 "gender string, company_type string")
    counts = Counter((c, r[c].strip().lower()) for r in [*rows, *typos] for c in columns if r[c] is not None)
    got = {tuple(r) for r in misspelt_categories(made, columns).collect()}
    assert got == all_pairs(counts)
    assert {(r[1], r[3]) for r in got} >= {("femle", "female"), ("malee", "male")}
