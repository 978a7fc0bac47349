import hashlib
import random

import numpy as np
import pytest

from lakeshore.llm.periodic_runs import find_runs, periodic_runs, run_digests

SEPARATORS = [" ", "\n", "\t ", "\r\n", "\x0b", "\x0c"]


def brute_force(words):
    """Try every period: stretches of words that equal those one period before."""
    found, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            if end > i and length >= 4 * q and (i, length) not in seen:  # else a multiple of a period
                seen.add((i, length))
                if length >= 6:
                    found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def looped(rng, n, letters):
    words = []
    while len(words) < n:
        part = rng.choices(letters, k=rng.randint(1, 12))
        words += part * rng.choice([1, 1, 2, 3, 4, 5, 9, 30])
        if rng.random() < .3 and len(words) > 4:  # repeat what already repeats
            words += words[-rng.randint(1, min(60, len(words))):] * rng.randint(2, 5)
    return words[:n]


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefghij"])
def test_finds_all_runs(letters):
    rng = random.Random(letters)
    for _ in range(150):
        texts = [looped(rng, rng.randint(0, rng.choice([8, 40, 400])), letters) for _ in range(rng.randint(0, 6))]
        bounds = np.cumsum([0, *map(len, texts)])
        hashes = np.array([hash((w, 1)) % 2**64 for t in texts for w in t], dtype=np.uint64)
        got = find_runs(hashes, bounds).T.tolist()
        want = [[s + b, n, q] for t, b in zip(texts, bounds) for s, n, q in brute_force(t)]
        assert got == want


def test_rows_and_digests(spark, odd_docs, odd_rows):
    rng = random.Random(9)
    more = []
    for i in range(40):
        text = "".join(w + rng.choice(SEPARATORS) for w in looped(rng, 300, ["été", "b", "cc", "d" * 9]))
        more.append((100 + i, text, *[None] * 7))
    docs = odd_docs.unionByName(spark.createDataFrame(more, odd_docs.schema))
    found = periodic_runs(docs)
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    flat = sorted(map(tuple, run_digests(found).collect()), key=str)
    want, digests = [], []
    for doc_id, text, *_ in [*odd_rows, *more]:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 5000 else []
        want.append((doc_id, runs, collapsed(words, runs)))
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        digests.append((doc_id, len(runs), *top, top[1] and 1000 * top[1] // top[2],
                        hashlib.sha256(listed.encode()).hexdigest(),
                        hashlib.sha256(want[-1][2].encode()).hexdigest()))
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert flat == sorted(digests, key=str)
    assert sum(len(r[1]) for r in rows) > 100


def test_a_long_loop_and_no_rows(spark, no_docs):
    words = [f"w{i}" for i in range(30_000)]
    text = " ".join(["x", *words * 5, "y"])
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 150_000, 30_000)]
    assert row.collapsed == " ".join(["x", *words, "y"])
    assert periodic_runs(no_docs).count() == 0
