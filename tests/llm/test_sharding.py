from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm import sharding


def least_largest(sizes, shards):
    """Smallest possible largest shard, by trying every cut."""
    if shards == 1 or len(sizes) <= 1:
        return sum(sizes)
    return min(max(sum(sizes[:i]), least_largest(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(1, 4))
def test_largest_shard_is_as_small_as_possible(sizes, shards):
    of = sharding.cut_evenly(np.array(sizes), shards)
    assert (np.diff(of) >= 0).all() and 0 <= of[0] and of[-1] < shards
    assert np.bincount(of, sizes).max() == least_largest(sizes, shards)


def test_a_giant_does_not_starve_other_shards():
    loads = np.bincount(sharding.cut_evenly(np.array([10_000] + [10] * 1000), 5), [10_000] + [10] * 1000)
    assert loads.tolist() == [10_000, 2500, 2500, 2500, 2500]


def test_odd_rows(odd_docs, odd_rows, no_docs):
    found = sharding.assign_shards(odd_docs, 6).collect()
    want = Counter((i, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t, *_ in odd_rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == want
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.text_crc32, r.shard) for r in found}) == len({r.text_crc32 for r in found})
    assert sharding.assign_shards(no_docs).count() == 0


@pytest.mark.parametrize("shards", [1, 40])
def test_many_rows_in_several_runs(monkeypatch, spark, shards):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 300)
    table = spark.range(4000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, repeat('same ', 20), repeat(concat('w', id, ' '), 12)) as text")
    found = sharding.assign_shards(table, shards).toPandas()
    by = found.groupby("shard").agg(n=("slot", "size"), last=("slot", "max"), slots=("slot", "nunique"),
                                    size=("size", "sum"))
    assert (by["n"] == by["last"] + 1).all() and (by["n"] == by["slots"]).all() and len(by) == shards
    if shards > 1:
        rest = by["size"].sort_values()[:-1]
        assert rest.max() < 1.05 * rest.min()
