import re

import numpy as np
import pytest

from lakeshore.llm import mixing


def shared_out(sizes):
    """Targets by handing out what is above a limit again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = dict.fromkeys(order, 0.0), set(order)
    left = float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in order)
        open_ -= {s for s in open_ if target[s] >= 3 * sizes[s]}
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 300, "d": 5, "é": 70, None: 40}, {"a": 0, "b": 7}, {"x": 0}, {None: 9},
    {f"s{i}": 1 + i * i % 50 for i in range(40)}])
def test_targets_stop_at_their_limit(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_words_taken_come_near_targets(spark):
    table = spark.range(6000).selectExpr(
        "id as doc_id", "concat('s', least(id % 9, 5)) as source", "1 + id * 7919 % 90 as size").repartition(3)
    found = mixing.mix_sources(table, "size").toPandas()
    again = mixing.mix_sources(table.repartition(2), "size").toPandas()
    assert found.set_index("doc_id").copies.sort_index().equals(
        again.set_index("doc_id").copies.sort_index())
    assert found.copies.between(0, 3).all() and len(found) == 6000
    found["taken"] = found["copies"] * found["size"]
    for _, own in found.groupby("source"):
        assert abs(own.taken.sum() - own.target.iloc[0]) < 90
        share = own.target.iloc[0] / own["size"].sum()
        assert set(own.copies) <= {int(share), int(share) + 1}


def test_odd_rows(odd_docs, odd_rows, no_docs):
    counted = odd_docs.select("doc_id", mixing.word_count("text").alias("n")).collect()
    assert sorted(r.n for r in counted) == sorted(
        len(re.findall("[^\x20\x09-\x0D]+", t or "")) for _, t, *_ in odd_rows)
    mixture = mixing.repeat_to_targets(odd_docs)
    assert mixture.schema == odd_docs.schema
    most = mixture.groupBy(*mixture.columns).count().agg({"count": "max"}).first()[0]
    assert 1 <= most <= 9  # a row may be there three times
    assert mixing.repeat_to_targets(no_docs).count() == 0


def test_documents_are_taken_as_often_as_their_chances_say(spark):
    # Many sources with documents of the same sizes are as many draws.
    size = 20 + np.arange(25) * 7919 % 2000
    rows = [(25 * s + i, f"s{s:04}", int(size[i])) for s in range(400) for i in range(25)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(table, "size", weights=(3, 2)).toPandas().sort_values("doc_id")
    words = (found.copies * found["size"]).groupby(found.source).sum()
    assert (words - found.groupby("source").target.first()).abs().max() < 1100
    for odd in (0, 1):
        own = found[found.source.str[1:].astype(int) % 2 == odd]
        ratio = own.target.iloc[0] / size.sum()
        chance, length = ratio % 1, size / (size + mixing.HALF_LONG)
        usual = (size * length).sum() / size.sum()
        expected = ratio // 1 + chance + min(chance, 1 - chance) * (usual - length)
        assert abs((expected * size).sum() - own.target.iloc[0]) < 1e-6 and np.ptp(expected) > 0.1
        seen = own.copies.to_numpy().reshape(200, 25).mean(axis=0)
        assert np.abs(seen - expected).max() < 0.15
        assert np.corrcoef(seen, expected)[0, 1] > 0.8


def test_rows_without_ids_do_not_overshoot(spark):
    rows = [(None if i % 2 else 5, f"{'word ' * 20}{i}", "ab"[i % 2 > 0]) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.repeat_to_targets(table).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in found} == {"a": pytest.approx(800 * 5 / 7, abs=1), "b": pytest.approx(
        800 * 2 / 7, abs=1)}
