import random

import pyarrow as pa
import pytest

from lakeshore.llm import near_copies as nc
from tests.llm.conftest import SCHEMA, prose


def shingles(text):
    w = (text or "").split()
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute_links(texts):
    """Linked pairs of different texts."""
    sets = {t: shingles(t) for t in set(texts)}
    order = sorted(sets)
    return {(a, b) for i, a in enumerate(order) for b in order[i + 1:]
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}


def copies_of(rng, text, n, edits=2):
    out = []
    for _ in range(n):
        words = text.split()
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    passage = prose(rng, 30)
    out = [prose(rng, rng.randint(1, 120)) for _ in range(150)]
    out += [f"{passage} {prose(rng, 25)}" for _ in range(60)]
    for n in (2, 3, 5, 60):
        out += copies_of(rng, prose(rng, 100), n)
    return out + out[:20]


def test_links_and_groups_equal_brute_force(spark, texts):
    table = spark.createDataFrame([(i, t, "en", "s", None, "x", 1, "r", "h") for i, t in enumerate(texts)],
                                  SCHEMA).repartition(4)
    found = {r.doc_id: r for r in nc.near_copies(table).collect()}
    links = brute_links(texts)
    group = {t: t for t in texts}
    for a, b in sorted(links):
        old, new = group[a], group[b]
        group = {t: new if g == old else g for t, g in group.items()}
    first = {}
    for i, t in enumerate(texts):
        first.setdefault(group[t], i)
    for i, t in enumerate(texts):
        assert found[i].links == sum(t in pair for pair in links)
        assert found[i].copies == texts.count(t)
        assert found[i].group_id == first[group[t]]
    kept = nc.one_of_each_group(table)
    assert kept.schema == table.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_large_buckets_in_blocks(monkeypatch, texts):
    monkeypatch.setattr(nc, "BLOCK_TEXTS", 7)
    near = sorted(set(texts[-80:-20]))
    bucket = [{"bucket": 5, "n": len(near)}]
    batch = pa.RecordBatch.from_pydict(
        {"same": list(range(len(near))), "text": near, "buckets": [bucket] * len(near)})
    rows = pa.Table.from_batches(nc._deal(iter([batch]))).sort_by("cell")
    assert len(set(rows["cell"].to_pylist())) > 20
    counted = dict.fromkeys(range(len(near)), 0)
    for part in nc._compare(0.8, iter(rows.to_batches(max_chunksize=11))):
        for same, n in zip(part["same"].to_pylist(), part["links"].to_pylist()):
            counted[same] += n
    links = brute_links(near)
    assert counted == {i: sum(t in pair for pair in links) for i, t in enumerate(near)}


def test_chains_are_one_group(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (95, 100), (7, 7)]
    table = spark.createDataFrame(random.Random(1).sample(edges, len(edges)), "a long, b long")
    roots = {r.node: r.root for r in nc.components(table).collect()}
    assert roots == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_a_long_chain_in_any_order_takes_few_rounds(spark, monkeypatch):
    rounds, saved = [], nc.saved
    monkeypatch.setattr(nc, "saved", lambda df: rounds.append(1) or saved(df))
    ids = random.Random(1).sample(range(10**9), 3000)
    table = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {(r.node, r.root) for r in nc.components(table).collect()} == {(i, min(ids)) for i in ids}
    assert len(rounds) < 20


def test_odd_rows(odd_docs, odd_rows, no_docs):
    found = nc.near_copies(odd_docs).collect()
    assert len(found) == len(odd_rows)
    by_id = {r.doc_id: r for r in found if r.doc_id != 7}
    assert by_id[9].group_id == by_id[-3].group_id == -3 and by_id[9].copies == 2
    assert by_id[60].group_id == by_id[61].group_id == 60
    assert by_id[62].links == 0 and by_id[5].copies == 3
    kept = [r.doc_id for r in nc.one_of_each_group(odd_docs).select("doc_id").collect()]
    assert len(kept) == len(odd_rows) - 4  # two repeats, a copy and an empty text
    assert kept.count(5) == 1 and 9 not in kept and 61 not in kept
    assert nc.near_copies(no_docs).count() == nc.one_of_each_group(no_docs).count() == 0


def test_pairs_are_dropped_only_when_hopeless():
    needed = nc.least_matches(0.8, 1e-4)
    assert list(needed) == list(range(nc.STEP, nc.HASHES + 1, nc.STEP))
    assert 5 < needed[20] < 12 and 70 < needed[120] < 85
    assert nc.least_matches(0.8, 1e-2)[120] > needed[120]
