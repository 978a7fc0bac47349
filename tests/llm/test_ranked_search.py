import math
import random
import re
from collections import Counter

import pytest

from lakeshore.llm import ranked_search as search
from lakeshore.llm.ranked_search import benchmark_search, ranked_search
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, most):
    """Score every document for every item."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_all = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        asked, scores = terms(text), []
        for i, c in counts:
            if i is None or not c:
                continue
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in asked if c[t])
            scores += [(-score, i)] if score > 0 else []
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:most])]
    return sorted(found)


@pytest.mark.parametrize("cells", [search.SCORED_CELLS, 40])
def test_matches_brute_force(spark, odd_docs, odd_rows, monkeypatch, cells):
    monkeypatch.setattr(search, "SCORED_CELLS", cells)
    rng = random.Random(5)
    items = [(i, prose(rng, rng.randint(1, 30)).replace(" ", rng.choice([" ", "-", "\n", "?! "])))
             for i in range(12)]
    items += [(20, None), (21, "..."), (22, "nowhere"), (23, "X" * 3_000_000), (25, "x" * 500), (24, "tana TANA tana")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    got = sorted(map(tuple, ranked_search(odd_docs, asked, most=7).collect()))
    assert got == brute_force([r[:2] for r in odd_rows], items, 7)
    assert {r[0] for r in got} == {*range(12), 23, 24}


def test_items_in_blocks_find_the_same(spark, small_dir, monkeypatch):
    whole = sorted(map(tuple, benchmark_search(spark, small_dir).collect()))
    monkeypatch.setattr(search, "BLOCK_BYTES", 4000)
    assert sorted(map(tuple, benchmark_search(spark, small_dir).collect())) == whole
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark")]
    rows = [[tuple(r) for r in t.select(t.columns[0], "text").collect()] for t in tables]
    assert whole == brute_force(*rows, 20)


def test_words_with_other_characters(spark):
    docs = spark.createDataFrame([(1, "Ärger ärger STRASSE straße"), (2, "a b"), (3, "a b")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "Ärger"), (2, "strasse"), (3, "b"), (4, "a b")], "item_id int, text string")
    found = {(r.item_id, r.doc_id) for r in ranked_search(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 2)}


def test_nothing_to_search(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "tana")], "item_id int, text string")
    assert ranked_search(no_docs, items).count() == 0
    assert ranked_search(odd_docs, items.limit(0)).count() == 0
