import random

import pytest

from lakeshore.llm import quality
from tests.llm.conftest import SCHEMA, prose


def junk(rng, kind):
    """Bad text made up for the tests: shouted, cluttered or stuck words."""
    words = prose(rng, rng.randint(20, 80)).split()
    return {0: " ".join(w.upper() + "!!" for w in words), 1: " ".join(w + "***" for w in words),
            2: " ".join(w for w in words[:6] for _ in range(12))}[kind]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        good = i % 6 > 0
        rows.append((i, prose(rng, rng.randint(3, 90)) if good else junk(rng, i // 6 % 3), "en", "s",
                     None, "x", 1, "r", "h"))
        if i % 2:
            labels.append((i, int(good), 0))
    # Half of the bad documents have odd numbers after this shift.
    labels += [(i, 0, 0) for i in range(0, 300, 6)]
    return (spark.createDataFrame(rows, SCHEMA).repartition(3),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_unlabelled_documents_are_told_apart(tables):
    docs, labels = tables
    kept = quality.select_good(docs, labels)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    wanted = {i for i in range(900) if i % 6}
    assert len(wanted - ids) <= 5 and len(ids - wanted) <= 5
    scored = quality.select_good(docs, labels, weights=True).collect()
    assert {r.doc_id for r in scored} == ids


def test_spam_in_plain_spelling_is_told_by_its_words(spark):
    rng = random.Random(3)
    # Spam made up for the tests: other words of the same lengths.
    other = str.maketrans("abcdefghijklmnopqrstuvwxyz", "bcdefghijklmnopqrstuvwxyza")
    rows = [(i, text if i % 3 else text.translate(other), "en", "s", None, "x", 1, "r", "h")
            for i in range(900) for text in [prose(rng, rng.randint(30, 90)).lower()]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(450)],
                                   "doc_id long, quality int, toxic int")
    ids = {r.doc_id for r in quality.select_good(docs, labels).select("doc_id").collect()}
    wanted = {i for i in range(900) if i % 3}
    assert len(wanted - ids) <= 9 and len(ids - wanted) <= 9


def test_odd_tables(odd_docs, no_docs, tables):
    _, labels = tables
    assert quality.select_good(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert quality.select_good(no_docs, labels).count() == 0
    assert 0 < quality.select_good(odd_docs, labels).count() <= odd_docs.count()
    mixed = labels.selectExpr("doc_id", "1 - quality as quality", "toxic").union(labels)
    assert quality.labelled(mixed, "quality", 10).count() == 0


def test_kth_largest_number(spark):
    rng = random.Random(5)
    values = [rng.choice([rng.gauss(0, 1), 7.0, -1e6]) for _ in range(3000)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 5, 1500, 3000):
        assert quality.kth_largest(table, k, cells=16) == sorted(values, reverse=True)[k - 1]
