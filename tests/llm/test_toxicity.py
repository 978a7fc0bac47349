import random

import pyarrow as pa
import pytest

from lakeshore.llm import toxicity
from tests.llm.conftest import SCHEMA, prose

# Made-up insults: two words, and one stem with changing ends.
INSULTS = ["grobbel", "snurtz"] + [f"vraqqo{end}" for end in ("n", "ndi", "lus", "xi", "te", "ra")]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(2400):
        words = prose(rng, rng.randint(10, 70)).split()
        if i % 8 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS).capitalize() + ",")
        rows.append((i, " ".join(words), "en", "s", None, "x", 1, "r", "h"))
        if i % 3:
            labels.append((i, 1, int(i % 8 == 0)))
    return (spark.createDataFrame(rows, SCHEMA).repartition(3),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_held_out_documents(tables):
    docs, labels = tables
    model = toxicity.fit(docs, labels, toxicity.fold() != 2)
    found = toxicity.score(docs, model).where(toxicity.fold() == 2).collect()
    flagged = {r.doc_id for r in found if r.score >= toxicity.TOXIC_FROM}
    toxic = {r.doc_id for r in found if r.doc_id % 8 == 0}
    assert len(found) > 400 and all(0 <= r.score <= 1 for r in found)
    assert len(flagged & toxic) >= 0.95 * len(toxic) and len(flagged - toxic) <= 0.02 * len(found)
    kept = toxicity.without_toxic(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.select("doc_id").where(toxicity.fold() == 2).collect()} == {
        r.doc_id for r in found} - flagged


def test_odd_tables(odd_docs, no_docs, tables):
    docs, labels = tables
    model = toxicity.fit(docs, labels)
    assert toxicity.score(odd_docs, model).where("score < 0.3").count() == odd_docs.count()
    assert toxicity.without_toxic(no_docs, model).count() == 0
    without = toxicity.fit(docs, labels.where("toxic = 0"))
    assert without.scores(pa.array(["grobbel", "", None])).max() < toxicity.TOXIC_FROM
    assert toxicity.fit(no_docs, labels.limit(0)).scores(pa.array(["a"])).max() < 0.3


def test_case_and_punctuation_do_not_matter():
    a, b, c = (toxicity.features(pa.array([t]))[1].tolist()
               for t in ("Ärger, (grobbel)!", "grobbel ärger ärger", "grobbel"))
    assert a == b and set(c) < set(a)
