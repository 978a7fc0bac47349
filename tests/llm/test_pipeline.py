import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose
from tests.llm.test_near_copies import copies_of
from tests.llm.test_quality import junk
from tests.llm.test_toxicity import INSULTS


def test_stages_keep_clean_documents(spark, tmp_dir, odd_rows):
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(100, 1900):
        text, kind = prose(rng, rng.randint(20, 80)), i % 10
        if kind == 0:
            text = junk(rng, i // 10 % 3)
        elif kind == 1:
            text += f" {rng.choice(INSULTS)} {rng.choice(INSULTS)} {rng.choice(INSULTS)}"
        rows.append((i, text, "en", f"s{i % 5}", len(text), "x", 1, "r", "h"))
        if rng.random() < 0.6:
            labels.append((i, int(kind != 0), int(kind == 1)))
    copies = copies_of(rng, prose(rng, 100), 12, edits=1)
    rows += [(5000 + i, t, "en", "s1", len(t), "x", 1, "r", "h") for i, t in enumerate(copies)]
    spark.createDataFrame(rows + odd_rows, SCHEMA).repartition(4).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_dir}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_dir}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{i}")
        before, docs = docs, spark.read.parquet(f"{tmp_dir}/{i}")
        assert i == 4 or docs.columns == before.columns, name
        kept[i] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {i for i in range(100, 1900) if i % 10 > 1}
    assert len(clean - kept[1]) <= 10 and len({i for i in range(100, 1900, 10)} & kept[0]) <= 3
    assert len({i for i in range(101, 1900, 10)} & kept[1]) <= 9
    assert clean & kept[1] == clean & kept[2]
    assert len({i for i in range(5000, 5012)} & kept[2]) == 1
    assert kept[4] == kept[3] <= kept[2]
    final = corpus_pipeline.run(spark, tmp_dir)
    assert final.count() == docs.count() and final.columns == ["doc_id", "n_tokens", "tokens"]


def test_empty_tables(spark, tmp_dir, no_docs):
    no_docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
