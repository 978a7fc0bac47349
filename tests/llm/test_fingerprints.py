import hashlib

import pyarrow as pa
import pytest

from lakeshore.llm import fingerprints as fp


def shingles(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_short_texts_are_compared_exactly():
    a, b, c, empty = fp.sketches(pa.array(["a b c d e f g", "a b c d e f x", "q r", ""]))
    assert fp.resemblance(a, b) == pytest.approx(2 / 4)
    assert fp.containment(a, b) == pytest.approx(2 / 3)
    assert fp.distinct_shingles(a) == 3
    assert fp.resemblance(a, c) == fp.resemblance(a, empty) == 0
    assert fp.resemblance(empty, empty) == 1
    assert (fp.decode(fp.encode(a)) == a).all() and fp.encode(empty) == ""


def test_estimates_of_long_texts_and_merged_parts():
    words = [str(i * i) for i in range(6000)]
    whole, part, other = fp.sketches(pa.array(
        [" ".join(words), " ".join(words[:3000]), " ".join(words[2996:])]))
    assert fp.resemblance(whole, part) == pytest.approx(0.5, abs=0.15)
    assert fp.containment(part, whole) > 0.8
    assert fp.distinct_shingles(whole) == pytest.approx(5996, rel=0.3)
    assert (fp.merge([part, other]) == whole).all()


def test_merging_by_source_equals_sketching_together(spark):
    rows = [(i, " ".join(f"w{i * j % 97}" for j in range(40)), f"s{i % 2}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = fp.fingerprint(docs).join(docs.select("doc_id", "source"), "doc_id")
    merged = {r.source: r.fingerprint for r in fp.merge_fingerprints(found, "source").collect()}
    for source in ("s0", "s1"):
        parts = fp.sketches(pa.array([t for _, t, s in rows if s == source]))
        assert merged[source] == fp.encode(fp.merge(parts))


def test_edited_copies_of_odd_rows(odd_docs, odd_rows):
    found = fp.fingerprint_with_next(odd_docs).collect()
    assert len(found) == len(odd_rows)
    by_id = {r.doc_id: r for r in found}
    texts = {i: t or "" for i, t, *_ in odd_rows}
    for a, b in ((20, 21), (60, 61), (61, 62), (62, 63), (63, 64), (64, None)):
        edited = fp.half_replaced(texts[a], texts[b])
        assert by_id[a].n_chars == len(texts[a])
        assert by_id[a].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    x, y = shingles(texts[20]), shingles(fp.half_replaced(texts[20], texts[21]))
    assert by_id[20].near_edited == pytest.approx(len(x & y) / len(x | y))
    assert by_id[-3].fingerprint == by_id[9].fingerprint


def test_tables_of_no_and_one_row(no_docs, odd_docs):
    assert fp.fingerprint_with_next(no_docs).count() == 0
    assert fp.fingerprint(no_docs).count() == 0
    one = fp.fingerprint_with_next(odd_docs.where("doc_id = 3")).collect()
    assert len(one) == 1 and one[0].near_next == 1
