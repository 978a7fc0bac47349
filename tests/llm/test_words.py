import random

import numpy as np
import pyarrow as pa
import pytest

from lakeshore.llm import words


@pytest.mark.parametrize("block", [16, 64, 1 << 20])
def test_words_are_those_of_split(monkeypatch, block):
    monkeypatch.setattr(words, "BLOCK_BYTES", block)
    rng = random.Random(1)
    texts = ["", None, " a", "b ", "é ü\nñ", "x" * 300 + " y", "y " + "x" * 300] + [
        " ".join(rng.choice(["aa", "b", "ccc", "ñandú"]) for _ in range(rng.randint(0, 30)))
        for _ in range(200)]
    found = words.split_words(pa.array(texts), prefixes=(2,))
    of_word = {}
    for text, own in zip(texts, words.per_text(found.hashes, found.bounds), strict=True):
        expected = (text or "").split()
        assert len(own) == len(expected)
        for word, value in zip(expected, own, strict=True):
            assert of_word.setdefault(word, value) == value
    assert len(set(of_word.values())) == len(of_word)
    short = {w for w in of_word if len(w.encode()) < 2}
    every = [w for t in texts for w in (t or "").split()]
    assert all((h == 0) == (w in short) for w, h in zip(every, found.prefixes[0], strict=True))


def test_ngrams_of_short_and_long_texts():
    found = words.split_words(pa.array(["a b c d e f", "a b", "", "a b c d e", "b a"]))
    hashes, bounds = words.ngrams(found)
    assert np.diff(bounds).tolist() == [2, 1, 0, 1, 1]
    assert hashes[0] == hashes[bounds[3]]
    assert len(set(hashes.tolist())) == 4


def test_slices_cover_a_batch_in_order():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (5, 0, 7, 30, 1, 1)]})
    parts = list(words.text_slices(batch, "text", 12))
    assert [p.num_rows for p in parts] == [3, 1, 2]
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
