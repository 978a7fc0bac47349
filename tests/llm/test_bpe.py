"""Token ids equal those of the tokenizers library on the public vocabulary
that the environment variable TOKENIZER_DIR leads to."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshore.llm import bpe

PIECES = ["a", "b", " ", "  ", "\n", "\t", "th", "the", "ing", "é", "ß", "漢", "\x1c", "\x85", "\xa0",
          "1", "23", "!", "==", "'s", "'ll", "<|endoftext|>", "<|end", "😀", "́", "Ⅷ", "²", "_", "\0"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        return bpe.Encoder(file.read())


@pytest.mark.parametrize("pieces", [PIECES, list("abcdefghijklmnopqrstuvwxyz"), list("ae =-o")])
def test_same_ids_as_the_library(library, encoder, pieces):
    rng = random.Random(2)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(5000)]
    wanted = library.encode_batch(texts, add_special_tokens=False)
    for text, packed, want in zip(texts, encoder.encode(texts), wanted, strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == want.ids, text
        assert encoder.decode(packed) == library.decode(want.ids, skip_special_tokens=False) == text


def test_broken_characters_decode_to_replacements(encoder):
    euro = encoder.encode(["漢"])[0]
    assert encoder.decode(euro[:4]).endswith("�")


def test_odd_documents_come_back(odd_docs, odd_rows, library):
    encoded = bpe.encode_texts(odd_docs, bpe.vocabulary_path())
    decoded = bpe.decode_tokens(encoded, bpe.vocabulary_path())
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, hashlib.md5(r.text.encode()).digest())
                 for r in decoded.collect())
    want = sorted((i is None, i or 0, len(library.encode(t or "", add_special_tokens=False).ids),
                   hashlib.md5((t or "").encode()).digest())
                  for i, t, *_ in odd_rows if not t or len(t) < 1_000_000)
    assert [g for g in got if g[1] != 64] == want


def test_empty_table(no_docs):
    assert bpe.encode_texts(no_docs, bpe.vocabulary_path()).count() == 0
