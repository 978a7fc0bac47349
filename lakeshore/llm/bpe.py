"""Byte-pair encoding of texts and back, by walking a trie of distinct words.

A text is split into words by the vocabulary's pattern. Every word's encoding
depends on the word alone, so only distinct words are encoded, and words that
begin alike share work. Two facts about byte-pair encoding make that possible:

* The encoding of a prefix is the encoding of a shorter prefix plus one token,
  so one last token for each prefix describes them all.
* A sequence of tokens is an encoding exactly if each pair of neighbours is one,
  that is if no merge across their border comes before the merges within them.

The distinct words in sorted order are their trie in depth-first order: what a
word shares with the one before is the path already walked. Going down, each
new node looks for the token that ends there and fits the last token of the
prefix before it.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tasks import id_and_text, map_batches
from lakeshore.llm.words import text_slices
from lakeshore.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for texts in Latin letters, where the faster standard module agrees.
LATIN = re.compile("[^\x1c-\x1f\x85²³¹¼½¾\u0250-\U0010ffff]*")
SPLIT_LATIN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Encoded words that a Python worker keeps for its next texts, and the bytes of
# text that it splits at once.
KEPT_WORDS = 150_000
SPLIT_BYTES = 1 << 20
NEVER = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones
    for themselves, the others for code points from 256 on in order."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes and decodes with the vocabulary in the JSON text ``content``."""

    def __init__(self, content: str) -> None:
        data = json.loads(content)
        letters = _byte_letters()
        vocabulary = data["model"]["vocab"]
        as_bytes = {t: bytes(letters[c] for c in t) for t in vocabulary}
        special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        ids = {i: as_bytes[t] for t, i in vocabulary.items()} | {
            i: t.encode() for t, i in special.items()}
        self.bytes_of = [ids.get(i, b"") for i in range(max(ids) + 1)]
        self.special = {t: struct.pack("<I", i) for t, i in special.items()}
        self.special_split = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(special, key=len, reverse=True)) + ")") if special else None
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.made.setdefault(vocabulary[left + right], (rank, *pair))
        self.fits: dict[tuple[int, int], bool] = {}
        # Tokens by their bytes, and -1 for what only ends longer tokens.
        self.ending: dict[bytes, int] = {}
        for t, i in vocabulary.items():
            own = self.made.get(i)
            if own is None or self._apart(own[1], own[2], own[0]):
                word = as_bytes[t]
                self.ending[word] = i
                for k in range(1, len(word)):
                    self.ending.setdefault(word[k:], -1)
        self.known: dict[str, bytes] = {}

    def _apart(self, a: int, b: int, limit: int = NEVER) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes before
        ``limit`` and the merges within them, undone here from the last one on.
        Of equal merges the left one comes first."""
        while self.rank.get((a, b), NEVER) >= limit:
            in_a, in_b = self.made.get(a, (-1,))[0], self.made.get(b, (-1,))[0]
            if in_a < 0 and in_b < 0:
                return True
            if in_a > in_b:
                limit, a = in_a, self.made[a][2]
            else:
                limit, b = in_b + 1, self.made[b][1]
        return False

    def _fit(self, pair: tuple[int, int]) -> bool:
        """Whether the pair stands next to each other in an encoding."""
        found = self.fits[pair] = pair not in self.rank and self._apart(*pair)
        return found

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each word, packed as little-endian 32-bit integers."""
        out: dict[str, bytes] = {}
        ending, known_fit, fit = self.ending, self.fits.get, self._fit
        texts = {w.encode(): w for w in words}
        before = b""
        last = [-1]  # of the path's prefixes: the last token, and where it starts
        start = [0]
        for word in sorted(texts):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], start[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                at = end - 1
                while True:
                    token = ending[word[at:end]]
                    if token >= 0:
                        if not at:
                            break
                        pair = last[at], token
                        fitting = known_fit(pair)
                        if fitting or fitting is None and fit(pair):
                            break
                    at -= 1
                last.append(token)
                start.append(at)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end = start[end]
            ids.reverse()
            out[texts[word]] = array("I", ids).tobytes()
            before = word
        return out

    def _words(self, text: str) -> list[str]:
        split = (SPLIT_LATIN if LATIN.fullmatch(text) else SPLIT).findall
        if self.special_split is None:
            return split(text)
        parts = self.special_split.split(text)
        if len(parts) == 1:
            return split(text)
        # Every second part is a special token, which its own entry encodes.
        return [w for i, part in enumerate(parts)
                for w in (["\0" + part] if i % 2 else split(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text. Special tokens written out in a text
        become themselves."""
        split = [self._words(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = set().union(*split)
        special = {"\0" + t: packed for t, packed in self.special.items()}
        self.known |= self.encode_words(new - special.keys()) | special
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; broken characters become U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    return Encoder(content)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` of every row: the ids packed as
    little-endian unsigned 32-bit integers. ``vocabulary`` is the path of a
    byte-level vocabulary file, read here and sent to the tasks. A null or
    empty text has no tokens."""
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            for rows in text_slices(batch, "text", SPLIT_BYTES):
                packed = encoder.encode(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(p) // 4 for p in packed], pa.int64()),
                     pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, tokens binary")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Replace ``tokens`` by the ``text`` they stand for (null: empty)."""
    with open(vocabulary, encoding="utf-8") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(content.value)
        texts = [encoder.decode(p or b"") for p in batch.column("tokens").to_pylist()]
        at = batch.schema.get_field_index("tokens")
        names = [*batch.schema.names[:at], "text", *batch.schema.names[at + 1:]]
        columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:]]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join("text string" if f.name == "tokens" else f"`{f.name}` {f.dataType.simpleString()}"
                       for f in encoded.schema)
    return map_batches(encoded, run, schema)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    path = vocabulary or vocabulary_path()
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), path)
    both = decode_tokens(encoded.withColumn("ids_sha256", F.sha2("tokens", 256)), path)
    return both.select("doc_id", "n_tokens", "ids_sha256",
                       F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
