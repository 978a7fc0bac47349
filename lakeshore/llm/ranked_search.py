"""Ranked search of a corpus for a set of items, without an index of the documents.

All terms of all items form one Aho-Corasick automaton, which goes to every task
and counts them in the text as it reads it. Every term stands between blanks in
the automaton, and so does every word of a text, so a term matches whole words
only. Each term knows the items that hold it.

The corpus is read twice: once for the statistics that weigh the terms (documents,
words, and documents that hold each term), then for the scores. A task keeps the
best documents of each item among those it has read, and sends only these.

Scores follow BM25 in 64-bit integers, so they are equal on every machine. A term
of weight ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` found ``tf`` times in a
document of ``n`` words adds ``w * (10**9 tf div (1000 tf + 12 m))``, where
``m = 75 + (25 n N div L)``, for ``N`` documents of ``L`` words together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tasks import id_and_text
from lakeshore.sources.tables import read_table

BEST = 20
# Bytes of item texts whose terms go to every task at once.
BLOCK_BYTES = 8 << 20
ROUGH_GROUPS = 64
SCORED_CELLS = 1 << 20
# Longer terms are found by their first bytes and then compared whole.
HEAD_BYTES = 200

# ASCII letters (lower-cased) and digits, and all bytes of other characters, are
# parts of terms; every other ASCII character is a blank.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
               for c in range(256))


def blanked(text: str) -> bytes:
    """``text`` with its terms in lower case and a blank for each other character."""
    return text.encode().translate(_PLAIN)


@dataclass
class Terms:
    """Terms of some items: ``of_items[starts[i]:starts[i + 1]]`` are those of item
    ``i`` with repeats, by their number in ``terms``."""

    items: list[int]
    terms: list[bytes]
    of_items: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, items: dict[int, str]) -> Terms:
        found = {i: t for i, text in items.items() if (t := re.findall(rb"[^ ]+", blanked(text)))}
        terms = sorted({t for own in found.values() for t in own})
        number = {t: k for k, t in enumerate(terms)}
        flat = [number[t] for own in found.values() for t in own]
        starts = np.cumsum([0, *map(len, found.values())])
        return cls(list(found), terms, np.array(flat, dtype=np.int64), starts)

    @cached_property
    def long_terms(self) -> list[list[int]]:
        """Terms of over ``HEAD_BYTES``, in groups with the same start."""
        groups: dict[bytes, list[int]] = {}
        for k, term in enumerate(self.terms):
            if len(term) > HEAD_BYTES:
                groups.setdefault(term[:HEAD_BYTES], []).append(k)
        return list(groups.values())

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Gives the number of each term found, or ``-1 - i`` for group ``i`` of long ones.
        It reads one character for each byte of UTF-8."""
        made = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            if len(term) <= HEAD_BYTES:
                made.add_word(f" {term.decode('latin-1')} ", k)
        for i, group in enumerate(self.long_terms):
            made.add_word(f" {self.terms[group[0]][:HEAD_BYTES].decode('latin-1')}", -1 - i)
        made.make_automaton()
        return made

    def _found(self, plain: bytes) -> Iterator[int]:
        for end, k in self.automaton.iter(plain.decode("latin-1")):
            if k >= 0:
                yield k
            else:
                start = end + 1 - HEAD_BYTES
                yield from (t for t in self.long_terms[-1 - k]
                            if plain.startswith(self.terms[t] + b" ", start))

    def counts(self, text: str) -> tuple[int, Counter]:
        """The number of all terms in ``text``, and how often it has each of these."""
        plain = b" " + blanked(text) + b" "
        inside = np.frombuffer(plain, dtype=np.uint8) != 32
        n = int(np.count_nonzero(inside[1:] & ~inside[:-1]))
        return n, Counter(self._found(plain))


def _statistics(docs: DataFrame, terms: Terms) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and documents with each of ``terms``."""
    n_terms = len(terms.terms)
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms + 2, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                n, own = sent.value.counts(text.as_py())
                found[list(own)] += 1
                found[-2:] += (n > 0, n)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["k", "n"])

    found = np.zeros(n_terms + 2, dtype=np.int64)
    # One row for each term of the items.
    for k, n in docs.select("text").mapInArrow(run, "k long, n long").groupBy("k").agg(F.sum("n")).collect():
        found[k] = n
    return int(found[-2]), int(found[-1]), found[:-2]


def _best(scores: np.ndarray, items: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best rows of each item: highest score, then lowest id."""
    order = np.lexsort((ids, -scores, items))
    items = items[order]
    first = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    place = np.arange(len(items)) - np.repeat(first, np.diff([*first, len(items)]))
    return order[place < most]


def _scored(docs: DataFrame, terms: Terms, most: int) -> DataFrame:
    """(item_id, doc_id, score) of the best documents of each item in each task."""
    n_docs, n_all, df = _statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df],
                       dtype=np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((terms, weights))

    def scores(own: Terms, weights: np.ndarray, text: str) -> np.ndarray:
        n, found = own.counts(text)
        gain = np.zeros(len(own.terms), dtype=np.int64)
        if found:
            k, tf = (np.fromiter(x, np.int64, len(found)) for x in (found.keys(), found.values()))
            m = 75 + 25 * n * n_docs // n_all
            gain[k] = weights[k] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
        return np.add.reduceat(gain[own.of_items], own.starts[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weights = sent.value
        item_ids = np.array(own.items, dtype=np.int64)
        at_once = max(1, SCORED_CELLS // len(item_ids))
        top = [np.zeros(0, dtype=np.int64)] * 3
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            texts = batch.column("text")
            for start in range(0, len(ids), at_once):
                own_ids = ids[start:start + at_once]
                table = np.stack([scores(own, weights, t.as_py()) for t in texts.slice(start, at_once)])
                least = np.partition(table, -most, axis=0)[-most] if len(table) > most else 1
                doc, item = np.nonzero((table > 0) & (table >= least))
                top = [np.concatenate(x) for x in zip(top, (table[doc, item], item, own_ids[doc]))]
                keep = _best(*top, most) if len(top[0]) else []
                top = [x[keep] for x in top]
        yield pa.RecordBatch.from_arrays([pa.array(item_ids[top[1]]), pa.array(top[2]), pa.array(top[0])],
                                         ["item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, most: int = BEST, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The ``most`` documents with the highest score above 0 for every item.

    Returns ``item_id``, ``rank`` (from 1, equal scores by ascending ``doc_id``),
    ``doc_id`` and ``score``. ``items`` (``item_id``, ``text``) are searched in
    blocks of ``BLOCK_BYTES`` of text, each of which reads the corpus. Items with
    one id are one item with all their terms. Texts without terms, and null ones,
    find nothing and are not found; rows without an id count in the statistics
    only. Repeated rows are ranked each.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, id_col, text_col)
    asked = items.select(F.col(item_col).cast("long").alias("item_id"), "text").where(
        "item_id is not null and text is not null")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        texts: dict[int, str] = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts[item_id] = f"{texts.get(item_id, '')} {text}"
        terms = Terms.of(texts)
        if terms.items:
            found = found.unionByName(_scored(docs, terms, most))
    # Tasks send up to ``most`` rows an item each: groups of them are ranked first.
    group = F.pmod(F.xxhash64("doc_id"), F.lit(ROUGH_GROUPS))
    order = [F.desc("score"), F.asc("doc_id")]
    rough = found.withColumn("place", F.row_number().over(
        Window.partitionBy("item_id", group).orderBy(*order))).where(F.col("place") <= most)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    return rough.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return ranked_search(read_table(spark, tables_dir, "documents"),
                         read_table(spark, tables_dir, "benchmark"))
