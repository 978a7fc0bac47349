"""Stretches of text that repeat with a period, such as looped or stuttering output.

A run is a stretch of words in which each word equals the one ``q`` words before,
for the smallest such ``q``, over at least ``LEAST_REPEATS * q`` words, and which no
neighbouring word extends.

Runs are found with string synchronising sets, at scales 1, 2, 4 and so on. At
scale ``t`` every position has a hash of the ``t`` words from it. A position is
selected if the smallest hash among it and the next ``t`` positions is at either end
of these, so that two positions followed by the same ``2 t`` words are both selected
or both not. Where a run with a period of ``t`` to ``2 t - 1`` begins, a position is
selected within ``t`` words, and the next one with the same ``2 t`` words after it
is one period on: the distance between the two proposes the period, and comparing
words to both sides gives the run.

Positions in highly periodic stretches (a period of at most ``t / 4``) would all be
selected. They are left out at scale ``t``: runs found at smaller scales tell where
they are, and have supplied their periods. Work is in proportion to the words at
each scale, whatever the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tasks import id_and_text
from lakeshore.llm.words import mix, split_words, text_slices

LEAST_REPEATS = 4
LEAST_WORDS = 6
FOUND = "runs array<struct<start: long, length: long, period: long>>"

_NEVER = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _window_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row: what is left of the block border
    in a window, and what is right of it."""
    n = len(x)
    blocks = np.full(-(-n // width) * width, _NEVER)
    blocks[:n] = x
    blocks = blocks.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n - width + 1], up[width - 1:n])


def _in_periodic(n: int, t: int, runs: np.ndarray) -> np.ndarray:
    """Whether the ``t`` words from each of ``n`` positions have a period of at most
    ``t / LEAST_REPEATS``: they then lie in one of the ``runs`` found before."""
    start, length, period = runs
    own = (period * LEAST_REPEATS <= t) & (length >= t) & (start < n)
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, start[own], 1)
    np.add.at(edges, (start + length)[own] - t + 1, -1)
    return np.cumsum(edges)[:n] > 0


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many values are equal from the start."""
    at, step = 0, 32
    while at < len(a):
        other = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(other):
            return at + int(other[0])
        at, step = at + step, 2 * step
    return len(a)


def _runs_at(words: np.ndarray, t: int, hashes: np.ndarray, twice: np.ndarray,
             runs: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs with a period of ``t`` to ``2 t - 1``. ``hashes`` and ``twice`` are those
    of the ``t`` and ``2 t`` words from each position."""
    ids = np.where(_in_periodic(len(hashes), t, runs), _NEVER, hashes)
    least = _window_least(ids, t + 1)
    at = np.flatnonzero(((least == ids[:len(least)]) | (least == ids[t:])) & (least != _NEVER))
    at = at[np.argsort(twice[at], kind="stable")]
    gap = np.diff(at)
    pair = np.flatnonzero((gap >= t) & (gap < 2 * t) & (twice[at[1:]] == twice[at[:-1]]))
    found = []
    place, period = at[pair], gap[pair]
    order = np.lexsort((place, period))
    last, end = 0, 0
    for i, q in zip(place[order].tolist(), period[order].tolist()):
        if q == last and i + q < end:
            continue  # in the run just found
        after = _alike(words[i:len(words) - q], words[i + q:])
        before = _alike(words[:i][::-1], words[q:i + q][::-1])
        last, end = q, i + q + after
        if end - (i - before) >= LEAST_REPEATS * q:
            found.append((i - before, end - (i - before), q))
    return found


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs in several texts: columns start, length and period, ordered by start,
    then period. ``words[bounds[i]:bounds[i + 1]]`` are the word hashes of text ``i``,
    and starts count from the first word of all."""
    # Longest first, each with a word of its own at the end, which no run can span:
    # at a larger scale, the longer texts are the start of the array.
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    ends = np.cumsum(lengths + 1)
    begins = ends - lengths - 1
    line = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint64)
    inside = np.ones(len(line), dtype=bool)
    inside[ends - 1] = False
    shift = np.repeat(bounds[:-1][order] - begins, lengths)
    line[inside] = words[np.flatnonzero(inside) + shift]
    line[ends - 1] = mix(np.arange(len(ends), dtype=np.uint64) ^ _FACTOR)
    runs = np.zeros((3, 0), dtype=np.int64)
    hashes, t = mix(line), 1
    while (texts := np.count_nonzero(lengths >= LEAST_REPEATS * t)):
        line = line[:ends[texts - 1]]
        hashes = hashes[:len(line) - t + 1]
        twice = mix(hashes[:len(hashes) - t] * _FACTOR + hashes[t:])
        found = _runs_at(line, t, hashes, twice, runs)
        if found:
            runs = np.concatenate([runs, np.array(found, dtype=np.int64).T], axis=1)
        hashes, t = twice, 2 * t
    text = np.searchsorted(begins, runs[0], side="right") - 1
    runs[0] += bounds[:-1][order][text] - begins[text]
    runs = runs[:, runs[1] >= LEAST_WORDS]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Words that no run repeats: all but those after the first period of a run."""
    start, length, period = runs
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return np.cumsum(edges)[:n] == 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` has start (word number from 0), length and period of each run in the
    whole text, ordered by start, then period. ``collapsed`` is the text with one
    period left of each run, its words joined by single blanks. Words are separated
    by ASCII white space. Null and blank texts have no runs and collapse to "".
    Rows are independent: repeated rows and ids give as many rows.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                yield found_in(rows)

    def found_in(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(rows.column("text"))
        runs = find_runs(words.hashes, words.bounds)
        keep = _kept(len(words.hashes), runs)
        of = np.searchsorted(runs[0], words.bounds)
        listed, collapsed = [], []
        for i, text in enumerate(rows.column("text").to_pylist()):
            first, last = words.bounds[i], words.bounds[i + 1]
            own = runs[:, of[i]:of[i + 1]]
            listed.append([{"start": s - first, "length": n, "period": q} for s, n, q in own.T.tolist()])
            said = text.encode().split()
            collapsed.append(b" ".join(compress(said, keep[first:last]) if own.size else said).decode())
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(listed, kind), pa.array(collapsed, pa.string())],
            ["doc_id", "runs", "collapsed"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id long, {FOUND}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One flat row for each row of ``periodic_runs``: how many runs it has, the longest
    of them (then the first, then that of the smallest period), and digests of all runs
    and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
        (-F.col("top.shorter")).alias("length"), F.col("top.period").alias("period"),
        F.expr("(1000 * -top.shorter) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
