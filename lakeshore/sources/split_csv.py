"""Reading one very large CSV file with several tasks.

A quoted field may hold line breaks, so a task that starts in the middle of a
file can't tell whether its first line begins a record. It can tell how many
quotes its range of the file has: a line begins a record if and only if an even
number of quotes comes before it. So the file is read twice:

1. every range reports its lines and quotes, and where its last record would begin
   after an even and after an odd number of quotes. Running sums over the ranges
   (one row each) then tell how each of them begins;
2. every range joins its lines to records, which Spark parses. A record that runs
   over the end of a range is put together from its pieces.

Line numbers come with the same sums: a record is known by the line it begins on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PARSING = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
_BOM = "﻿"


@dataclass
class Start:
    """How a range begins: the lines before it, whether inside quotes (0 or 1), and
    the line on which the record that reaches into it begins."""

    lines: int
    inside: int
    record: int | None


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the file in order, with the range that each was read with."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_block_start").alias("start"),
                    F.col("_metadata.file_block_length").alias("length")))


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Array, np.ndarray]]:
    """(range, lines, quotes in each) of all batches; a range may come in several."""
    for batch in batches:
        starts, lengths = (batch.column(c).to_numpy() for c in ("start", "length"))
        edges = [0, *(np.flatnonzero(np.diff(starts)) + 1).tolist(), len(starts)]
        for a, b in pairwise(edges):
            if a < b:
                lines = batch.column("value").slice(a, b - a)
                yield ((int(starts[a]), int(lengths[a])), lines,
                       pc.count_substring(lines, '"').to_numpy().astype(np.int64))


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[int, int], list[int]] = {}
    for key, _, quotes in _by_range(batches):
        own = found.setdefault(key, [0, 0, -1, -1])
        before = own[1] + np.cumsum(quotes) - quotes
        for inside in (0, 1):
            begins = np.flatnonzero((before + inside) % 2 == 0)
            if len(begins):
                own[2 + inside] = own[0] + int(begins[-1])
        own[0] += len(quotes)
        own[1] += int(quotes.sum())
    rows = np.array([[*key, *own] for key, own in found.items()], dtype=np.int64).reshape(-1, 6)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T],
                                     ["start", "length", "lines", "quotes", "last_even", "last_odd"])


def range_starts(lines: DataFrame) -> dict[tuple[int, int], Start]:
    """How each range of the file begins, out of one row for each."""
    ranges = lines.mapInArrow(_survey, "start long, length long, lines long, quotes long, "
                                       "last_even long, last_odd long").collect()
    found, at = {}, Start(0, 0, None)
    for r in sorted(ranges):
        found[r.start, r.length] = at
        last = (r.last_even, r.last_odd)[at.inside]
        record = at.lines + last + 1 if last >= 0 else at.record
        inside = (at.inside + r.quotes) % 2
        at = Start(at.lines + r.lines, inside, record if inside else None)
    return found


def _joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """Lines joined to one text for each stretch that ends before one of ``ends``."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


def _records(starts: dict[tuple[int, int], Start], pieces: bool):
    """A function from lines to whole records or, with ``pieces``, to the pieces of those
    that lie in several ranges: (line_no, start of the range, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = held = counts = None
        n_lines = 0  # of the range, before the held ones
        for now, lines, quotes in _by_range(batches):
            if now not in starts:
                raise ValueError("the file is cut in other places than before; keep the session's "
                                 "spark.sql.files settings while it is read")
            if now != key:
                if held is not None and len(held):
                    yield rest(key, n_lines, held)
                key, held, counts, n_lines = now, lines, quotes, 0
            else:
                held, counts = pa.concat_arrays([held, lines]), np.concatenate([counts, quotes])
            # The held lines begin a record, or the range begins inside one.
            inside = starts[key].inside if n_lines == 0 else 0
            ends = np.flatnonzero((np.cumsum(counts) + inside) % 2 == 0) + 1
            if not len(ends):
                continue
            texts = _joined(held.slice(0, int(ends[-1])), ends)
            numbers = starts[key].lines + n_lines + 1 + np.concatenate([[0], ends[:-1]])
            if inside:
                if pieces:
                    yield rows([starts[key].record], key, texts.slice(0, 1))
                texts, numbers = texts.slice(1), numbers[1:]
            if not pieces:
                yield rows(numbers, key, texts)
            n_lines += int(ends[-1])
            held, counts = held.slice(int(ends[-1])), counts[int(ends[-1]):]
        if held is not None and len(held):
            yield rest(key, n_lines, held)

    def rest(key: tuple[int, int], n_lines: int, held: pa.Array) -> pa.RecordBatch:
        """The lines after the last record that ends in the range."""
        if not pieces:
            return rows([], key, held.slice(0, 0))
        start = starts[key]
        number = start.record if n_lines == 0 and start.inside else start.lines + n_lines + 1
        return rows([number], key, _joined(held, np.array([len(held)])))

    def rows(numbers, key: tuple[int, int], texts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int64()), pa.array([key[0]] * len(texts), pa.int64()),
             texts.cast(pa.string())], ["line_no", "start", "record"])

    return run


def split_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The names in the header of one CSV file, and its records as text: ``line_no``, on
    which the record begins (the header is line 1), and ``record``. Blank lines are skipped."""
    lines = _lines(spark, path)
    first = spark.read.option("lineSep", "\n").text(path).first()
    if first is None:
        raise ValueError(f"{path} has no header")
    names = [n.strip('"') for n in first.value.removeprefix(_BOM).removesuffix("\r").split(",")]
    starts = range_starts(lines)
    schema = "line_no long, start long, record string"
    records = lines.mapInArrow(_records(starts, pieces=False), schema).select("line_no", "record")
    # Ranges that a record reaches into, and the ones before them.
    order = sorted(starts)
    cut = sorted({k for a, b in pairwise(order) if starts[b].inside for k in (a[0], b[0])}
                 | {k for k, _ in order[-1:]})
    parts = (lines.where(F.col("start").isin(cut)).mapInArrow(_records(starts, pieces=True), schema)
             .groupBy("line_no").agg(F.array_sort(F.collect_list(F.struct("start", "record"))).alias("parts"))
             .select("line_no", F.array_join("parts.record", "\n").alias("record")))
    blank = F.trim(F.regexp_replace("record", r"\r\z", "")) == ""
    return names, records.unionByName(parts).where((F.col("line_no") > 1) & ~blank)


def csv_scan_split(spark: SparkSession, path: str) -> DataFrame:
    """The records of one CSV file: ``line_no``, on which the record begins (the header
    is line 1), and a text column for each name in the header.

    Where Spark cuts the file (``spark.sql.files.maxPartitionBytes``) never changes a
    row. Quotes in quoted fields are doubled, lines end with LF or CRLF, the header is
    one line, blank lines are skipped, and empty fields are NULL, quoted or not. The
    last record may lack its line end. Missing fields at the end of a record are NULL.
    """
    names, records = split_records(spark, path)
    fields = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    text = F.regexp_replace("record", r"\r\z", "")
    return (records.select("line_no", F.from_csv(text, fields, _PARSING).alias("fields"))
            .select("line_no", *[F.nullif(F.col("fields")[n], F.lit("")).alias(n) for n in names]))
