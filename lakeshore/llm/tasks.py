"""Small Spark helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root


def shuffle_width(df: DataFrame) -> int:
    """Number of partitions that the session deals shuffled rows to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where it
    outlives the executors that computed it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df``, a saved table of narrow rows, marked for broadcast if it has few;
    a larger one is left to an ordinary join."""
    return F.broadcast(df) if df.count() <= most_rows else df


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text`` (null: empty)."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str) -> DataFrame:
    """``work`` on every Arrow batch of ``df``, independent of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return df.mapInArrow(run, schema)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with one value of the 64-bit integer ``key`` at a time, from
    batches in which equal keys follow each other."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if start == stop:
                continue
            if held and keys[start] != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)
