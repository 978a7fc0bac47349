"""Contiguous shards of near-equal size that keep equal texts together.

Groups of equal texts are atoms and stand in a fixed order: those larger than an
even share first, then the others by the hash of their text. The order is cut
into shards so that the largest shard is as small as it can be: a binary
search finds the smallest capacity with which filling shard after shard is
enough, then the first shard is cut at that capacity and the rest is solved
anew. A group larger than an even share thus gets a shard of its own, and the
others still share the rest evenly.

The driver sees atoms, not groups: groups smaller than a thousandth of a shard
are summed in cells of neighbouring hashes, so there are at most a few thousand
atoms for each shard at any input size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tasks import id_and_text, saved
from lakeshore.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16
ATOMS_PER_SHARD = 1024
ROWS_PER_RUN = 100_000


def _fill(ends: np.ndarray, start: int, capacity: int) -> int:
    """Where a shard ends that begins at atom ``start`` and holds ``capacity``."""
    before = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def _fits(ends: np.ndarray, start: int, shards: int, capacity: int) -> bool:
    for _ in range(shards):
        start = _fill(ends, start, capacity)
    return start == len(ends)


def smallest_capacity(ends: np.ndarray, start: int, shards: int) -> int:
    """Least capacity with which ``shards`` shards hold all atoms from ``start``
    on; ``ends`` are running sums of the atoms' sizes."""
    rest = int(ends[-1] - (ends[start - 1] if start else 0))
    sizes = np.diff(ends[start:], prepend=ends[start - 1] if start else 0)
    low, high = max(int(sizes.max()), -(-rest // shards)), rest
    while low < high:
        capacity = (low + high) // 2
        low, high = (low, capacity) if _fits(ends, start, shards, capacity) else (capacity + 1, high)
    return low


def _cut(ends: np.ndarray, start: int, shards: int) -> int:
    """End of the first of ``shards`` shards: nearest to an even share, or as
    full as the smallest capacity allows where the others need that."""
    capacity = smallest_capacity(ends, start, shards)
    full = _fill(ends, start, capacity)
    before = ends[start - 1] if start else 0
    even = before + (ends[-1] - before) / shards
    near = int(np.searchsorted(ends, even))
    near += near < start or (near < full and even - (ends[near - 1] if near else 0) > ends[near] - even)
    return near if start < near <= full and _fits(ends, near, shards - 1, capacity) else full


def cut_evenly(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each atom. Shards are contiguous and the largest is minimal,
    and so is the largest among those after each cut."""
    of, ends, at = np.zeros(len(sizes), dtype=np.int64), np.cumsum(sizes), 0
    for shard in range(shards):
        if at == len(sizes):
            break
        stop = _cut(ends, at, shards - shard)
        of[at:stop], at = shard, stop
    return of


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Shard (from 0) and slot (from 0 without gaps in each shard) of every row.

    A row weighs its text's UTF-8 bytes plus ``ROW_BYTES``. A null text counts
    as empty. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.
    """
    rows = saved(id_and_text(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + ROW_BYTES).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("same")))
    cells = shards * ATOMS_PER_SHARD
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("size")).first()
    cell = F.pmod("same", F.lit(cells)).alias("cell")
    groups = rows.groupBy("same").agg(F.sum("size").alias("size"))
    # At most ``cells`` groups can be this large, and there are as many cells.
    large = groups.where(F.col("size") * cells > total)
    small = groups.where(F.col("size") * cells <= total).groupBy(cell).agg(
        F.sum("size").alias("size"))
    # (place in the order, size, cell, hash of a large group's text or null)
    atoms = sorted(
        [(-1 if r.bytes * shards > total else r.cell, r.bytes, r.cell, r.same) for r in large.select(
            "same", cell, F.col("size").alias("bytes")).collect()]
        + [(r.cell, r.bytes, r.cell, None) for r in small.select(
            "cell", F.col("size").alias("bytes")).collect()],
        key=lambda a: (a[0], -a[1], a[3] is None, a[3] or 0))
    of = cut_evenly(np.array([a[1] for a in atoms], dtype=np.int64), shards).tolist()
    spark = docs.sparkSession
    of_group = spark.createDataFrame(
        [(a[3], s) for a, s in zip(atoms, of) if a[3] is not None], "same long, own_shard int")
    of_cell = spark.createDataFrame(
        [(a[2], s) for a, s in zip(atoms, of) if a[3] is None], "cell long, cell_shard int")
    runs = 1 + n_rows // ROWS_PER_RUN
    placed = (rows.withColumn("cell", cell)
              .join(F.broadcast(of_group), "same", "left").join(F.broadcast(of_cell), "cell", "left")
              .withColumn("shard", F.coalesce("own_shard", "cell_shard"))
              .withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs))))
    # A shard may hold most rows, so its slots are counted run by run.
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_run = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(in_run) - 1)
            .join(offsets, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into shards of near-equal bytes, equal texts together."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
