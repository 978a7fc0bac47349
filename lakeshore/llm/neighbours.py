"""Nearest vectors by collision counting.

Vectors are projected on random lines, and each line keeps its projections in
one sorted array. A query looks at a window around its own projection on every
line. A vector collides with the query on a line if it lies in the window, and
one that collides on enough lines is verified by its true cosine. If the
nearest found lie farther than the windows reach, the windows grow (virtual
rehashing: the same arrays serve every radius). In the end everything is
verified, so there are always enough.

Lines are drawn for unit vectors, where a smaller distance is a larger cosine.
Vectors are dealt to blocks of bounded size, and queries to groups of bounded
size; each pair of a block and a group is one piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tasks import runs, saved
from lakeshore.sources.tables import read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
BLOCK_VECTORS = 8192  # below 65,536, as ranks have 16 bits
GROUP_QUERIES = 2048


@dataclass(frozen=True)
class Collisions:
    """``lines`` random lines; at each of ``radii`` a window is ``width`` times
    the radius to either side. A vector at just that distance is verified
    unless its collisions are ``slack`` standard deviations below the mean."""

    lines: int = 80
    width: float = 1.65
    slack: float = 1.8
    radii: tuple[float, ...] = (0.4, 0.8, 1.0, 1.08, 1.16, 1.24, 1.34, 1.5)
    seed: int = 11

    @property
    def threshold(self) -> float:
        chance = erf(self.width / sqrt(2))
        return self.lines * chance - self.slack * sqrt(self.lines * chance * (1 - chance))


class Index:
    """Sorted projections of the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, how: Collisions) -> None:
        self.how, self.vectors = how, vectors
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.directions = np.random.default_rng(how.seed).standard_normal(
            (vectors.shape[1], how.lines))
        places = (vectors / self.norms[:, None]) @ self.directions
        order = np.argsort(places, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(places.T, order, axis=1)
        # Where each vector stands in each sorted array.
        self.rank = np.empty(order.shape, dtype=np.uint16)
        np.put_along_axis(self.rank, order, np.arange(len(vectors), dtype=np.uint16)[None], axis=1)

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows verified for each query and their cosines. They hold the ``k``
        nearest, unless one of those collides on unusually few lines."""
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        centres = (queries / norms[:, None]) @ self.directions
        reach = np.array(self.how.radii)[:, None] * np.array([-1.0, 1.0]) * self.how.width
        edges = np.empty((self.how.lines, len(queries), *reach.shape), dtype=np.int64)
        for line in range(self.how.lines):
            edges[line] = np.searchsorted(self.sorted[line], centres[:, line, None, None] + reach)
        for i, (query, norm) in enumerate(zip(queries, norms, strict=True)):
            yield self._widen(query, norm, edges[:, i], k)

    def _widen(self, query: np.ndarray, norm: float, edges: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray]:
        found, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        seen = np.zeros(len(self.vectors), dtype=bool)
        for radius, windows in zip((*self.how.radii, None), (*edges.transpose(1, 0, 2), None)):
            if radius is None:
                fresh = np.flatnonzero(~seen)
            else:
                low, high = windows.astype(np.uint16).T[..., None]
                # Unsigned, ranks before the window wrap around to large numbers.
                hits = (self.rank - low < high - low).sum(axis=0, dtype=np.uint16)
                fresh = np.flatnonzero((hits >= self.how.threshold) & ~seen)
            seen[fresh] = True
            found = np.concatenate([found, fresh])
            cosines = np.concatenate([
                cosines, np.einsum("ij,j->i", self.vectors[fresh], query) / (self.norms[fresh] * norm)])
            if radius is not None and len(found) >= k and \
                    2 - 2 * np.partition(cosines, -k)[-k] <= radius ** 2:
                break
        return found, cosines


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null, infinite or NaN component, and
    one that isn't zero."""
    # In doubles, x - x is 0 for finite numbers only.
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (x - x == 0))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
            how: Collisions = Collisions(), id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query.

    ``vectors`` and ``queries`` have the same id and vector columns. A query
    doesn't find rows of its own id, and only vectors of its own length. Of
    equal vectors only the smallest ids can be among the nearest, so no more of
    them are searched. Rows that repeat an id and its vector count once. Returns
    ``query_id``, ``rank`` (from 1; ties by id), ``vec_id`` and ``score``.
    """
    def rows(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_col).cast("long").alias("id"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
        return own.where(usable("vector") & F.col("id").isNotNull())

    same = Window.partitionBy("vector").orderBy("id")
    searched = saved(rows(vectors).withColumn("nth", F.dense_rank().over(same))
                     .where(F.col("nth") <= k + 1).select("id", "vector").distinct())
    asked = saved(rows(queries).distinct())
    blocks = 1 + searched.count() // BLOCK_VECTORS
    groups = 1 + asked.count() // GROUP_QUERIES
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    group = F.pmod(F.xxhash64("id"), F.lit(groups))

    def cells(df: DataFrame, query: bool) -> DataFrame:
        own, other, n = (group, "block", blocks) if query else (block, "group", groups)
        both = df.withColumns({"group" if query else "block": own,
                               other: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))})
        return both.select(((F.size("vector") * groups + F.col("group")) * blocks
                            + F.col("block")).cast("long").alias("cell"),
                           F.lit(query).alias("query"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            is_query = cell["query"].to_numpy()
            ids = cell["id"].to_numpy()
            flat = cell["vector"].combine_chunks()
            flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
            matrix = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            # Scaled by powers of two, which is exact and keeps squares finite.
            matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
            others, asking = ids[~is_query], ids[is_query]
            if not len(others) or not len(asking):
                continue
            out: list[tuple[int, int, int, float]] = []
            index = Index(matrix[~is_query], how)
            for i, (found, cosines) in enumerate(index.search(matrix[is_query], k + 1)):
                keep = others[found] != asking[i]
                found, cosines = others[found[keep]], cosines[keep]
                best = np.lexsort((found, -cosines))[:k]
                out += [(int(asking[i]), int(found[j]), float(cosines[j])) for j in best]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in zip(*out)], ["query_id", "vec_id", "score"])

    work = cells(searched, False).unionByName(cells(asked, True))
    found = (work.repartition(max(blocks * groups, 1), "cell").sortWithinPartitions("cell")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth id."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest(table, table.where(F.col("vec_id") % QUERY_EVERY == 0))
