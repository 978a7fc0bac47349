"""Jaccard join of documents on runs of five words, and groups of near copies.

1. Equal texts are one text from here on.
2. Every text gets MinHash values, in bands. Texts that agree on a whole band
   share a bucket. Buckets with the same texts are one, and those of one text
   are dropped.
3. The texts of a bucket are compared in pairs, MinHash by MinHash. A pair is
   dropped as soon as the posterior probability that it is similar enough falls
   below a tolerance (Bayesian pruning); what remains is verified by its exact
   Jaccard similarity. A pair that shares several buckets is compared in one.
4. Linked texts form groups.

Pairs are never rows: a task returns, for each text, its number of links and one
link that ties it to its group. Buckets above a fixed size are cut in blocks,
and each pair of blocks is one piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tasks import free_name, id_and_text, runs, saved
from lakeshore.llm.words import ngrams, per_text, split_words, text_slices
from lakeshore.sources.tables import read_table

SIMILAR = 0.8
# A pair just similar enough shares no bucket once in 14,000 cases.
BANDS, BAND_HASHES = 24, 5
HASHES = BANDS * BAND_HASHES
TOLERANCE = 1e-4
STEP = 20
BLOCK_TEXTS = 1024
_FACTORS = np.random.default_rng(17).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


def min_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes with their bounds, and a row of MinHash values for each
    text that has any (texts without words: zeros)."""
    hashes, bounds = ngrams(split_words(texts))
    out = np.zeros((len(texts), HASHES), dtype=np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        scratch = np.empty_like(hashes)
        for i, factor in enumerate(_FACTORS):
            out[filled, i] = np.minimum.reduceat(np.multiply(hashes, factor, out=scratch),
                                                 bounds[filled])
    return hashes, bounds, out


def least_matches(similar: float = SIMILAR, tolerance: float = TOLERANCE,
                  step: int = STEP, hashes: int = HASHES) -> dict[int, int]:
    """After how many compared values a pair needs how many equal ones. With
    fewer, the chance of a similarity of ``similar`` is below ``tolerance``,
    if all similarities were equally likely before."""
    def chance(equal: int, n: int) -> float:
        # The upper tail of Beta(equal + 1, n - equal + 1) is a binomial sum.
        return sum(exp(lgamma(n + 2) - lgamma(j + 1) - lgamma(n + 2 - j)
                       + j * log(similar) + (n + 1 - j) * log(1 - similar))
                   for j in range(equal + 1))

    return {n: next(m for m in range(n + 1) if chance(m, n) >= tolerance)
            for n in range(step, hashes + 1, step)}


def similar_to(shingles: np.ndarray, others: list[np.ndarray], similar: float) -> np.ndarray:
    """Which of ``others`` have at least this Jaccard similarity to ``shingles``
    (sorted distinct hashes, not empty)."""
    sizes = np.array([len(o) for o in others])
    every = np.concatenate(others)
    at = np.minimum(np.searchsorted(shingles, every), len(shingles) - 1)
    shared = np.add.reduceat(shingles[at] == every, np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    return shared >= similar * (len(shingles) + sizes - shared) - 1e-9


def _buckets(texts: DataFrame) -> DataFrame:
    """``same`` and ``buckets`` (set, n) of texts that share a bucket."""
    keys = texts.select("same", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(same))").alias("texts")).where("n > 1")
    return (keys.join(crowded, "band").groupBy("same").agg(F.collect_set(F.struct(
        F.xxhash64("texts", "n").alias("bucket"), "n")).alias("buckets")))


def _pack(values: np.ndarray) -> bytes:
    """Sorted distinct hashes, six bytes each."""
    return np.unique(values >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text and piece of work that it has a part in."""
    names = ["cell", "bucket", "block", "across", "same", "buckets", "hashes", "shingles"]
    for batch in batches:
        for part in text_slices(batch, "text", 1 << 18):
            hashes, bounds, mins = min_hashes(part.column("text"))
            short = mins.astype(np.uint16)
            out: list[tuple] = []
            for same, buckets, own, row in zip(
                    part.column("same").to_pylist(), part.column("buckets").to_pylist(),
                    per_text(hashes, bounds), short, strict=True):
                packed, row = _pack(own), row.tobytes()
                all_buckets = np.sort([b["bucket"] for b in buckets]).astype(np.int64).tobytes()
                for b in buckets:
                    blocks = -(-b["n"] // BLOCK_TEXTS)
                    block = same % blocks
                    for other in range(blocks):
                        pair = min(block, other), max(block, other)
                        cell = hash((b["bucket"], *pair))
                        out.append((cell, b["bucket"], block, block != other, same, all_buckets,
                                    row, packed))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)


def _compare(similar: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    needed = least_matches(similar)
    found: tuple[list[int], list[int], list[int]] = ([], [], [])
    for cell in runs(batches, "cell"):
        same, first = np.unique(cell["same"].to_numpy(), return_index=True)
        if len(same) > 1:
            for column, values in zip(found, _links(cell.take(first), same, similar, needed)):
                column += values
        if len(found[0]) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["same", "root", "links"])
            found = ([], [], [])
    if found[0]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["same", "root", "links"])


def _links(cell: pa.Table, same: np.ndarray, similar: float, needed: dict[int, int]
           ) -> tuple[list[int], list[int], list[int]]:
    """Texts with links in one piece of work, a text of their group, their links."""
    n = len(same)
    mins = np.frombuffer(b"".join(cell["hashes"].to_pylist()), dtype=np.uint16).reshape(n, -1)
    shingles = [_unpack(p) for p in cell["shingles"].to_pylist()]
    bucket, block = cell["bucket"][0].as_py(), cell["block"].to_numpy()
    across = cell["across"][0].as_py()
    # Buckets before this one that its texts share: their pairs are compared there.
    others = [np.frombuffer(b, dtype=np.int64) for b in cell["buckets"].to_pylist()]
    before, column = np.unique(np.concatenate([b[b < bucket] for b in others]), return_inverse=True)
    earlier = np.zeros((n, len(before)), dtype=np.float32)
    earlier[np.repeat(np.arange(n), [(b < bucket).sum() for b in others]), column] = 1
    root, links = list(range(n)), np.zeros(n, dtype=np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        if across:
            rest = rest[block[i + 1:] != block[i]]
        if len(before):
            rest = rest[earlier[rest] @ earlier[i] == 0]
        equal = np.zeros(len(rest), dtype=np.int64)
        for upto, least in needed.items():
            if not len(rest):
                break
            part = slice(upto - STEP, upto)
            equal += (mins[rest, part] == mins[i, part]).sum(axis=1)
            rest, equal = rest[equal >= least], equal[equal >= least]
        if len(rest) and len(shingles[i]):
            rest = rest[similar_to(shingles[i], [shingles[j] for j in rest], similar)]
            links[i] += len(rest)
            links[rest] += 1
            for j in rest.tolist():
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    linked = np.flatnonzero(links)
    return (same[linked].tolist(), [int(same[top(i)]) for i in linked.tolist()],
            links[linked].tolist())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that edges ``a``-``b`` tie it to.

    Every round ties the larger neighbours of each node to its smallest one, then the
    smaller ones. Edges so move towards the roots from everywhere at once, and rounds
    grow with the logarithm of the longest chain, in whatever order its nodes are.
    """
    def to_smallest(links: DataFrame, larger: bool) -> DataFrame:
        """Neighbours of each node, tied to the smallest of them all."""
        if larger:
            links = links.union(links.select("b", "a"))
        low = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        other = F.col("b") > F.col("a") if larger else F.lit(True)
        tied = links.join(low, "a").where(other).select(F.col("b").alias("a"), F.col("low").alias("b"))
        return tied if larger else tied.union(low).where("a != b")

    pairs = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, before = pairs.where("a != b"), None
    while True:
        links = saved(to_smallest(to_smallest(links, larger=True), larger=False).distinct())
        state = links.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("a")).union(pairs.select("a")).distinct().join(links, "a", "left")
    return roots.select(F.col("a").alias("node"), F.coalesce("b", "a").alias("root"))


def grouped_texts(rows: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Every distinct text of ``rows`` (``doc_id``, ``text``, and ``same``, the
    text's hash): ``same``, ``first_id`` (smallest id with it), ``copies``, ``links``,
    ``group_id``, and ``kept``, true for one text of each group."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _FACTORS[:BAND_HASHES, None]
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 18):
                _, bounds, mins = min_hashes(part.column("text"))
                keys = (mins.reshape(-1, BANDS, BAND_HASHES) @ weights)[..., 0] \
                    + np.arange(BANDS, dtype=np.uint64)
                some = np.diff(bounds) > 0
                ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("same"), pa.ListArray.from_arrays(
                        ends, keys[some].ravel().view(np.int64))], ["doc_id", "same", "bands"])

    texts = saved(rows.mapInArrow(bands, "doc_id long, same long, bands array<long>")
                  .groupBy("same").agg(F.min("doc_id").alias("first_id"),
                                       F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")))
    crowded = _buckets(texts).join(texts.select("same", "first_id"), "same")
    work = (rows.join(crowded, (rows["same"] == crowded["same"])
                      & rows["doc_id"].eqNullSafe(crowded["first_id"]))
            .select(rows["same"], "text", "buckets")
            .mapInArrow(_deal, "cell long, bucket long, block long, across boolean, same long, "
                               "buckets binary, hashes binary, shingles binary"))
    links = saved(work.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _compare(similar, batches), "same long, root long, links long"))
    groups = components(links.select(F.col("same").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("same").agg(F.sum("links").alias("links"))
    tied = saved(texts.select("same", "first_id", "copies")
                 .join(groups.withColumnRenamed("node", "same"), "same", "left")
                 .join(counted, "same", "left")
                 .withColumn("root", F.coalesce("root", "same")))
    first = F.struct(F.isnull("first_id"), "first_id", "same")
    lowest = tied.groupBy("root").agg(F.min(first).alias("first"))
    return tied.join(lowest, "root").select(
        "same", "first_id", "copies", F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.col("first.first_id").alias("group_id"), (F.col("first.same") == F.col("same")).alias("kept"))


def near_copies(docs: DataFrame, similar: float = SIMILAR, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The group of every row: ``doc_id``, ``group_id`` (smallest id in it),
    ``links`` (other texts at least ``similar`` to the row's) and ``copies`` (rows
    with exactly its text, itself included).

    Groups are tied by links, so two texts of one group may be less alike.
    Texts of fewer than five words are alike only if they have the same words.
    Null texts count as empty; texts without words have no links, but equal ones
    are copies. Texts are told apart by a 64-bit hash. A group is named by a null
    id only if it has no other.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("same", F.xxhash64("text"))
    return rows.select("doc_id", "same").join(grouped_texts(rows, similar), "same").select(
        "doc_id", "group_id", "links", "copies")


def one_of_each_group(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without near copies: of each group the
    row with the smallest id stays. Rows that repeat an id and its text are copies."""
    rows = id_and_text(docs, "doc_id", "text").withColumn("same", F.xxhash64("text"))
    kept = grouped_texts(rows, similar).where("kept").select(
        F.xxhash64("same", "first_id").alias("kept_row"))
    row, nth = free_name(docs, "kept_row"), free_name(docs, "nth")
    own = docs.withColumn(row, F.xxhash64(
        F.xxhash64(F.coalesce("text", F.lit(""))), F.col("doc_id").cast("long")))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    order = Window.partitionBy(row).orderBy(F.xxhash64(*others, F.lit(0)))
    return (own.join(kept.withColumnRenamed("kept_row", row), row)
            .withColumn(nth, F.row_number().over(order)).where(F.col(nth) == 1).drop(row, nth))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_table(spark, tables_dir, "documents"))
