"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint keeps the ``k`` smallest distinct hashes of a text's runs of
five words. Those of several parts merge into that of the whole by keeping the
``k`` smallest of all, so a corpus, a source or a long text can be sketched
piece by piece. From two fingerprints follow estimates of

* resemblance: shared shingles among all shingles of both texts,
* containment: the share of one text's shingles that the other has,
* the number of distinct shingles.

Texts with fewer than ``k`` distinct shingles are compared exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tasks import id_and_text, shuffle_width
from lakeshore.llm.words import ngrams, per_text, split_words, text_slices
from lakeshore.sources.tables import read_table

SKETCH_SIZE = 128
HASH_BITS = 48


def sketches(texts: pa.Array, k: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The ``k`` smallest distinct shingle hashes of each text, ascending."""
    hashes, bounds = ngrams(split_words(texts))
    hashes >>= np.uint64(64 - HASH_BITS)
    return [np.unique(own)[:k] for own in per_text(hashes, bounds)]


def merge(parts: list[np.ndarray], k: int = SKETCH_SIZE) -> np.ndarray:
    """Sketch of the texts behind ``parts`` taken together."""
    return np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]))[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated shared part of all shingles of both. Two texts without any
    word are alike (1.0); one without words is unlike any other (0.0)."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = merge([a, b], k)
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles (exact below ``k``)."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0 ** HASH_BITS / (float(a[k - 1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge([a, b], k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def encode(sketch: np.ndarray) -> str:
    """A sketch as text: eight characters for each hash."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()
                            ).decode("ascii")


def decode(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), dtype=np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                k: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``n_shingles`` (estimated) of every row.
    A null text counts as empty; an empty text has an empty fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                own = sketches(rows.column("text"), k)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(map(encode, own), pa.string()),
                     pa.array([distinct_shingles(s, k) for s in own], pa.float64())],
                    ["doc_id", "fingerprint", "n_shingles"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, fingerprint string, n_shingles double")


def merge_fingerprints(fingerprints: DataFrame, by: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint for each value of ``by`` (such as a source) out of those
    of its documents. Every task first merges what it has, so a group of any
    size sends one fingerprint per task."""
    kind = fingerprints.schema[by].dataType.simpleString()
    schema = f"`{by}` {kind}, fingerprint string"

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far: dict = {}
        for batch in batches:
            groups: dict = {}
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                groups.setdefault(key, []).append(decode(text or ""))
            for key, parts in groups.items():
                so_far[key] = merge([*parts, so_far[key]] if key in so_far else parts, k)
            del groups
        if so_far:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(so_far), batch.schema.field(0).type),
                 pa.array([encode(s) for s in so_far.values()], pa.string())], [by, "fingerprint"])

    parts = fingerprints.select(by, "fingerprint").mapInArrow(merged, schema)
    return parts.repartition(by).mapInArrow(merged, schema)


def _dealt_in_order(docs: DataFrame) -> DataFrame:
    """Rows dealt to tasks in runs of ascending ``doc_id``, each run followed by
    the first row of the next one (``guest``), the last run by the very first
    row. Null ids come first; rows with one id are ordered by their text's hash.
    """
    runs = 4 * shuffle_width(docs)
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ids = docs.select(place.alias("place"))
    cuts = ids.where("place > double('-infinity')").approxQuantile(
        "place", [i / runs for i in range(1, runs)], 0.1 / runs)
    splits = sorted({float("-inf"), 0.0, *cuts, float("inf")})
    bucket = Bucketizer(splits=splits, inputCol="place", outputCol="run")
    # One row for each run: a list as long as the number of runs.
    firsts = sorted(tuple(r) for r in bucket.transform(ids).groupBy("run").agg(
        F.min("place")).collect())
    to = [(run, first, firsts[i - 1][0]) for i, (run, first) in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(to, "run double, first double, before double")
    own = F.struct(F.col("run"), F.lit(False).alias("guest"))
    before = F.struct(F.col("before").alias("run"), F.lit(True).alias("guest"))
    return (bucket.transform(docs.withColumn("place", place))
            .join(F.broadcast(heads), "run")
            .withColumn("to", F.explode(F.when(F.col("place") == F.col("first"),
                                               F.array(own, before)).otherwise(F.array(own))))
            .select("to.run", "to.guest", "doc_id", "text")
            .repartition(shuffle_width(docs), "run")
            .sortWithinPartitions("run", "guest", "doc_id", F.xxhash64("text")))


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``other``."""
    n = len(text) // 2
    return text[:len(text) - n] + other[:n]


def fingerprint_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, whose last
    half is the start of the next document by id; with the resemblance of the
    document to the copy (``near_edited``) and to the next (``near_next``).

    Shows how far fingerprints follow edits. Texts cross the network once.
    Null texts count as empty. After the last document comes the first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            for rows in text_slices(batch, "text"):
                if held is not None:
                    rows = pa.RecordBatch.from_arrays(
                        [pa.concat_arrays([a, b]) for a, b in zip(held.columns, rows.columns)],
                        schema=rows.schema)
                held = rows.slice(rows.num_rows - 1, 1)
                if rows.num_rows > 1:
                    yield compared(rows)

    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        run_of = rows.column("run").to_pylist()
        guest = rows.column("guest").to_pylist()
        keep = [i for i in range(rows.num_rows - 1) if not guest[i] and run_of[i] == run_of[i + 1]]
        texts = rows.column("text").to_pylist()
        edited = [half_replaced(texts[i], texts[i + 1]) for i in keep]
        own, copies = sketches(rows.column("text"), k), sketches(pa.array(edited, pa.string()), k)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(keep, pa.int64())),
             pa.array([len(texts[i]) for i in keep], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
             pa.array([encode(own[i]) for i in keep], pa.string()),
             pa.array([encode(s) for s in copies], pa.string()),
             pa.array([resemblance(own[i], s, k) for i, s in zip(keep, copies)], pa.float64()),
             pa.array([resemblance(own[i], own[i + 1], k) for i in keep], pa.float64())],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"])

    return _dealt_in_order(id_and_text(docs, id_col, text_col)).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare neighbours."""
    return fingerprint_with_next(read_table(spark, tables_dir, "documents"))
