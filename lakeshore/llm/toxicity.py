"""Toxic text, learned from confirmed examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk of calling clean text toxic
cannot be measured, as no text is known to be clean. It is estimated from
unlabelled text less the share of toxic text in it (the class prior), and kept
from falling below zero, where the classifier would only fit noise.

The classifier is a linear model on the words of a text and on their first
letters, which inflected and new words share. Words are hashed and count once
for each text, in lower case and without punctuation. Which of them can have a weight
follows from toxic examples and counts over all texts; the weights are then fitted
on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tasks import id_and_text, saved
from lakeshore.llm.words import PLAIN_WORDS, split_words, text_slices
from lakeshore.sources.tables import read_table

BUCKETS = 1 << 20
PREFIX_BYTES = (4, 5, 7)
MAX_TOXIC = 4_000
MAX_UNLABELLED = 12_000
MIN_TEXTS, MIN_EVIDENCE, MIN_TOXIC = 3, 6.0, 0.7
TOXIC_FROM = 0.3


def features(texts: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, bucket) pairs; only buckets in the mask ``keep``."""
    words = split_words(pc.utf8_lower(texts.fill_null("")), PLAIN_WORDS, PREFIX_BYTES)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds)).astype(np.uint64)
    found = []
    for kind, hashes in enumerate([words.hashes, *words.prefixes]):
        bucket = (hashes + np.uint64(kind)) % np.uint64(BUCKETS)
        use = hashes != 0
        if keep is not None:
            use &= keep[bucket.astype(np.int64)]
        found.append(text[use] * np.uint64(BUCKETS) + bucket[use])
    pairs = np.unique(np.concatenate(found))
    return ((pairs // np.uint64(BUCKETS)).astype(np.int64),
            (pairs % np.uint64(BUCKETS)).astype(np.int64))


@dataclass(frozen=True)
class Model:
    """Weights of all buckets (mostly 0) and the score of a text without any."""

    weights: np.ndarray
    base: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being toxic."""
        text, bucket = features(texts, self.weights != 0)
        total = self.base + np.bincount(text, self.weights[bucket], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def texts_with(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of ``docs`` (with ``text``), and of those that have each bucket.

    Every task counts its own texts and sends a number for each bucket they have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts[:-1] += np.bincount(features(part.column("text"))[1], minlength=BUCKETS)
                counts[-1] += part.num_rows
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    # At most one row for each bucket.
    found = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS + 1, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return int(counts[-1]), counts[:-1]


def toxic_buckets(in_toxic: np.ndarray, n_toxic: int, in_rest: np.ndarray, n_rest: int,
                  prior: float) -> np.ndarray:
    """Buckets that get a weight: at least ``MIN_TEXTS`` toxic texts have them,
    too many for chance (``MIN_EVIDENCE``, a log likelihood ratio), and by the class
    prior at least ``MIN_TOXIC`` of the unlabelled texts with them must be toxic."""
    both, even = in_toxic + in_rest, n_toxic / (n_toxic + n_rest)
    share = np.clip(in_toxic / np.maximum(both, 1), 1e-12, 1 - 1e-12)
    evidence = both * (share * np.log(share / even)
                       + (1 - share) * np.log((1 - share) / (1 - even)))
    toxic_part = prior * (in_toxic / n_toxic) * n_rest / np.maximum(in_rest, 0.5)
    return np.flatnonzero((in_toxic >= MIN_TEXTS) & (evidence >= MIN_EVIDENCE)
                          & (toxic_part >= MIN_TOXIC))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, used: np.ndarray,
          steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Fit the weights of the buckets ``used`` to texts given by their distinct buckets."""
    if not toxic or not unlabelled:
        return Model(np.zeros(BUCKETS), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))

    def table(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        columns = [own[own >= 0] for own in (place[t] for t in texts)]
        return np.repeat(np.arange(len(texts)), [len(c) for c in columns]), np.concatenate(columns)

    (t_row, t_col), (u_row, u_col) = table(toxic), table(unlabelled)
    w = np.zeros(len(used) + 1)  # the last is the base
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    for step in range(1, steps + 1):
        in_t = np.bincount(t_row, w[t_col], len(toxic)) + w[-1]
        in_u = np.bincount(u_row, w[u_col], len(unlabelled)) + w[-1]
        # Logistic loss: -log(p) for toxic, -log(1 - p) for clean.
        clean_risk = np.logaddexp(0, in_u).mean() - prior * np.logaddexp(0, in_t).mean()
        as_toxic = prior * (sigmoid(in_t) - 1) / len(toxic)
        for_t, for_u = -prior * sigmoid(in_t) / len(toxic), sigmoid(in_u) / len(unlabelled)
        if clean_risk >= 0:
            for_t = for_t + as_toxic
        else:  # the estimate went below zero: step back from it
            for_t, for_u = -for_t, -for_u
        slope = np.append(np.bincount(t_col, for_t[t_row], len(used))
                          + np.bincount(u_col, for_u[u_row], len(used)), for_t.sum() + for_u.sum())
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    weights = np.zeros(BUCKETS)
    weights[used] = w[:-1]
    return Model(weights, float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
        max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED) -> Model:
    """Compare the words of up to ``max_toxic`` documents with label ``toxic`` 1 with those
    of all documents, then fit the weights of telling ones on the same examples and
    ``max_unlabelled`` documents of all, both spread by the hash of their id.

    The share of toxic ones among all labels is the class prior. ``usable``, a
    condition on ``doc_id``, keeps other documents and labels out of training. Rows of
    one id count as often as they are there; without documents or toxic labels, every
    text scores the prior.
    """
    usable = F.lit(True) if usable is None else usable
    known = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    n, n_toxic = known.agg(F.count(F.lit(1)), F.count(F.when(F.col("toxic") == 1, 1))).first()
    prior = min(max(n_toxic / n if n else 0.0, 1e-3), 0.9)
    order = F.xxhash64("doc_id"), F.col("doc_id")
    toxic = known.where("toxic = 1").select("doc_id").distinct().orderBy(*order).limit(max_toxic)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where(usable).where(
        "doc_id is not null").distinct().orderBy(*order).limit(max_unlabelled)
    chosen = saved(toxic.withColumn("toxic", F.lit(True)).unionByName(
        ids.withColumn("toxic", F.lit(False))).groupBy("doc_id").agg(
            F.max("toxic").alias("is_toxic"), F.min("toxic").alias("only_toxic")))
    rows = id_and_text(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, bucket = features(part.column("text"))
                cuts = np.searchsorted(text, np.arange(1, part.num_rows))
                packed = [b.astype("<u4").tobytes() for b in np.split(bucket, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("is_toxic"), part.column("only_toxic"),
                     pa.array(packed, pa.binary())], ["is_toxic", "only_toxic", "buckets"])

    found = rows.select("is_toxic", "only_toxic", "text").mapInArrow(
        extract, "is_toxic boolean, only_toxic boolean, buckets binary").toArrow()
    is_toxic, only_toxic = found["is_toxic"].to_pylist(), found["only_toxic"].to_pylist()
    buckets = [np.frombuffer(b.as_buffer(), dtype="<u4") for b in found["buckets"]]
    examples = [b for b, yes in zip(buckets, is_toxic) if yes]
    in_toxic = np.zeros(BUCKETS, dtype=np.int64)
    for own in examples:  # distinct within a text
        in_toxic[own] += 1
    n_all, in_all = texts_with(id_and_text(docs, "doc_id", "text").where(usable))
    used = toxic_buckets(in_toxic, max(len(examples), 1), in_all, max(n_all, 1), prior)
    return train(examples, [b for b, yes in zip(buckets, only_toxic) if not yes], prior, used)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.scores(part.column("text")))],
                    ["doc_id", "score"])

    return id_and_text(docs, "doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows whose text scores below ``toxic_from``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.filter(pa.array(shared.value.scores(part.column("text")) < toxic_from))

    return docs.mapInArrow(run, docs.schema)


def fold(doc_id: str = "doc_id") -> Column:
    """Fold 0 to 3 of an id; fold 2 is held out to test the classifier."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of fold 2."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"), fold() != 2)
    return score(docs, model).select(
        "doc_id", F.coalesce(fold() == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
