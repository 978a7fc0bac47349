"""Quality classifier by importance resampling.

Two generative models describe texts as bags of hashed n-grams: one of good
texts (the target) and one of all texts (the raw corpus). The logarithm of the
ratio of their probabilities, averaged over a text's n-grams, says how much the
text looks like the target. Documents are then sampled without replacement by
Gumbel top-k: random noise is added to their log weights, and the k largest
sums are taken. k is the number of documents whose weight is above a cut fitted
on labelled ones, so noise only decides near the cut.

The n-grams are those of the words themselves, which tell spam in plain spelling,
and those of word forms: the kinds of characters a word starts and ends with, its
length and whether it repeats the word before. Forms hold for words never seen, in
any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tasks import map_batches, saved
from lakeshore.llm.words import mix, split_words, text_slices
from lakeshore.sources.tables import read_table

# Buckets of forms, and as many of words after them.
FORMS = 1 << 16
BUCKETS = 2 * FORMS
MAX_LABELLED = 20_000
SHARPNESS = 60.0
SEED = 23

# Letters and digits count as their kind, other ASCII characters as themselves.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[128:] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of words and of their forms, and for each
    the number of its text."""
    w = split_words(texts)
    if not len(w.hashes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(w.bounds))
    length = np.minimum(w.ends - w.starts, 31).astype(np.uint64)
    repeats = np.zeros(len(text), dtype=np.uint64)
    repeats[1:] = (w.hashes[1:] == w.hashes[:-1]) & (text[1:] == text[:-1])
    form = repeats
    for at in (w.starts, np.minimum(w.starts + 1, w.ends - 1),
               np.maximum(w.ends - 2, w.starts), w.ends - 1):
        form = form * np.uint64(256) + _KIND[w.raw[at]]
    form = mix(form * np.uint64(32) + length)
    joined = text[1:] == text[:-1]
    buckets = [(np.concatenate([one, mix(one[:-1] * np.uint64(3) + one[1:])[joined]])
                % np.uint64(FORMS)).astype(np.int64) for one in (form, w.hashes)]
    return (np.concatenate([buckets[0], buckets[1] + FORMS]),
            np.tile(np.concatenate([text, text[1:][joined]]), 2))


def log_weights(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of each text's n-grams of forms plus that of its n-grams of
    words; 0 for a text without words."""
    buckets, text = ngrams(texts)
    return _means(text, ratios[buckets], len(texts))


def _means(text: np.ndarray, ratios: np.ndarray, n_texts: int) -> np.ndarray:
    n = np.bincount(text, minlength=n_texts) / 2
    return np.bincount(text, ratios, n_texts) / np.maximum(n, 1)


def _log_ratios(good: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How much oftener good texts have n-grams than all texts let expect. What is
    rare in both says little, what neither has seen nothing."""
    return np.log((good + 1) / (expected + 1))


def labelled(labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` ids with their label, spread by hash; ids with several
    different labels are left out."""
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
            .where("label = other").select("doc_id", "label")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED
        ) -> tuple[np.ndarray, float]:
    """Log ratios of all buckets, and the cut between good and bad documents.

    The raw model counts every document. The target model and the cut use up to
    ``most`` documents labelled in ``labels`` (``quality`` 1: good, 0: bad);
    without any, all weights are 0 and every document is as good.
    """
    known = saved(labelled(labels, "quality", most))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                buckets, text = ngrams(part.column("text"))
                raw += np.bincount(buckets, minlength=BUCKETS)
                is_good = part.column("label").fill_null(0).to_numpy(zero_copy_only=False) == 1
                good += np.bincount(buckets[is_good[text]], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(raw[used]), pa.array(good[used])], ["bucket", "raw", "good"])

    counts = (rows.mapInArrow(count, "bucket long, raw long, good long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).collect())
    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n_raw, n_good in counts:
        raw[bucket] += n_raw
        good[bucket] += n_good
    if not good.any():
        return np.zeros(BUCKETS), 0.0
    expected = raw * (good.sum() / raw.sum())
    return _log_ratios(good, expected), _cut(rows.where("label is not null"), good, expected)


def _cut(rows: DataFrame, good: np.ndarray, expected: np.ndarray) -> float:
    """The weight that parts labelled documents with fewest errors, halfway
    between its neighbours; below all if none is labelled bad.

    A good document is weighed without its own part in the target model, as one
    that isn't labelled: its rare words would speak for it.
    """
    shared = rows.sparkSession.sparkContext.broadcast((good, expected))

    def weigh_part(part: pa.RecordBatch) -> np.ndarray:
        good, expected = shared.value
        buckets, text = ngrams(part.column("text"))
        is_good = part.column("label").to_numpy(zero_copy_only=False) == 1
        _, at, n = np.unique(text * BUCKETS + buckets, return_inverse=True, return_counts=True)
        others = np.maximum(good[buckets] - n[at] * is_good[text], 0)
        return _means(text, _log_ratios(others, expected[buckets]), part.num_rows)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = np.concatenate([weigh_part(part) for part in text_slices(batch, "text")])
        return pa.RecordBatch.from_arrays(
            [pa.array(weights), batch.column("label").cast(pa.int64())], ["weight", "label"])

    found = sorted(map(tuple, map_batches(rows, weigh, "weight double, label long").collect()))
    weights = np.array([w for w, _ in found])
    is_bad = np.array([label == 0 for _, label in found])
    if not is_bad.any():
        return float("-inf")
    # Errors if the first i documents are taken as bad.
    errors = np.concatenate([[0], np.cumsum(~is_bad)]) + is_bad.sum() - np.concatenate(
        [[0], np.cumsum(is_bad)])
    best = np.flatnonzero(errors == errors.min())
    at = int(best[len(best) // 2])
    around = weights[max(at - 1, 0):at + 1]
    return float(around.mean())


def _noise(ids: np.ndarray, seed: int) -> np.ndarray:
    """Gumbel noise that depends on ids and the seed alone."""
    start = np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    u = (mix(ids.astype(np.uint64) + start) >> np.uint64(11)).astype(np.float64)
    return -np.log(-np.log((u + 0.5) / 2.0 ** 53))


def kth_largest(values: DataFrame, k: int, cells: int = 4096) -> float:
    """The ``k``-th largest number of a one-column DataFrame without nulls.
    Counts cells of equal width, then looks into the one that holds it."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        width = (high - low) / cells
        cell = F.least(F.floor((F.col(name) - low) / width), F.lit(cells - 1))
        counted = values.where(F.col(name).between(low, high)).groupBy(cell.alias("cell")).agg(
            F.count(F.lit(1)), F.min(name), F.max(name)).orderBy(F.desc("cell")).collect()
        for _, n, cell_low, cell_high in counted:
            if n >= k:
                break
            k -= n
        low, high = cell_low, cell_high
    return low


def select_good(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED,
                seed: int = SEED, weights: bool = False) -> DataFrame:
    """The documents that importance resampling takes, with all their columns
    (or, with ``weights``, their ``doc_id``, ``log_weight`` and ``sum``).

    A text without words (null, empty or white space) has weight 0, as an
    average one. Rows that repeat an id get the same noise.
    """
    ratios, cut = fit(docs, labels, most)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        own = np.concatenate([log_weights(part.column("text"), shared.value)
                              for part in text_slices(batch, "text")])
        ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
        return own, own * SHARPNESS + _noise(ids, seed)

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, total = weigh(batch)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(own), pa.array(total)], ["doc_id", "log_weight", "sum"])

    scores = saved(map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                               scored, "doc_id long, log_weight double, sum double"))
    k = scores.where(F.col("log_weight") >= cut).count()
    least = kth_largest(scores.select("sum"), k) if k else float("inf")
    if weights:
        return scores.where(F.col("sum") >= least)
    return map_batches(docs, lambda batch: batch.filter(pa.array(weigh(batch)[1] >= least)),
                       docs.schema)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of good quality, with their log weights."""
    return select_good(read_table(spark, tables_dir, "documents"),
                       read_table(spark, tables_dir, "labels"), weights=True)
