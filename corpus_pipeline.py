"""From raw documents to token ids for training.

Good documents that are not toxic are kept, one of each group of near copies;
sources are mixed to their target weights, and the texts encoded. Every stage
reads what the one before has written, so a broken run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm import bpe, mixing, near_copies, quality, toxicity
from lakeshore.session import run_dir
from lakeshore.sources.tables import read_table


def good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of good quality."""
    return quality.select_good(docs, read_table(spark, tables_dir, "labels"))


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't look like confirmed toxic ones."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.repeat_to_targets(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, bpe.vocabulary_path())


STAGES = [
    ("quality classifier", good),
    ("toxicity", not_toxic),
    ("near copies", distinct),
    ("source mixture", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result is that of the last."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{stage.__name__}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
