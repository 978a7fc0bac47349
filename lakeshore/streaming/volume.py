"""Running upload counts and bytes per bucket and UTC hour, as a stream.

Every task of a batch counts its own uploads and adds a row for each (bucket,
hour) it has met; the current table is their sum. So a batch costs what its own
uploads cost, however many hours the table has. There is no watermark on purpose: an
upload dated days before the others still counts in its own hour, because no row
may be dropped for being late. Spark's file sink keeps the rows of each batch once,
also when it is replayed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import utc_hour
from lakeshore.streaming.common import BATCH_BYTES, LOG_SCHEMA, read_log_stream, read_sink, run_to_files

COUNTS_SCHEMA = "bucket string, hour timestamp, n_uploads bigint, bytes bigint"


def hourly_volume(uploads: DataFrame) -> DataFrame:
    """Uploads and bytes per bucket and UTC hour of a table that is whole."""
    return uploads.groupBy("bucket", utc_hour("modified").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_uploads"), F.sum("size").alias("bytes"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(["bucket", "hour"]).aggregate(
            [([], "count_all"), ("size", "sum")])
        yield from counted.select(["bucket", "hour", "count_all", "size_sum"]).rename_columns(
            ["bucket", "hour", "n_uploads", "bytes"]).to_batches()


def hourly_counts(uploads: DataFrame) -> DataFrame:
    """Uploads and bytes per bucket and UTC hour, in one or more rows each."""
    return uploads.select("bucket", utc_hour("modified").alias("hour"), "size").mapInArrow(_count, COUNTS_SCHEMA)


def stream_hourly_volume(spark: SparkSession, log: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Run the volume stream until caught up; ``out`` holds its counts.

    A batch takes log files of ``BATCH_BYTES`` in all, or at most ``files_per_batch``
    if given.
    """
    uploads = read_log_stream(spark, log, LOG_SCHEMA, files_per_batch, batch_bytes=BATCH_BYTES)
    run_to_files((hourly_counts(uploads), out, checkpoint, "upload_volume"))


def current_volume(spark: SparkSession, out: str) -> DataFrame:
    """Uploads and bytes per bucket and UTC hour so far."""
    return read_sink(spark, out, COUNTS_SCHEMA).groupBy("bucket", "hour").agg(
        F.sum("n_uploads").alias("n_uploads"), F.sum("bytes").alias("bytes"))
