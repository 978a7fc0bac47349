"""Erasing people from stored CSV files and from the warehouse.

A file keeps every byte but those of the erased records: it is cut, not parsed and
written again. Records are found in one pass over the files, which gives the place and
the id of each; a join with the ids to erase picks those to cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import parse_int, trim_spaces
from lakeshore.operators.ingest import latest_seq_per_key
from lakeshore.sinks.files import put_files
from lakeshore.sinks.warehouse import read_warehouse, warehouse_replace
from lakeshore.sources.landed import csv_spans, header_names, is_csv_name

ID = "enrollee_id"
_BOM = b"\xef\xbb\xbf"
_FLUSH_ROWS = 10_000
_FLUSH_BYTES = 1 << 24


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = ["seq", "first", "last", ID], [pa.int64(), pa.int64(), pa.int64(), pa.string()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    out: list[tuple[int, int, int, str]] = []
    for batch in batches:
        for i in range(batch.num_rows):
            seq, at, content = (column[i].as_py() for column in batch.columns)
            skipped = len(_BOM) if content.startswith(_BOM) else 0
            # A character for each byte, so that places in the text are those in the file.
            text = content[skipped:].decode("latin-1")
            starts = [skipped]
            for line in text.split("\n"):
                starts.append(starts[-1] + len(line) + 1)
            starts[-1] -= 1  # the last line has no line end
            for first, last, fields in csv_spans(text):
                if at < len(fields):
                    value = fields[at].encode("latin-1").decode("utf-8", errors="replace")
                    out.append((seq, starts[first - 1], starts[min(last, len(starts) - 1)], value))
                if len(out) >= _FLUSH_ROWS:
                    yield table(out)
                    out = []
    if out:
        yield table(out)


def enrollee_records(uploads: DataFrame) -> DataFrame:
    """The records of all ``.csv`` uploads whose header names ``enrollee_id``.

    Returns ``seq``, the record's bytes from ``first`` to before ``last`` (its line end
    included) and the cleaned ``enrollee_id``; records without a valid id are left out.
    """
    at = F.array_position(header_names(), ID).cast("int") - 1
    files = (uploads.where(is_csv_name()).select("seq", at.alias("at"), "content")
             .where(F.col("at") >= 0).repartition("seq"))
    found = files.mapInArrow(_places, f"seq long, first long, last long, {ID} string")
    return (found.withColumn(ID, parse_int(trim_spaces(F.col(ID))))
            .where(F.col(ID).isNotNull()))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Content without the bytes from ``first`` to before ``last`` of each cut, in order."""
    for batch in batches:
        new: list[bytes] = []
        held = done = 0
        for content, cuts in zip(batch["content"], batch["cuts"]):
            old, kept, end = content.as_py(), [], 0
            for place in cuts.as_py():
                kept.append(old[end:place["first"]])
                end = place["last"]
            new.append(b"".join([*kept, old[end:]]))
            held += len(new[-1])
            if held >= _FLUSH_BYTES or done + len(new) == batch.num_rows:
                same = batch.slice(done, len(new)).select(["seq", "bucket", "name", "n_erased"])
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(new, pa.binary())],
                                                 [*same.schema.names, "content"])
                done, held, new = done + len(new), 0, []


def erased_uploads(uploads: DataFrame, people: DataFrame) -> DataFrame:
    """The uploads that hold records of ``people`` (``enrollee_id``), without these records.

    Returns ``seq``, ``bucket``, ``name``, ``n_erased`` (repeated records included) and the
    new ``content``. NULL ids in ``people`` erase nothing.
    """
    cuts = (enrollee_records(uploads).join(people.select(F.col(ID).cast("int")), ID, "left_semi")
            .groupBy("seq").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts")))
    return (uploads.select("seq", "bucket", "name", "content").join(cuts, "seq")
            .select("seq", "bucket", "name", F.size("cuts").cast("long").alias("n_erased"), "content", "cuts")
            .mapInArrow(_without, "seq long, bucket string, name string, n_erased long, content binary"))


def erase_enrollees(people: DataFrame, log: str, new_log: str, warehouse: str,
                    work: str, store: str | None = None) -> DataFrame:
    """Erase ``people`` (``enrollee_id``) from the landing log, the stored files and the warehouse.

    The log in folder ``log`` is written to ``new_log``, which takes its place; the path
    table ``warehouse`` gets a new version; in ``store``, if given, the current files are
    replaced. ``work`` is a new folder for this run. All of it can be repeated after a failure
    with new folders. The old log, ``work`` and earlier table versions still hold the
    people: remove them when readers have moved on. Returns ``erased_uploads``.
    """
    spark: SparkSession = people.sparkSession
    people.select(F.col(ID).cast("int")).distinct().write.parquet(f"{work}/people")
    people = spark.read.parquet(f"{work}/people")
    uploads = spark.read.parquet(log)
    erased_uploads(uploads, people).write.parquet(f"{work}/erased")
    erased = spark.read.parquet(f"{work}/erased")
    # Untouched uploads are copied as they are; only erased ones meet their new bytes.
    changed = (uploads.drop("content").join(erased.select("seq", "content"), "seq")
               .withColumn("size", F.octet_length("content").cast(uploads.schema["size"].dataType)))
    (uploads.join(erased.select("seq"), "seq", "left_anti").unionByName(changed)
     .select(*uploads.columns).write.parquet(new_log))
    if store is not None:
        put_files(erased.join(latest_seq_per_key(uploads).select("seq"), "seq", "left_semi"), store)
    rows = read_warehouse(spark, warehouse)
    warehouse_replace(rows.join(people, ID, "left_anti").select(*rows.columns), warehouse)
    return erased
