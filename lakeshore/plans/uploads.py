"""Jobs over the files picked in the upload form.

``upload_picks`` has one row per picked file: ``selection_id`` (one form
session), ``pick_no`` (1, 2, ... within it), ``picked_at``, ``name``,
``size``, ``last_modified_ms`` and ``mime``. Within a selection a pick is
dropped when an earlier kept pick has the same name, size and last-modified
time. The first pick of an identity is always kept and later ones never
are, so the kept picks are the ``min(pick_no)`` per identity: an aggregate,
not a sequential scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import utc_date
from lakeshore.operators.ingest import first_per_identity
from lakeshore.operators.ordered import POSITION, number_within_groups
from lakeshore.sources.tables import read_table

PICK_IDENTITY = ("name", "size", "last_modified_ms")
FIXED_INPUT_NAME = "hr_upload.csv"

UPLOAD_SELECTION_DEDUP_SQL = """
WITH k AS (
  SELECT selection_id, name, size, last_modified_ms, min(pick_no) AS pick_no
  FROM upload_picks GROUP BY selection_id, name, size, last_modified_ms)
SELECT selection_id, pick_no, name, size, last_modified_ms,
  CAST(row_number() OVER (PARTITION BY selection_id ORDER BY pick_no) AS INTEGER) AS position
FROM k
"""

SELECTION_DEDUP_STATS_SQL = """
WITH s AS (
  SELECT selection_id, CAST(min(picked_at) AT TIME ZONE 'UTC' AS DATE) AS day,
    count(*) AS n_picks,
    count(DISTINCT (name, size, last_modified_ms)) AS n_kept,
    count(*) FILTER (WHERE name = 'hr_upload.csv') AS n_hot
  FROM upload_picks GROUP BY selection_id)
SELECT day, count(*) AS n_selections, CAST(sum(n_picks) AS BIGINT) AS n_picks,
  CAST(sum(n_kept) AS BIGINT) AS n_kept, CAST(sum(n_picks) - sum(n_kept) AS BIGINT) AS n_dropped,
  CAST(sum(n_hot) AS BIGINT) AS n_hot_picks
FROM s GROUP BY day
"""

CROSS_SELECTION_REPEATS_SQL = """
WITH k AS (
  SELECT selection_id, name, size, last_modified_ms, min(pick_no) AS pick_no,
    min(picked_at) AS picked_at
  FROM upload_picks GROUP BY selection_id, name, size, last_modified_ms),
f AS (
  SELECT name, size, last_modified_ms,
    arg_min(selection_id, (picked_at, selection_id, pick_no)) AS first_selection
  FROM k GROUP BY ALL)
SELECT CAST(k.picked_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_kept,
  count(*) FILTER (WHERE k.selection_id <> f.first_selection) AS n_repeats,
  CAST(coalesce(sum(k.size) FILTER (WHERE k.selection_id <> f.first_selection), 0) AS BIGINT)
    AS repeat_bytes
FROM k JOIN f USING (name, size, last_modified_ms) GROUP BY 1
"""


def _picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_picks")


def kept_picks(picks: DataFrame) -> DataFrame:
    """(selection_id, name, size, last_modified_ms, pick_no) of every kept pick."""
    return first_per_identity(picks, PICK_IDENTITY, "pick_no", group=("selection_id",))


def upload_selection_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept picks with their 1-based position among the kept picks of the selection."""
    kept = kept_picks(_picks(spark, tables_dir))
    numbered = number_within_groups(kept, ["selection_id"], ["pick_no"])
    return numbered.select("selection_id", "pick_no", "name", "size", "last_modified_ms",
                           F.col(POSITION).cast("int").alias("position"))


def selection_dedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of a selection's first pick: selections, picks, kept, dropped, hot picks."""
    picks = _picks(spark, tables_dir)
    per_identity = picks.groupBy("selection_id", *PICK_IDENTITY).agg(
        F.count(F.lit(1)).alias("_n"), F.min("picked_at").alias("_first"))
    per_selection = per_identity.groupBy("selection_id").agg(
        F.sum("_n").alias("_picks"), F.count(F.lit(1)).alias("_kept"),
        F.sum(F.when(F.col("name") == FIXED_INPUT_NAME, F.col("_n")).otherwise(0)).alias("_hot"),
        F.min("_first").alias("_first"))
    return per_selection.groupBy(utc_date("_first").alias("day")).agg(
        F.count(F.lit(1)).alias("n_selections"),
        F.sum("_picks").cast("bigint").alias("n_picks"),
        F.sum("_kept").cast("bigint").alias("n_kept"),
        (F.sum("_picks") - F.sum("_kept")).cast("bigint").alias("n_dropped"),
        F.sum("_hot").cast("bigint").alias("n_hot_picks"))


def cross_selection_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: kept picks, and how many of them repeat a file already kept
    in an earlier selection (and their bytes).

    The batch de-duplication works within one selection; a file picked again
    in a later session is uploaded again. A kept pick is a repeat when its
    (name, size, last-modified) was first kept by another selection, earlier
    by (picked_at, selection_id, pick_no).
    """
    picks = _picks(spark, tables_dir)
    kept = picks.groupBy("selection_id", *PICK_IDENTITY).agg(
        F.min("pick_no").alias("pick_no"), F.min("picked_at").alias("picked_at"))
    first = kept.groupBy(*PICK_IDENTITY).agg(
        F.min(F.struct("picked_at", "selection_id", "pick_no")).alias("_f"))
    repeat = F.col("selection_id") != F.col("_f.selection_id")
    return (kept.join(first, list(PICK_IDENTITY))
            .groupBy(utc_date("picked_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_kept"), F.count_if(repeat).alias("n_repeats"),
                 F.coalesce(F.sum(F.when(repeat, F.col("size"))), F.lit(0)).cast("bigint")
                 .alias("repeat_bytes")))


UPLOAD_BATCH_DELIVERY_SQL = """
SELECT b.file_id, b.batch_id, b.bucket, b.name, CASE
  WHEN o.size = b.size THEN 'stored'
  WHEN EXISTS (SELECT 1 FROM landed_objects f WHERE f.bucket = b.bucket AND f.name = b.name
    AND f.size = b.size AND epoch_us(f.modified) = b.last_modified_ms * 1000) THEN 'found'
  WHEN o.seq IS NOT NULL THEN 'altered'
  WHEN b.sent_at IS NOT NULL THEN 'missing' ELSE 'unsent' END AS status
FROM batch_files b LEFT JOIN landed_objects o ON o.seq = b.seq AND o.bucket = b.bucket AND o.name = b.name
"""


def upload_batch_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file of each upload batch reached the object store.

    ``stored``: as answered; ``found``: no such answer, but an equal upload is
    there; ``altered``: stored with another size; ``missing``: sent and not there;
    ``unsent``. The last three must be sent again.
    """
    files = read_table(spark, tables_dir, "batch_files")
    landed = read_table(spark, tables_dir, "landed_objects").select(
        "seq", "bucket", "name", "size", F.unix_micros("modified").alias("micros"))
    own = landed.select("seq", "bucket", "name", F.col("size").alias("own_size"))
    equal = landed.select("bucket", "name", "size", "micros").distinct().withColumn("equal", F.lit(True))
    status = (F.when(F.col("own_size") == F.col("size"), "stored").when(F.col("equal"), "found")
              .when(F.col("own_size").isNotNull(), "altered")
              .when(F.col("sent_at").isNotNull(), "missing").otherwise("unsent"))
    return (files.withColumn("micros", F.col("last_modified_ms") * 1000)
            .join(own, ["seq", "bucket", "name"], "left")
            .join(equal, ["bucket", "name", "size", "micros"], "left")
            .select("file_id", "batch_id", "bucket", "name", status.alias("status")))


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "upload_selection_dedup",
    "selection_dedup_stats",
    "cross_selection_repeats",
    "upload_batch_delivery",
)
