"""Jobs over bucket listings, and the list -> audit -> fetch -> put flow.

``object_listings`` has one row per object listed by a poll (``poll_id``,
``polled_at``, ``bucket``, ``name``, ``size``, ``last_modified``, ``etag``,
``storage_class``, ``owner``); a page delivered twice repeats rows exactly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.time import epoch_millis_text
from lakeshore.operators import ingest
from lakeshore.operators.ordered import number_within_groups
from lakeshore.session import run_dir
from lakeshore.sinks.files import put_files
from lakeshore.sinks.warehouse import current_version_path, read_warehouse, warehouse_replace
from lakeshore.sources.tables import read_table

LIST_SINCE = datetime(2025, 6, 1, tzinfo=timezone.utc)
LIST_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)

CURRENT_OBJECT_CATALOG_SQL = """
SELECT bucket, name,
  arg_max_null(size, (last_modified, polled_at, poll_id)) AS size,
  max(last_modified) AS last_modified,
  arg_max_null(etag, (last_modified, polled_at, poll_id)) AS etag,
  arg_max_null(storage_class, (last_modified, polled_at, poll_id)) AS storage_class,
  arg_max_null(owner, (last_modified, polled_at, poll_id)) AS owner,
  arg_max_null(polled_at, (last_modified, polled_at, poll_id)) AS polled_at,
  count(DISTINCT poll_id) AS times_listed
FROM object_listings GROUP BY bucket, name
"""

LIST_NEW_OBJECTS_SQL = """
SELECT bucket, name, last_modified,
  arg_min(size, (polled_at, poll_id)) AS size, arg_min(etag, (polled_at, poll_id)) AS etag
FROM object_listings
WHERE polled_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND last_modified >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
  AND last_modified <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY bucket, name, last_modified
"""

LISTING_POLL_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM object_listings),
polls AS (
  SELECT poll_id, polled_at, count(*) AS n_rows,
    lag(polled_at) OVER (ORDER BY polled_at, poll_id) AS prev_polled_at
  FROM object_listings GROUP BY poll_id, polled_at)
SELECT p.poll_id, p.polled_at, count(*) AS n_keys, p.n_rows - count(*) AS n_repeated,
  CAST(sum(d.size) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE d.last_modified < p.prev_polled_at) AS n_late
FROM polls p JOIN d ON d.poll_id = p.poll_id
GROUP BY p.poll_id, p.polled_at, p.n_rows, p.prev_polled_at
"""

LISTING_VS_LOG_RECONCILE_SQL = """
WITH l AS (
  SELECT bucket, name, arg_max(size, (last_modified, polled_at, poll_id)) AS size
  FROM object_listings GROUP BY bucket, name),
g AS (
  SELECT bucket, name, arg_max(size, seq) AS size FROM landed_objects GROUP BY bucket, name)
SELECT coalesce(l.bucket, g.bucket) AS bucket, coalesce(l.name, g.name) AS name,
  l.bucket IS NOT NULL AS in_listing, g.bucket IS NOT NULL AS in_log,
  l.size AS listing_size, g.size AS log_size,
  CASE WHEN l.bucket IS NOT NULL AND g.bucket IS NOT NULL THEN l.size = g.size END AS same_size
FROM l FULL OUTER JOIN g ON l.bucket = g.bucket AND l.name = g.name
"""


# The tracking rule in closed form: T before a poll is the running maximum of
# last_modified over the bucket's earlier polls, and a row is emitted when it
# is the first listing of its (bucket, name, last_modified) and not older.
TRACKED_LISTING_EMISSIONS_SQL = """
WITH d AS (SELECT DISTINCT poll_id, polled_at, bucket, name, last_modified FROM object_listings),
p AS (SELECT bucket, poll_id, polled_at, max(last_modified) AS m FROM d GROUP BY ALL),
t AS (SELECT bucket, poll_id,
        max(m) OVER (PARTITION BY bucket ORDER BY polled_at, poll_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t_prev FROM p),
f AS (SELECT bucket, name, last_modified, arg_min(poll_id, (polled_at, poll_id)) AS first_poll
      FROM d GROUP BY ALL)
SELECT d.poll_id, d.bucket, d.name, d.last_modified,
  d.poll_id = f.first_poll AND (t.t_prev IS NULL OR d.last_modified >= t.t_prev) AS emitted
FROM d JOIN t USING (bucket, poll_id) JOIN f USING (bucket, name, last_modified)
"""

OBJECT_FLOW_BATCH_SQL = f"""
WITH e AS (SELECT DISTINCT bucket, name FROM ({TRACKED_LISTING_EMISSIONS_SQL}) WHERE emitted)
SELECT o.bucket, o.name, o.seq, o.size, o.content FROM landed_objects o
WHERE o.seq IN (SELECT max(l.seq) FROM landed_objects l JOIN e USING (bucket, name)
                GROUP BY l.bucket, l.name)
"""

LISTING_DELIVERY_LAG_SQL = f"""
WITH e AS (
  SELECT d.bucket, epoch_us(l.polled_at) - epoch_us(d.last_modified) AS lag_us
  FROM ({TRACKED_LISTING_EMISSIONS_SQL}) d
  JOIN (SELECT DISTINCT poll_id, bucket, name, polled_at FROM object_listings) l
    USING (poll_id, bucket, name)
  WHERE d.emitted)
SELECT bucket, count(*) AS n_emitted, min(lag_us) / 1e6 AS min_lag_seconds,
  avg(lag_us) / 1e6 AS avg_lag_seconds, max(lag_us) / 1e6 AS max_lag_seconds
FROM e GROUP BY bucket
"""


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_listings")


def latest_listed(listing: DataFrame) -> DataFrame:
    """Per (bucket, name): the newest listed version (greatest last_modified,
    then polled_at, then poll_id) and the number of polls that listed it."""
    best = F.max(F.struct("last_modified", "polled_at", "poll_id", "size", "etag",
                          "storage_class", "owner")).alias("_b")
    return (listing.groupBy("bucket", "name")
            .agg(best, F.count_distinct("poll_id").alias("times_listed"))
            .select("bucket", "name", "_b.size", "_b.last_modified", "_b.etag",
                    "_b.storage_class", "_b.owner", "_b.polled_at", "times_listed"))


def current_object_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metadata record per object: its latest listed version."""
    return latest_listed(_listings(spark, tables_dir))


def list_new_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object versions changed in June 2025 as listed by 2025-07-01 (minimum age 0)."""
    return ingest.list_new_objects(_listings(spark, tables_dir), LIST_SINCE, LIST_AS_OF, 0)


def tracked_listing_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed (poll_id, bucket, name), marked emitted or missed by the tracker."""
    marked, _ = ingest.track_listing(_listings(spark, tables_dir))
    return marked.select("poll_id", "bucket", "name", "last_modified", "emitted")


def listing_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket: how long emitted object versions waited for the poll that
    delivered them (seconds from last_modified to polled_at)."""
    marked, _ = ingest.track_listing(_listings(spark, tables_dir))
    lag = (F.unix_micros("polled_at") - F.unix_micros("last_modified")) / 1e6
    return (marked.where("emitted").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_emitted"), F.min(lag).alias("min_lag_seconds"),
        F.avg(lag).alias("avg_lag_seconds"), F.max(lag).alias("max_lag_seconds")))


def listing_poll_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: distinct keys, repeated rows, bytes and late objects."""
    listing = _listings(spark, tables_dir)
    # One row per poll; the preceding poll comes from numbering the polls in
    # (polled_at, poll_id) order.
    polls = number_within_groups(
        listing.groupBy("poll_id", "polled_at").agg(F.count(F.lit(1)).alias("_rows")),
        [], ["polled_at", "poll_id"], previous=["polled_at"], by="range").withColumnRenamed(
            "prev_polled_at", "_prev")
    distinct_rows = listing.distinct()
    stats = (distinct_rows.join(polls.select("poll_id", "_prev"), "poll_id")
             .groupBy("poll_id").agg(
                 F.count(F.lit(1)).alias("n_keys"), F.sum("size").alias("bytes"),
                 F.count_if(F.col("last_modified") < F.col("_prev")).alias("n_late")))
    return (polls.join(stats, "poll_id")
            .select("poll_id", "polled_at", "n_keys",
                    (F.col("_rows") - F.col("n_keys")).alias("n_repeated"), "bytes", "n_late"))


def listing_vs_log_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys seen by the listings and/or the landing log, with size agreement."""
    listed = latest_listed(_listings(spark, tables_dir)).select(
        "bucket", "name", F.col("size").alias("listing_size"), F.lit(True).alias("_l"))
    landed = read_table(spark, tables_dir, "landed_objects")
    logged = (landed.groupBy("bucket", "name").agg(F.max(F.struct("seq", "size")).alias("_g"))
              .select("bucket", "name", F.col("_g.size").alias("log_size"),
                      F.lit(True).alias("_g")))
    both = listed.join(logged, ["bucket", "name"], "full")
    in_listing = F.coalesce(F.col("_l"), F.lit(False))
    in_log = F.coalesce(F.col("_g"), F.lit(False))
    return both.select("bucket", "name", in_listing.alias("in_listing"), in_log.alias("in_log"),
                       "listing_size", "log_size",
                       F.when(in_listing & in_log, F.col("listing_size") == F.col("log_size"))
                       .alias("same_size"))


# -- the flow ------------------------------------------------------------------------


def listing_audit_lines(listing: DataFrame) -> DataFrame:
    """One line per attribute of each listed object version, keyed by (poll_id,
    bucket, name); no payload."""
    attributes = {
        "size": F.col("size").cast("string"),
        "last_modified": epoch_millis_text("last_modified"),
        "etag": F.col("etag"),
        "storage_class": F.col("storage_class"),
        "owner": F.col("owner"),
    }
    return ingest.audit_attributes(listing, ids=("poll_id", "bucket", "name"),
                                   attributes=attributes)


def run_object_flow(listing: DataFrame, store: DataFrame, flow_dir: str,
                    staging_dir: str) -> DataFrame:
    """List, audit, fetch and put once; returns the objects staged by this run.

    ``flow_dir`` keeps the tracking state (a versioned table, replaced
    atomically after the run) and one folder of audit lines and emissions
    per run. A rerun over the same listings emits nothing new. Staged files
    are written to ``staging_dir/bucket/name``, replacing older copies.
    """
    spark = listing.sparkSession
    state_table = f"{flow_dir}/state"
    state = (read_warehouse(spark, state_table)
             if current_version_path(spark, state_table) else None)
    marked, _ = ingest.track_listing(listing, state)
    run = run_dir(spark, "object_flow")
    # Materialize the emissions once; audit, fetch and state all read them.
    emitted_path = f"{run}/emitted"
    emitted_rows = (listing.join(marked.where("emitted").select("poll_id", "bucket", "name"),
                                 ["poll_id", "bucket", "name"], "left_semi").distinct())
    emitted_rows.write.parquet(emitted_path)
    emitted = spark.read.parquet(emitted_path)
    listing_audit_lines(emitted).write.parquet(f"{run}/audit")
    fetched = ingest.fetch_objects(emitted, store).select("bucket", "name", "seq", "size", "content")
    fetched_path = f"{run}/fetched"
    fetched.write.parquet(fetched_path)
    staged = spark.read.parquet(fetched_path)
    put_files(staged, staging_dir)
    if state is not None or emitted.take(1):
        warehouse_replace(ingest.next_state(emitted, state), state_table)
    return staged


def object_flow_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the flow over all listings and the landing log."""
    work = run_dir(spark, "object_flow_batch")
    listing = _listings(spark, tables_dir)
    store = read_table(spark, tables_dir, "landed_objects")
    return run_object_flow(listing, store, f"{work}/flow", f"{work}/staging")


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "current_object_catalog",
    "list_new_objects",
    "tracked_listing_emissions",
    "listing_poll_stats",
    "listing_vs_log_reconcile",
    "object_flow_batch",
    "listing_delivery_lag",
)
