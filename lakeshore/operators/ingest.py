"""Object intake: manifests, listings, audit lines, fetch and staging.

Objects are rows of a landing log ``(seq, bucket, name, size, modified,
content)``; listings are rows ``(poll_id, polled_at, bucket, name, size,
last_modified, etag, ...)``. Two identity rules apply:

* within an upload batch the first file with a given (name, size, modified)
  wins and content is not compared;
* in storage the key is (bucket, name) and the last upload (highest seq) wins.

Winners are always found on metadata columns; content is attached at the end
by a join on the unique ``seq``, so the heavy column is never sorted or
aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.time import epoch_millis_text
from lakeshore.session import checkpoint_root
from lakeshore.sinks.files import list_files

OBJECT_KEY = ("bucket", "name")
LOG_COLUMNS = ("seq", "bucket", "name", "size", "modified", "content")


def first_per_identity(df: DataFrame, identity: Sequence[str], order: str,
                       group: Sequence[str] = ()) -> DataFrame:
    """Keep the first row (smallest ``order``) of each identity within a group.

    A later row repeating an identity is dropped whatever comes between, so
    "first kept" equals "first seen": a ``min`` aggregate with a map-side
    partial step, with no per-group ordering.
    """
    keys = [*group, *identity]
    return df.groupBy(*keys).agg(F.min(order).alias(order))


def dedup_manifest(existing: DataFrame, incoming: DataFrame,
                   identity: Sequence[str] = ("name", "size", "modified"),
                   order: str = "seq") -> DataFrame:
    """Add incoming files to a batch unless an equal identity is already there.

    Rows of ``existing`` come before rows of ``incoming``; within a side
    ``order`` decides. Returns the batch: one row per identity, the first.
    """
    both = (existing.withColumn("_side", F.lit(0))
            .unionByName(incoming.withColumn("_side", F.lit(1))))
    best = F.min(F.struct("_side", order, *[c for c in both.columns if c not in ("_side", order)]))
    return (both.groupBy(*identity).agg(best.alias("_w"))
            .select("_w.*").drop("_side"))


def list_objects(spark: SparkSession, src: str, bucket: str) -> DataFrame:
    """One metadata record per file under ``src``; content is never read.

    ``name`` is the path relative to ``src``. Empty files and names starting
    with ``_`` or ``.`` are objects like any other.
    """
    root = src.rstrip("/")
    name = F.concat_ws("/", F.nullif("folder", F.lit("")), "path")
    return list_files(spark, root).select(
        F.lit(bucket).alias("bucket"), name.alias("name"), "size", "modified",
        F.concat(F.lit(root + "/"), name).alias("path"))


def list_new_objects(listing: DataFrame, since: datetime, as_of: datetime,
                     min_age_seconds: int = 0, seen: DataFrame | None = None) -> DataFrame:
    """Object versions changed in ``[since, as_of - min_age]`` and polled by ``as_of``.

    One row per (bucket, name, last_modified), with size and etag of the
    earliest poll that listed it (ties by smallest poll_id). Keys present in
    ``seen`` (bucket, name, last_modified) are left out. The range filters
    reach the Parquet scan as pushed filters.
    """
    upper = as_of - timedelta(seconds=int(min_age_seconds))  # a literal, so it is pushed
    rows = listing.where((F.col("polled_at") <= F.lit(as_of))
                         & (F.col("last_modified") >= F.lit(since))
                         & (F.col("last_modified") <= F.lit(upper)))
    key = ["bucket", "name", "last_modified"]
    if seen is not None:
        rows = rows.join(seen.select(*key), key, "left_anti")
    first = F.min(F.struct("polled_at", "poll_id", "size", "etag")).alias("_f")
    return rows.groupBy(*key).agg(first).select(*key, "_f.size", "_f.etag")


def audit_attributes(df: DataFrame, ids: Sequence[str] = ("seq",),
                     attributes: dict[str, Column] | None = None,
                     pattern: str = ".*") -> DataFrame:
    """One ``(ids..., attribute, value)`` line per attribute; never the payload.

    By default the attributes are bucket, name, size (decimal digits) and
    modified (milliseconds since 1970 UTC). ``pattern`` keeps attributes
    whose name matches it fully.
    """
    import re

    if attributes is None:
        attributes = {
            "bucket": F.col("bucket"),
            "name": F.col("name"),
            "size": F.col("size").cast("string"),
            "modified": epoch_millis_text("modified"),
        }
    chosen = {k: v for k, v in attributes.items() if re.fullmatch(pattern, k)}
    wide = df.select(*ids, *[v.cast("string").alias(k) for k, v in chosen.items()])
    return wide.unpivot(list(ids), [F.col(f"`{k}`") for k in chosen], "attribute", "value")


def latest_seq_per_key(log: DataFrame, key: Sequence[str] = OBJECT_KEY) -> DataFrame:
    """(key..., seq) of the newest upload of each key: a partial ``max`` aggregate."""
    return log.groupBy(*key).agg(F.max("seq").alias("seq"))


def broadcast_rows(spark: SparkSession) -> int:
    """How many ``seq`` values fit the session's broadcast threshold."""
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return max(int(threshold), 0) // 32


def keep_by_seq(log: DataFrame, keep: DataFrame) -> DataFrame:
    """Rows of ``log`` whose unique ``seq`` is in ``keep``, without moving
    the log's heavy columns through a shuffle when that can be avoided.

    Broadcasts whichever is smaller and fits the broadcast threshold: the
    seqs to keep (semi join) or the seqs to drop (anti join; usually few,
    as most uploads are not superseded). Both sizes are counted first, on
    the seq column alone. Beyond the threshold it is a shuffle join.
    """
    spark = log.sparkSession
    checkpoint_root(spark)  # make sure a checkpoint folder is set
    limit = broadcast_rows(spark)
    # Each seq set is computed once: checkpointed (one bigint column), then
    # counted and joined from the checkpoint.
    keep = keep.select("seq").checkpoint(eager=True)
    if keep.count() <= limit:
        return log.join(F.broadcast(keep), "seq", "left_semi")
    drop = log.select("seq").join(keep, "seq", "left_anti").checkpoint(eager=True)
    if drop.count() <= limit:
        return log.join(F.broadcast(drop), "seq", "left_anti")
    return log.join(keep, "seq", "left_semi")


def stage_replace(log: DataFrame, key: Sequence[str] = OBJECT_KEY) -> DataFrame:
    """The staging view: for each (bucket, name) the upload with the highest seq.

    Size and time play no part: a re-upload of identical bytes still wins.
    Winners are found on (bucket, name, seq) only; the full rows, content
    included, are then picked by ``seq`` with ``keep_by_seq``.
    """
    if log.isStreaming:
        raise ValueError("stage_replace needs a batch DataFrame")
    winners = latest_seq_per_key(log.select(*key, "seq"), key)
    return keep_by_seq(log, winners)


def fetch_objects(listed: DataFrame, store: DataFrame, key: Sequence[str] = OBJECT_KEY) -> DataFrame:
    """Attach the current stored object to each listed key.

    Listed keys absent from the store are dropped, store objects never listed
    are not returned, repeated listings do not repeat output.
    """
    keys = listed.select(*key).distinct()
    current = latest_seq_per_key(store.select(*key, "seq").join(keys, list(key), "left_semi"), key)
    return keep_by_seq(store, current)


# -- timestamp-tracking listing ------------------------------------------------
#
# State per bucket: the latest emitted last_modified T and the names emitted at
# T. A polled row is emitted when last_modified > T, or equals T and its name
# was not emitted at T. T only grows, so over polls taken in order:
#
# * T before poll k is the running maximum of last_modified over the earlier
#   polls (and the saved state);
# * a row is emitted exactly when its last_modified is at least that T and it
#   is the first listing of that (bucket, name, last_modified) - an earlier
#   listing of the same version was either emitted (and fixed T at that value)
#   or already too old.
#
# That turns the sequential replay into aggregates and joins that run in
# parallel: a per-(bucket, poll) maximum with a running max over the polls,
# and a per-version minimum poll.

STATE_COLUMNS = ("bucket", "t", "name")  # one row per name emitted at T


def track_listing(listing: DataFrame, state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay the timestamp-tracking listing over ``listing``'s polls.

    Returns ``(marked, new_state)``: ``marked`` has one row per distinct
    (poll_id, bucket, name) with ``polled_at``, ``last_modified`` and
    ``emitted``; ``new_state`` has one row (bucket, t, name) per name emitted
    at each bucket's latest T, carrying over buckets without new emissions.
    ``state`` is the state saved by an earlier call; polls in ``listing``
    must all come after the polls it covered.

    The running maximum is a window per bucket over the per-poll maxima,
    one row per poll, so its size follows the number of polls, not of
    listed objects.
    """
    rows = listing.select("poll_id", "polled_at", "bucket", "name", "last_modified").distinct()
    per_poll = rows.groupBy("bucket", "poll_id", "polled_at").agg(F.max("last_modified").alias("_pmax"))
    w = Window.partitionBy("bucket").orderBy("polled_at", "poll_id").rowsBetween(
        Window.unboundedPreceding, -1)
    per_poll = per_poll.withColumn("_tprev", F.max("_pmax").over(w)).drop("_pmax")
    # A version is listed once per poll at most, so its group is small.
    polls = Window.partitionBy("bucket", "name", "last_modified").orderBy("polled_at", "poll_id")
    marked = (rows.withColumn("_nth", F.row_number().over(polls))
              .join(per_poll, ["bucket", "poll_id", "polled_at"]))
    is_first = F.col("_nth") == 1
    if state is not None:
        t0 = state.groupBy("bucket").agg(F.max("t").alias("_t0"))
        names0 = state.where(F.col("name").isNotNull()).select(
            F.col("bucket").alias("_b0"), F.col("t").alias("_t0n"), F.col("name").alias("_n0"),
            F.lit(True).alias("_in0"))
        marked = (marked.join(t0, "bucket", "left")
                  .join(names0, (F.col("bucket") == F.col("_b0"))
                        & (F.col("name") == F.col("_n0"))
                        & (F.col("last_modified") == F.col("_t0n")), "left"))
        t_before = F.greatest(F.col("_tprev"), F.col("_t0"))
        seen_at_t0 = F.coalesce(F.col("_in0"), F.lit(False))
    else:
        t_before = F.col("_tprev")
        seen_at_t0 = F.lit(False)
    emitted = is_first & (t_before.isNull() | (F.col("last_modified") >= t_before)) & ~seen_at_t0
    marked = marked.select("poll_id", "polled_at", "bucket", "name", "last_modified",
                           emitted.alias("emitted"))
    return marked, next_state(marked.where("emitted"), state)


def next_state(emitted: DataFrame, state: DataFrame | None) -> DataFrame:
    """The tracking state after ``emitted`` (bucket, name, last_modified)."""
    emitted = emitted.select("bucket", F.col("last_modified").alias("t"), "name")
    if state is not None:
        emitted = emitted.unionByName(state.select(*STATE_COLUMNS))
    top = emitted.groupBy("bucket").agg(F.max("t").alias("_top"))
    return (emitted.join(top, "bucket").where(F.col("t") == F.col("_top"))
            .select(*STATE_COLUMNS).distinct())
