"""Keyed reductions and merges for the warehouse table.

* ``latest_per_key``: the newest row per key as a ``max(struct(order...,
  row...))`` aggregate. It has a map-side partial step, so a key holding a
  large share of the rows is reduced inside each task before the shuffle.
* ``upsert``: replace every target row of a re-sent key with the source
  row; keep the rest. An anti-join on the key (AQE broadcasts the source keys
  when small, and splits skewed target partitions otherwise) plus a union.
* ``count_copies``: collapse exact repeats, counting them.
* ``classify_changes``: new / unchanged / changed against the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared in turn).

    Rows with equal keys and order must be equal in ``columns`` (exact
    copies) or the choice among them is arbitrary. Returns ``keys`` then
    ``columns`` (default: all other columns, order columns included).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is NULL or absent from source, then every source row.

    All target rows of a re-sent key are removed, however many there were.
    Running it again with the same source gives the same rows. Columns are
    matched by name; the result has the target's column order.

    The anti join needs no distinct keys (repeats cannot change it). With a
    materialized source both join inputs are plain shuffles, so AQE can
    broadcast a small source or split a target partition that a hot key
    makes large.
    """
    columns = target.columns
    kept = target.join(source.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return kept.select(*columns).unionByName(source.select(*columns))


def count_copies(df: DataFrame, columns: Sequence[str] | None = None,
                 alias: str = "n_copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL), with its number of copies."""
    columns = list(columns or df.columns)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(alias))


def classify_changes(batch: DataFrame, target: DataFrame, key: str,
                     columns: Sequence[str]) -> DataFrame:
    """Compare each batch row (one per key) with the target table.

    ``status`` is ``new`` when the target has no row with the key,
    ``unchanged`` when some target row equals the batch row in every column
    (NULL equal to NULL), else ``changed``; ``n_existing`` counts target rows
    with the key. Target rows are first collapsed to distinct rows, so exact
    repeats of one enrollee do not pile up in one task.
    """
    columns = list(columns)
    distinct_rows = target.select(*columns).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_copies"))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}"))
    found = (batch.select(*columns).alias("b")
             .join(distinct_rows.alias("t"), F.col(f"b.{key}") == F.col(f"t.{key}"), "left")
             .select(F.col(f"b.{key}").alias(key), "_copies", same.alias("_same")))
    n_existing = F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint")
    return found.groupBy(key).agg(
        F.when(n_existing == 0, "new").when(F.max("_same"), "unchanged").otherwise("changed").alias("status"),
        n_existing.alias("n_existing"))
