"""Query operators over loaded tables: SQL, equality filters, counts, charts.

Filters are plain column predicates, so Catalyst pushes them into the Parquet
scan; counts and chart tables are hash aggregates with a partial
(map-side) step, so only one small row per group and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_query(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None,
              views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL over loaded tables; ``views`` registers DataFrames by name first."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)


def equals_predicate(conditions: Mapping[str, Any]) -> Column:
    """AND of exact ``column = value`` tests; a list or tuple value means IN.

    Comparison is exact: case, spaces and Unicode matter and NULL never
    matches. An empty mapping matches every row.
    """
    pred = F.lit(True)
    for column, value in conditions.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            test = F.col(column).isin(list(value))
        else:
            test = F.col(column) == F.lit(value)
        pred = pred & test
    return pred


def filter_equals(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Rows meeting every equality condition, all columns, repeats kept."""
    missing = [c for c in conditions if c not in df.columns]
    if missing:
        raise ValueError(f"unknown filter columns: {', '.join(missing)}")
    return df.where(equals_predicate(conditions))


def count_rows(df: DataFrame, where: Column | Mapping[str, Any] | None = None,
               alias: str = "n") -> DataFrame:
    """Exactly one row: the number of (matching) rows, 0 when none match."""
    if isinstance(where, Mapping):
        where = equals_predicate(where)
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias(alias))


_METRICS = {
    "count": lambda c: F.count(F.lit(1)) if c == "*" else F.count(c),
    "count_distinct": lambda c: F.count_distinct(c),
    "sum": lambda c: F.sum(c),
    "avg": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def chart_aggregate(df: DataFrame, dims: Sequence[str],
                    metrics: Sequence[tuple[str, str, str]],
                    filters: Mapping[str, Any] | None = None) -> DataFrame:
    """The grouped table behind a chart.

    ``metrics`` are ``(function, column, alias)`` triples with function one
    of count, count_distinct, sum, avg, min, max (``count`` of ``"*"``
    counts rows). NULL dimension values form their own group.
    """
    if filters:
        df = filter_equals(df, filters)
    aggs = []
    for func, column, alias in metrics:
        if func not in _METRICS:
            raise ValueError(f"unknown chart metric {func!r}")
        aggs.append(_METRICS[func](column).alias(alias))
    return df.groupBy(*dims).agg(*aggs)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a repeatable order when ``order_by`` is given.

    Ordering is ascending with NULL last, column by column. ``limit`` after
    ``orderBy`` plans as a top-k (``TakeOrderedAndProject``): each task keeps
    only ``n`` rows, nothing is fully sorted.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def schema_text(df: DataFrame) -> str:
    """The schema as ``printSchema`` shows it, for reports and logs."""
    return df.schema.treeString()
