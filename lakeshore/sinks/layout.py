"""Tables laid out so that filters on any of several columns read a part of them.

Sorting by one column helps filters on that column alone. Here rows follow a
space-filling curve through several columns: each value has a place between 0 and 1
by the rows before it, and the bits of a row's places take turns in its sort key. The
table is cut into blocks of near-equal size, one file each. Every block spans few
values of every column, and Parquet keeps the smallest and largest of them, so a
reader skips the blocks that can't have what it looks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.sinks.warehouse import warehouse_replace

LEAST_BLOCKS = 96
ROWS_PER_BLOCK = 1_000_000
BITS = 12


def _with_place(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the place of each row's value, in ``2**BITS`` steps; NULL comes first.

    Values are counted first, so the window runs over distinct values only."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy(F.asc_nulls_first(column))
    total = F.sum("_n").over(Window.partitionBy())
    middle = F.sum("_n").over(upto) - F.col("_n") / 2
    places = counts.select(F.col(column).alias("_value"),
                           F.floor(middle / total * (1 << BITS)).alias(name))
    return df.join(places, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def _interleaved(places: Sequence[str]) -> Column:
    """The places' bits in turns, the highest ones first."""
    key, n = F.lit(0).cast("long"), len(places)
    for bit in range(BITS):
        for i, place in enumerate(places):
            own = F.shiftright(F.col(place), bit).bitwiseAND(F.lit(1))
            key = key + F.shiftleft(own.cast("long"), bit * n + n - 1 - i)
    return key


def write_for_filters(df: DataFrame, root: str, columns: Sequence[str]) -> str:
    """Replace a path table with ``df``, laid out for filters on any of ``columns``.

    The columns hold categories: their distinct values are few next to the rows. At
    most five columns. The number of a row's block is added as ``block``. Returns the
    new version's folder.
    """
    if not 1 <= len(columns) <= 5:
        raise ValueError("a layout serves one to five columns")
    blocks = max(LEAST_BLOCKS, df.count() // ROWS_PER_BLOCK)
    own = df.columns
    places = [f"_place_{i}" for i in range(len(columns))]
    for column, place in zip(columns, places, strict=True):
        df = _with_place(df, column, place)
    # Rows with the same values may be more than a block holds: a hash parts them.
    dealt = df.repartitionByRange(blocks, _interleaved(places), F.xxhash64(*own)).select(*own)
    return warehouse_replace(dealt.withColumn("block", F.spark_partition_id().cast("long")), root)
