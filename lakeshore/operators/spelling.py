"""Misspelt category values, and the spelling that each most likely stands for.

Two values a few edits apart become equal when each loses a few characters. So every
value is listed under all that is left of it after up to two deletions, and only
values that meet there are compared: no value is compared with all others. The
first ``PREFIX`` characters are enough for that, which bounds the list for long values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import unicode_strip_lower
from lakeshore.operators.profile import melt
from lakeshore.session import checkpoint_root

MOST_EDITS = 2
PREFIX = 12
LEAST_TIMES = 10


def allowed_edits(value: Column) -> Column:
    """How many edits may lie between a value and a misspelling of it."""
    n = F.char_length(value)
    return F.when(n < 4, 0).when(n < 8, 1).otherwise(MOST_EDITS)


def _shorter(value: Column) -> Column:
    """All that is left of ``value`` when it loses one character."""
    n = F.char_length(value)
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(
        F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, n)))).otherwise(F.array())


def deletions(value: Column) -> Column:
    """What is left of the start of ``value`` after up to ``MOST_EDITS`` deletions."""
    level = F.array(F.substring(value, 1, PREFIX))
    found = [level]
    for _ in range(MOST_EDITS):
        level = F.array_distinct(F.flatten(F.transform(level, _shorter)))
        found.append(level)
    return F.array_distinct(F.concat(*found))


def misspelt_values(counts: DataFrame, least_times: int = LEAST_TIMES) -> DataFrame:
    """Values that are probably misspellings of a much more frequent one.

    ``counts`` has a row for each ``column_name`` and ``value`` with its ``n_rows``. A
    value is corrected to one of the same column that has at least ``least_times`` its
    rows and is within the edits that its length allows: the one with the fewest edits,
    then the most rows, then the smallest code points. If that one is corrected too,
    its own correction is proposed. Returns ``column_name, value, n_rows, proposal``.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.select("column_name", "value", "n_rows").checkpoint(eager=True)
    right = (counts.where((allowed_edits(F.col("value")) > 0) & (F.col("n_rows") >= least_times))
             .select("column_name", F.col("value").alias("better"), F.col("n_rows").alias("n_better"),
                     F.explode(deletions(F.col("value"))).alias("left")))
    edits = F.levenshtein("value", "better", MOST_EDITS)
    best = (counts.withColumn("left", F.explode(deletions(F.col("value"))))
            .join(right, ["column_name", "left"])
            .where((F.col("n_better") >= least_times * F.col("n_rows")) & (F.col("value") != F.col("better")))
            .select("column_name", "value", "n_rows", "better", "n_better").distinct()
            .withColumn("edits", edits)
            .where((F.col("edits") >= 0) & (F.col("edits") <= allowed_edits(F.col("better"))))
            .groupBy("column_name", "value", "n_rows")
            .agg(F.min(F.struct("edits", -F.col("n_better"), "better")).alias("best"))
            .select("column_name", "value", "n_rows", F.col("best.better").alias("proposal"))
            .checkpoint(eager=True))
    # Rows grow ``least_times``-fold from one correction to the next, which bounds the
    # length of a chain; each join doubles the steps taken.
    most = counts.agg(F.max("n_rows")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, least_times)))):
        later = best.select("column_name", F.col("value").alias("proposal"), F.col("proposal").alias("later"))
        best = best.join(later, ["column_name", "proposal"], "left").select(
            "column_name", "value", "n_rows", F.coalesce("later", "proposal").alias("proposal"))
    return best


def misspelt_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``misspelt_values`` of text columns. Case and outer white space don't count as
    misspelt: values are compared, and returned, without them. NULLs are left out."""
    counts = (melt(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", unicode_strip_lower("value").alias("value"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return misspelt_values(counts)
