"""Input-quality profiles of text columns, computed before cleaning.

Wide tables are unpivoted to ``(column_name, value)`` rows and aggregated
twice: first per (column, value), which a map-side partial step shrinks to
the distinct values, then per column. A hot value (``Male`` in gender) never
reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.text import (
    DECIMAL_PATTERN,
    INT_PATTERN,
    trim_spaces,
    unicode_strip_lower,
)


def melt(df: DataFrame, columns: Sequence[str], name: str = "column_name",
         value: str = "value") -> DataFrame:
    """Unpivot text columns to (column_name, value) rows."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), name, value)


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, blanks, distinct trimmed values, longest raw value.

    Blank means non-NULL and empty after removing outer U+0020 spaces;
    distinct values are compared after that trim, exactly otherwise.
    Lengths count Unicode characters.
    """
    long = melt(df, columns).withColumn("_t", trim_spaces("value"))
    per_value = long.groupBy("column_name", "_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.char_length("value")).alias("_len"))
    found = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(F.col("_t") == "", F.col("_n")).otherwise(0)).cast("bigint").alias("n_blank"),
        F.count("_t").cast("bigint").alias("n_distinct"),
        F.max("_len").cast("int").alias("max_length"))
    # Start from the names: an empty table has columns too.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = ("n_rows", "n_null", "n_blank", "n_distinct")
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "max_length")


def category_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raw values that collapse to one canonical value, with their row counts.

    Canonical = Unicode white space stripped at both ends, then lowercased.
    Only canonical values with two or more distinct raw variants are kept.
    """
    per_variant = (melt(df, columns, value="variant").where(F.col("variant").isNotNull())
                   .groupBy("column_name", "variant").agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("canonical", unicode_strip_lower("variant")))
    # One row per distinct raw value remains, so a window over the variants
    # of each canonical value is small.
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "canonical"))
    return (per_variant.withColumn("_variants", variants).where(F.col("_variants") >= 2)
            .select("column_name", "variant", "canonical", "n"))


def infer_csv_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The type a header-and-inference CSV read would give each text column.

    NULL and empty values are ignored; outer spaces count. ``int`` when every
    value is an integer within 32 bits, ``bigint`` within 64 bits, ``double``
    when every value is a plain decimal number, else ``string``; a column
    with no values is ``string``. One aggregate pass over the unpivoted rows.
    """
    long = melt(df, columns).where(F.col("value").isNotNull() & (F.col("value") != ""))
    is_int_syntax = F.col("value").rlike(INT_PATTERN)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_int_syntax & F.col("value").try_cast("int").isNotNull()).alias("n_int"),
        F.count_if(is_int_syntax & F.col("value").try_cast("bigint").isNotNull()).alias("n_long"),
        F.count_if(F.col("value").rlike(DECIMAL_PATTERN)).alias("n_dec"))
    inferred = (F.when(F.col("n") == 0, "string")
                .when(F.col("n_int") == F.col("n"), "int")
                .when(F.col("n_long") == F.col("n"), "bigint")
                .when(F.col("n_dec") == F.col("n"), "double")
                .otherwise("string"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(stats, "column_name", "left")
            .select("column_name", F.coalesce(inferred, F.lit("string")).alias("inferred_type")))


def value_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys whose (non-NULL) value differs between rows.

    Per key: number of distinct values, min, max, the most frequent value
    (ties to the smaller) and its share of the rows with a value.
    """
    per_value = (df.where(F.col(value).isNotNull()).groupBy(key, value)
                 .agg(F.count(F.lit(1)).alias("_n")))
    top = F.max(F.struct(F.col("_n"), (-F.col(value)).alias("_neg"), F.col(value).alias("_v")))
    return (per_value.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        top.alias("_top"),
        F.sum("_n").alias("_rows"))
        .where(F.col("n_values") >= 2)
        .select(key, "n_values", "min_value", "max_value",
                F.col("_top._v").alias("top_value"),
                (F.col("_top._n") / F.col("_rows")).alias("top_share")))


__all__ = ["category_variants", "column_profile", "infer_csv_types", "melt", "value_conflicts"]
