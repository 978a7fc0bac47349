"""Jobs over the five-integer rows (V1..V4, Class) read from the CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.merge import count_copies
from lakeshore.sources.tables import read_table

TABULAR_COLUMNS = ("V1", "V2", "V3", "V4", "Class")

TABULAR_DEDUP_SQL = """
SELECT V1, V2, V3, V4, Class, count(*) AS n_copies FROM tabular_rows GROUP BY ALL
"""

TABULAR_CLASS_SUMMARY_SQL = """
SELECT Class, count(*) AS n_rows, count(DISTINCT (V1, V2, V3, V4, Class)) AS n_distinct,
  avg(V1) AS avg_v1, avg(V2) AS avg_v2, avg(V3) AS avg_v3, avg(V4) AS avg_v4
FROM tabular_rows GROUP BY Class
"""


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tabular_rows")


def tabular_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct five-integer rows with their number of copies."""
    return count_copies(_rows(spark, tables_dir).select(*TABULAR_COLUMNS))


def tabular_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Class: rows, distinct rows and the means of V1 to V4.

    The distinct count runs on the per-row counts of ``tabular_dedup``'s
    aggregate, so repeated rows are collapsed map-side first.
    """
    copies = count_copies(_rows(spark, tables_dir).select(*TABULAR_COLUMNS), alias="_n")
    return copies.groupBy("Class").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        *[(F.sum(F.col(c) * F.col("_n")) / F.sum("_n")).cast("double").alias(f"avg_{c.lower()}")
          for c in ("V1", "V2", "V3", "V4")])


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "tabular_dedup",
    "tabular_class_summary",
)
