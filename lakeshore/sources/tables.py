"""Reading the intake tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Reading through ``spark.read.parquet`` keeps column pruning and
filter pushdown: a report that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
