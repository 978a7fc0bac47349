"""A table laid out for filters on several columns: blocks that a filter can skip."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from lakeshore.sinks.layout import write_for_filters
from tests.conftest import bag


def test_small_and_odd_tables(spark, tmp_dir):
    rows = [(None, "a", 1), (None, None, 1), ("b", "a", None), ("b", "a", None)]
    df = spark.createDataFrame(rows, "x string, y string, z int")
    for table in (df, df.limit(0)):
        path = write_for_filters(table, f"{tmp_dir}/t{table.count()}", ["x", "z"])
        assert bag(spark.read.schema("x string, y string, z int").parquet(path).collect()) == bag(table.collect())
    with pytest.raises(ValueError):
        write_for_filters(df, f"{tmp_dir}/none", [])
