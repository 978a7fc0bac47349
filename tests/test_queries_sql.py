"""Each query with DuckDB SQL gives the same bag of rows as DuckDB running it.

Run on the smallest tables and on the odd tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from lakeshore.plans import hr_merge
from tests.conftest import assert_same_bag


def test_history_of_warehouse_writes(spark, small_dir):
    history = hr_merge.warehouse_load_history(spark, small_dir)
    assert_same_bag(history.drop("written_at"), hr_merge.WAREHOUSE_LOAD_HISTORY_SQL, small_dir)
    times = [r.written_at for r in history.orderBy("version_no").collect()]
    assert times == sorted(times) and None not in times
