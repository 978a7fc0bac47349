"""Reading CSV files.

The reader takes the header from each file and, by default, every field as
text: type inference costs a full extra pass over the input and rewrites
values (``007`` becomes 7, a padded number turns its whole column into a
double). Inference stays available for exploration. Quotes inside quoted
fields are doubled, as standard CSV writers do, and a file whose header
names the columns in another order than the schema fails instead of
silently swapping columns.

Quoted fields may hold line breaks, so files are read whole (``multiLine``);
each file is one task and many files are read in parallel. Pass
``multiLine="false"`` for very large files known to have none, which lets
Spark split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             infer: bool = False, **options: str) -> DataFrame:
    """Read CSV files with a header line.

    Every file's header must name exactly the columns of ``schema``, in order
    (``enforceSchema=false``); files that differ fail the read. Without a schema,
    one file's header gives the names, and the types are text unless
    ``infer`` is set. Empty fields are NULL.
    """
    opts = {**DEFAULT_OPTIONS, **options}
    if schema is None:
        schema = spark.read.options(**opts).option("inferSchema", str(bool(infer)).lower()).csv(path).schema
    return spark.read.options(**opts).schema(schema).option("enforceSchema", "false").csv(path)
