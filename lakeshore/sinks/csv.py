"""CSV exports that read back unchanged.

Every export to a folder goes to a version folder of its own, as in a warehouse
table, and is the current one when Spark has marked it complete. So a reader sees
one whole export, the last or the new one, whenever a run fails. For loaders that
take a plain file, an export of one file is moved over the last one in one step.

Spark's CSV writer escapes quotes with a backslash and strips outer spaces by
default; standard readers expect doubled quotes. The exports here write
RFC 4180 style CSV: a field holding a comma, quote or line break is quoted,
inner quotes are doubled, outer spaces are kept, NULL is an empty unquoted
field and empty text is ``""``. Floats are written with the shortest text
that parses back to the same 32-bit value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore import fs
from lakeshore.sinks.files import join_files
from lakeshore.sinks.warehouse import current_version_path, next_version_path
from lakeshore.sources.split_csv import split_records

ONE_FILE = "part-00000.csv"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Reading back: an unquoted empty field is NULL and a quoted "" is empty
# text. Spark hands the reader's null marker for unquoted empty fields, so a
# marker no real field can hold keeps the two apart.
_NULL_MARKER = "\u0000␀null␀\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def csv_export(df: DataFrame, path: str, **options: str) -> list[str]:
    """Write ``df`` as the current export of the folder ``path``; returns its files.

    Every task writes its own part file with the header line, so the export
    is as parallel as the data. Earlier exports stay until they are cleared away.
    """
    spark = df.sparkSession
    target = next_version_path(spark, path)
    df.write.mode("errorifexists").options(**{**WRITE_OPTIONS, **options}).csv(target)
    return [f"{target}/{name}" for name in fs.data_files(spark, target, ".csv")]


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str,
                    **options: str) -> DataFrame:
    """Parse the current export of the folder ``path``, or one file, back.

    An export of one file is read by several tasks, wherever its records have line breaks.
    """
    options, current = {**READ_OPTIONS, **options}, current_version_path(spark, path)
    if current:
        return spark.read.schema(schema).options(**options).csv(current)
    single = path if path.endswith(".csv") else f"{path}/{ONE_FILE}"
    _, records = split_records(spark, single)
    fields = F.from_csv("record", spark.createDataFrame([], schema).schema.simpleString(), {**options, "lineSep": "\n"})
    return records.select(fields.alias("fields")).select("fields.*")


def csv_compact(df: DataFrame, path: str, files: int = 1, **options: str) -> list[str]:
    """Export to exactly ``files`` CSV files (default one) with headers.

    One file is always ``<path>/part-00000.csv``, replaced in one step: tasks write
    its parts side by side, in the order of the rows, and ``join_files`` joins them.
    Several files are an export like any other. Fails when there is no data file, or
    when one file is asked for in a folder with exports of several. Returns their
    full paths.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if files > 1:
        return csv_export(df.repartition(files), path, **options)
    spark, target = df.sparkSession, f"{path}/{ONE_FILE}"
    if current_version_path(spark, path):
        raise ValueError(f"{path} holds exports of several files: give this one its own folder")
    with fs.OwnFolder(spark, path) as made:
        options = {**WRITE_OPTIONS, **options}
        # The header line is a file without rows.
        spark.createDataFrame([], df.schema).repartition(1).write.options(**options).csv(made)
        header = fs.data_files(spark, made, ".csv")
        if len(header) != 1:
            raise RuntimeError(f"CSV export to {path} produced {len(header)} header files")
        df.write.mode("append").options(**{**options, "header": "false"}).csv(made)
        rows = [name for name in fs.data_files(spark, made, ".csv") if name not in header]
        join_files(spark, [f"{made}/{name}" for name in [*header, *rows]], target)
    return [target]
