"""Driver-side file system calls through Hadoop's FileSystem API.

Only metadata goes through here (listing folders, checking markers); data is
always read and written by Spark tasks. Going through Hadoop means the same
code works for local folders, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority added)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries of ``path``; empty when absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the data files of a Spark output folder (no ``_``/``.`` files)."""
    return sorted(name for name, is_dir in list_dir(spark, path)
                  if not is_dir and not name.startswith(("_", ".")) and name.endswith(suffix))


def file_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs_and_path(spark, path)
    return int(fs.getFileStatus(p).getLen())


def concat(spark: SparkSession, files: Sequence[str]) -> bool:
    """Join ``files`` into the first of them, if the file system can (HDFS); else False."""
    fs, first = _fs_and_path(spark, files[0])
    if fs.getScheme() != "hdfs":
        return False
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    others = spark.sparkContext._gateway.new_array(path, len(files) - 1)
    for i, name in enumerate(files[1:]):
        others[i] = path(name)
    fs.concat(first, others)
    return True


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (fails if it exists: markers are never rewritten)."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()


def replace_file(spark: SparkSession, new: str, target: str) -> None:
    """Move the file ``new`` to ``target`` in one step, over a file already there."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        jvm.org.apache.hadoop.fs.Path(qualify(spark, new)).toUri(), conf)
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    context.rename(jvm.org.apache.hadoop.fs.Path(qualify(spark, new)),
                   jvm.org.apache.hadoop.fs.Path(qualify(spark, target)), options)


class OwnFolder:
    """A new folder under ``parent`` for one step of a job, gone after the ``with`` block."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.spark, self.path = spark, f"{parent}/_made-{uuid.uuid4().hex}"

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        fs, p = _fs_and_path(self.spark, self.path)
        fs.delete(p, True)
