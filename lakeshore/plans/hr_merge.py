"""Keyed HR jobs: latest record per enrollee, merges, change reports, history.

An enrollee can be re-sent in later file versions. These jobs reduce the raw
rows to one record per enrollee, compare it with the warehouse and merge it
in. The reductions are partial aggregates (a hot enrollee is reduced inside
each task before the shuffle); the merge is an anti-join plus a union written
as a new table version, so readers switch atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.clean import HR_CLEAN_COLUMNS, clean_hr
from lakeshore.operators.merge import classify_changes, latest_per_key, upsert
from lakeshore.operators.profile import melt
from lakeshore.operators.ordered import POSITION, number_within_groups
from lakeshore.plans.hr_cleaning import CLEAN_SELECT_SQL, CLEANED_HR_RAW_SQL
from lakeshore.plans.objects import LANDED_HR_ROWS_PARSE_SQL, rejected_hr_files
from lakeshore.session import run_dir
from lakeshore.sinks.warehouse import (
    load_history,
    read_version,
    read_warehouse,
    record_write,
    warehouse_append,
    warehouse_replace,
)
from lakeshore.operators.ingest import stage_replace
from lakeshore.sources.landed import parse_hr_rows
from lakeshore.sources.tables import read_table

META = ("source_file", "source_line", "file_modified")
VERSION_ORDER = ("file_modified", "source_line", "source_file")
TASK_ROWS = 100_000  # rows whose versions a task orders
VALUE_COLUMNS = tuple(c for c in HR_CLEAN_COLUMNS if c != "enrollee_id")

HR_LATEST_PER_ENROLLEE_SQL = f"""
SELECT {CLEAN_SELECT_SQL}, source_file, file_modified FROM ({CLEANED_HR_RAW_SQL})
WHERE c_enrollee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c_enrollee_id
                           ORDER BY file_modified DESC, source_line DESC, source_file DESC) = 1
"""

WAREHOUSE_UPSERT_ENROLLEES_SQL = f"""
WITH s AS ({HR_LATEST_PER_ENROLLEE_SQL})
SELECT {", ".join(HR_CLEAN_COLUMNS)} FROM hr_loaded
WHERE enrollee_id IS NULL OR enrollee_id NOT IN (SELECT enrollee_id FROM s)
UNION ALL
SELECT {", ".join(HR_CLEAN_COLUMNS)} FROM s
"""

BATCH_CHANGE_REPORT_SQL = f"""
WITH s AS ({HR_LATEST_PER_ENROLLEE_SQL}),
e AS (SELECT enrollee_id, count(*) AS n FROM hr_loaded GROUP BY enrollee_id),
u AS (SELECT DISTINCT s.enrollee_id FROM s JOIN hr_loaded t ON
      {" AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in HR_CLEAN_COLUMNS)})
SELECT s.enrollee_id,
  CASE WHEN e.n IS NULL THEN 'new' WHEN u.enrollee_id IS NOT NULL THEN 'unchanged'
       ELSE 'changed' END AS status,
  coalesce(e.n, 0) AS n_existing
FROM s LEFT JOIN e ON e.enrollee_id = s.enrollee_id
LEFT JOIN u ON u.enrollee_id = s.enrollee_id
"""

ENROLLEE_CHANGE_HISTORY_SQL = f"""
WITH c AS (
  SELECT DISTINCT source_file, file_modified, source_line, {CLEAN_SELECT_SQL}
  FROM ({CLEANED_HR_RAW_SQL}) WHERE c_enrollee_id IS NOT NULL),
v AS (
  SELECT *,
    row_number() OVER w AS version_no,
    {", ".join(f"lag({c}) OVER w AS p_{c}" for c in VALUE_COLUMNS)}
  FROM c WINDOW w AS (PARTITION BY enrollee_id ORDER BY file_modified, source_line, source_file))
SELECT enrollee_id, CAST(version_no AS INTEGER) AS version_no, source_file, file_modified,
  source_line,
  CASE WHEN version_no = 1 THEN []::VARCHAR[] ELSE list_filter([
    {", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in VALUE_COLUMNS)}
  ], lambda x: x IS NOT NULL) END AS changed_columns
FROM v
"""

ENROLLEE_FIELD_DRIFT_SQL = f"""
WITH h AS ({ENROLLEE_CHANGE_HISTORY_SQL}),
t AS (SELECT count(*) AS n FROM h WHERE version_no > 1),
c AS (SELECT enrollee_id, unnest(changed_columns) AS column_name FROM h)
SELECT column_name, count(*) AS n_changes, count(DISTINCT enrollee_id) AS n_enrollees,
  count(*) / (SELECT n FROM t) AS change_rate
FROM c GROUP BY column_name
"""

# Staged HR rows, cleaned, latest per enrollee by (seq, line_no), merged into hr_loaded.
HR_WAREHOUSE_REFRESH_SQL = f"""
WITH hr_raw AS ({LANDED_HR_ROWS_PARSE_SQL}),
c AS ({CLEANED_HR_RAW_SQL}),
s AS (
  SELECT {CLEAN_SELECT_SQL} FROM c WHERE c_enrollee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c_enrollee_id ORDER BY seq DESC, line_no DESC) = 1)
SELECT {", ".join(HR_CLEAN_COLUMNS)} FROM hr_loaded
WHERE enrollee_id IS NULL OR enrollee_id NOT IN (SELECT enrollee_id FROM s)
UNION ALL
SELECT {", ".join(HR_CLEAN_COLUMNS)} FROM s
"""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hr_raw")


def latest_enrollees(raw: DataFrame) -> DataFrame:
    """One cleaned row per enrollee id: the latest by file time, line, file name.

    Rows whose cleaned id is NULL are dropped. Returns the thirteen cleaned
    columns plus ``source_file`` and ``file_modified``.
    """
    cleaned = clean_hr(raw, keep=META).where(F.col("enrollee_id").isNotNull())
    latest = latest_per_key(cleaned, ["enrollee_id"], list(VERSION_ORDER),
                            columns=[*VALUE_COLUMNS, "source_file", "file_modified",
                                     "source_line"])
    return latest.select(*HR_CLEAN_COLUMNS, "source_file", "file_modified")


def hr_latest_per_enrollee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest cleaned version of every enrollee in the raw rows."""
    return latest_enrollees(_raw(spark, tables_dir))


def merge_into(target: DataFrame, source: DataFrame, table: str,
               key: str = "enrollee_id") -> DataFrame:
    """Write ``target`` with ``source`` merged in as a new version of the path
    table ``table``; returns the new contents.

    Replaces every row of a re-sent key, keeps all other rows. Readers of
    ``table`` switch to the new version only when the write has committed;
    a failure leaves the table as it was. The merge rewrites the table
    (copy on write), in parallel and without a full sort.
    """
    spark = source.sparkSession
    # Materialize the source once: it is read twice (keys and rows), and the
    # lineage stops here if an executor is lost during the rewrite.
    staged = f"{run_dir(spark, 'merge_source')}/source"
    source.select(*target.columns).write.parquet(staged)
    merged = upsert(target, spark.read.parquet(staged), key)
    path = warehouse_replace(merged, table)
    return read_version(spark, path, target.schema, order=target.columns)


def merge_into_warehouse(source: DataFrame, warehouse: str, key: str = "enrollee_id") -> DataFrame:
    """Merge ``source`` rows into the current version of the path table ``warehouse``."""
    return merge_into(read_warehouse(source.sparkSession, warehouse), source, warehouse, key)


def _hr_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hr_loaded").select(*HR_CLEAN_COLUMNS)


def warehouse_upsert_enrollees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hr_loaded with every re-sent enrollee replaced by its latest raw record,
    written as a new warehouse table version."""
    table = f"{run_dir(spark, 'warehouse_upsert_enrollees')}/warehouse"
    source = latest_enrollees(_raw(spark, tables_dir)).select(*HR_CLEAN_COLUMNS)
    return merge_into(_hr_loaded(spark, tables_dir), source, table)


# Versions one to three of the table that warehouse_load_history writes.
WAREHOUSE_LOAD_HISTORY_SQL = f"""
WITH c AS ({CLEANED_HR_RAW_SQL}),
ids AS (SELECT DISTINCT c_enrollee_id AS id FROM c WHERE c_enrollee_id IS NOT NULL),
n AS (SELECT (SELECT count(*) FROM hr_loaded) AS loaded, (SELECT count(*) FROM hr_raw) AS raw,
  (SELECT count(*) FROM ids) AS added,
  (SELECT count(*) FROM hr_loaded WHERE enrollee_id IN (SELECT id FROM ids))
    + (SELECT count(*) FROM c WHERE c_enrollee_id IS NOT NULL) AS removed)
SELECT CAST(1 AS BIGINT) AS version_no, 'load' AS operation, loaded AS rows_added,
  CAST(0 AS BIGINT) AS rows_removed, loaded AS n_rows FROM n
UNION ALL SELECT 2, 'load', raw, 0, loaded + raw FROM n
UNION ALL SELECT 3, 'merge', added, removed, loaded + raw + added - removed FROM n
"""


def warehouse_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each version of a warehouse table was written and what it changed:
    the loaded rows, the cleaned raw rows, then a merge of the latest records."""
    table = f"{run_dir(spark, 'warehouse_load_history')}/warehouse"
    for rows in (_hr_loaded(spark, tables_dir), clean_hr(_raw(spark, tables_dir))):
        warehouse_append(rows, table)
        record_write(spark, table, "load")
    source = latest_enrollees(_raw(spark, tables_dir)).select(*HR_CLEAN_COLUMNS)
    merge_into_warehouse(source, table)
    record_write(spark, table, "merge", rows_added=source.count())
    return load_history(spark, table)


NEW_CATEGORY_COLUMNS = ("city", "gender", "enrolled_university", "education_level", "major_discipline",
                        "experience", "company_size", "company_type", "last_new_job")

NEW_CATEGORY_VALUES_SQL = (
    f"WITH c AS ({CLEANED_HR_RAW_SQL}) SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, c_{c} AS value, count(*) AS n_rows FROM c "
        f"WHERE c_{c} IS NOT NULL AND c_{c} NOT IN (SELECT {c} FROM hr_loaded WHERE {c} IS NOT NULL) "
        "GROUP BY 2" for c in NEW_CATEGORY_COLUMNS) + ")")


def new_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values of the cleaned batch that the warehouse doesn't have yet
    in the same column, with their rows in the batch."""
    batch = melt(clean_hr(_raw(spark, tables_dir)), NEW_CATEGORY_COLUMNS).where("value is not null")
    known = melt(_hr_loaded(spark, tables_dir), NEW_CATEGORY_COLUMNS).distinct()
    found = batch.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return found.join(known, ["column_name", "value"], "left_anti")


def batch_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """new / unchanged / changed for every enrollee of the batch, against hr_loaded."""
    batch = latest_enrollees(_raw(spark, tables_dir)).select(*HR_CLEAN_COLUMNS)
    target = read_table(spark, tables_dir, "hr_loaded").select(*HR_CLEAN_COLUMNS)
    return classify_changes(batch, target, "enrollee_id", HR_CLEAN_COLUMNS)


def change_history(raw: DataFrame) -> DataFrame:
    """Every version of each enrollee in order, naming the columns that changed."""
    # More rows get more tasks, so that none holds more than now.
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, 1 + raw.count() // TASK_ROWS)
    versions = (clean_hr(raw, keep=META).where(F.col("enrollee_id").isNotNull())
                .repartition(tasks, *META).distinct())
    numbered = number_within_groups(versions, ["enrollee_id"], list(VERSION_ORDER),
                                    previous=list(VALUE_COLUMNS), by="range", tasks=tasks)
    changed = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in VALUE_COLUMNS]),
        lambda x: x.isNotNull())
    return numbered.select(
        "enrollee_id", F.col(POSITION).cast("int").alias("version_no"), "source_file",
        "file_modified", "source_line",
        F.when(F.col(POSITION) == 1, F.array().cast("array<string>")).otherwise(changed)
        .alias("changed_columns"))


def enrollee_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every enrollee across staged files, with changed columns."""
    return change_history(_raw(spark, tables_dir))


def enrollee_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each cleaned field changes between an enrollee's versions.

    Per column that ever changed: the number of version-to-version changes,
    the enrollees affected, and the changes as a share of all re-sent
    versions. Unstable source fields show up at the top.
    """
    history = change_history(_raw(spark, tables_dir))
    # Every re-sent version also counts under an empty name, for the rate.
    names = F.when(F.col("version_no") > 1, F.array_append("changed_columns", F.lit("")))
    changes = history.select("enrollee_id", F.explode(names).alias("column_name"))
    counted = changes.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_distinct("enrollee_id").alias("n_enrollees"))
    resent = F.max(F.when(F.col("column_name") == "", F.col("n_changes"))).over(Window.partitionBy())
    return counted.withColumn("change_rate", F.col("n_changes") / resent).where("column_name != ''")


def staged_latest_enrollees(objects: DataFrame) -> DataFrame:
    """Latest cleaned record per enrollee from the staged HR files.

    Staging keeps the newest upload per (bucket, name); its HR files are
    parsed, cleaned, and reduced to the row with the greatest (seq, line_no)
    per enrollee id.
    """
    return latest_from_staged(stage_replace(objects))


def latest_from_staged(staged: DataFrame) -> DataFrame:
    """As ``staged_latest_enrollees``, for objects already staged."""
    rows = parse_hr_rows(staged)
    cleaned = clean_hr(rows, keep=("seq", "line_no")).where(F.col("enrollee_id").isNotNull())
    latest = latest_per_key(cleaned, ["enrollee_id"], ["seq", "line_no"],
                            columns=[*VALUE_COLUMNS, "seq", "line_no"])
    return latest.select(*HR_CLEAN_COLUMNS)


def hr_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest staged enrollee records into hr_loaded, as a new
    warehouse table version.

    Staged files lacking an HR column are skipped and recorded in the run
    folder's ``rejected_files``.
    """
    run = run_dir(spark, "hr_warehouse_refresh")
    staged = stage_replace(read_table(spark, tables_dir, "landed_objects"))
    rejected_hr_files(staged).write.parquet(f"{run}/rejected_files")
    return merge_into(_hr_loaded(spark, tables_dir), latest_from_staged(staged),
                      f"{run}/warehouse")


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "hr_latest_per_enrollee",
    "warehouse_upsert_enrollees",
    "batch_change_report",
    "enrollee_change_history",
    "hr_warehouse_refresh",
    "enrollee_field_drift",
    "warehouse_load_history",
    "new_category_values",
)
