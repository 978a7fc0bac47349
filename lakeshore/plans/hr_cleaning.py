"""Jobs over the raw HR rows: the cleaning steps, the load, and input checks.

``hr_raw`` holds the rows as a CSV reader returns them: twelve text columns
plus the file they came from (``source_file``, ``source_line``,
``file_modified``). Every job here is a projection or an aggregate over it;
the cleaning itself never shuffles.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the tests compare both engines.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import fs
from lakeshore.functions.text import parse_float, parse_int, trim_blanks, trim_spaces
from lakeshore.operators import clean
from lakeshore.operators.clean import HR_CLEAN_COLUMNS, HR_COLUMNS, HR_DEFAULTS, clean_hr
from lakeshore.operators.dependencies import column_dependencies
from lakeshore.operators.profile import category_variants, column_profile, infer_csv_types
from lakeshore.operators.query import count_rows as count_rows_op
from lakeshore.operators.query import schema_text
from lakeshore.operators.spelling import misspelt_categories as misspelt
from lakeshore.session import run_dir, setting
from lakeshore.sinks.csv import csv_compact
from lakeshore.sinks.files import deal_out, with_content
from lakeshore.sinks.warehouse import read_warehouse, warehouse_append
from lakeshore.sources.csv import csv_scan
from lakeshore.sources.split_csv import csv_scan_split
from lakeshore.sources.landed import has_all_columns, parse_hr_rows, with_header
from lakeshore.sources.tables import read_table

log = logging.getLogger(__name__)

META = ("source_file", "source_line", "file_modified")

# -- the same results in DuckDB SQL ---------------------------------------------------

# hr_raw with the thirteen cleaned columns (prefixed c_) next to the raw ones.
CLEANED_HR_RAW_SQL = r"""
SELECT r.*,
  CASE WHEN regexp_full_match(trim(enrollee_id, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(enrollee_id, ' ') AS INTEGER) END AS c_enrollee_id,
  trim(city, ' ') AS c_city,
  CASE WHEN regexp_full_match(trim(city_development_index, ' '),
                              '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(city_development_index, ' ') AS FLOAT) END AS c_city_development_index,
  coalesce(trim(gender, ' '), 'Unknown') AS c_gender,
  coalesce(trim(enrolled_university, ' '), 'no_info') AS c_enrolled_university,
  coalesce(trim(education_level, ' '), 'Unknown') AS c_education_level,
  coalesce(trim(major_discipline, ' '), 'Unknown') AS c_major_discipline,
  coalesce(trim(experience, ' '), '0') AS c_experience,
  coalesce(trim(company_size, ' '), 'Unknown') AS c_company_size,
  coalesce(trim(company_type, ' '), 'Unknown') AS c_company_type,
  coalesce(trim(last_new_job, ' '), 'never') AS c_last_new_job,
  CASE WHEN regexp_full_match(trim(training_hours, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(training_hours, ' ') AS INTEGER) END AS c_training_hours,
  TRY_CAST(NULLIF(regexp_extract(coalesce(trim(experience, ' '), '0'), '[0-9]+', 0), '')
           AS INTEGER) AS c_experience_num
FROM hr_raw r
"""

CLEAN_SELECT_SQL = ", ".join(f"c_{c} AS {c}" for c in HR_CLEAN_COLUMNS)

HR_CSV_ETL_LOAD_SQL = f"SELECT {CLEAN_SELECT_SQL} FROM ({CLEANED_HR_RAW_SQL})"

TRIM_ALL_COLUMNS_SQL = ("SELECT " + ", ".join(f"trim({c}, ' ') AS {c}" for c in HR_COLUMNS)
                        + ", source_file, source_line, file_modified FROM hr_raw")

FILL_DEFAULTS_SQL = ("SELECT " + ", ".join(
    f"coalesce({c}, '{HR_DEFAULTS[c]}') AS {c}" if c in HR_DEFAULTS else c for c in HR_COLUMNS)
    + ", source_file, source_line, file_modified FROM hr_raw")

EXTRACT_FIRST_INT_SQL = r"""
SELECT source_file, source_line, file_modified, experience,
       TRY_CAST(NULLIF(regexp_extract(experience, '[0-9]+', 0), '') AS INTEGER) AS experience_num
FROM hr_raw
"""

CAST_INT_COLUMNS_SQL = r"""
SELECT source_file, source_line, file_modified,
  CASE WHEN regexp_full_match(trim(enrollee_id, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(enrollee_id, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS enrollee_id,
  CASE WHEN regexp_full_match(trim(training_hours, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(training_hours, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS training_hours
FROM hr_raw
"""

CAST_FLOAT_COLUMNS_SQL = r"""
SELECT source_file, source_line, file_modified, city,
  CASE WHEN regexp_full_match(trim(city_development_index, ' ' || chr(9) || chr(10) || chr(13)),
                              '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(city_development_index, ' ' || chr(9) || chr(10) || chr(13)) AS FLOAT)
  END AS city_development_index
FROM hr_raw
"""

COUNT_ROWS_SQL = "SELECT count(*) AS n FROM hr_raw"

RAW_VS_CLEAN_PREDICATE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE gender = 'Female' AND education_level = 'Phd') AS raw_count,
       count(*) FILTER (WHERE c_gender = 'Female' AND c_education_level = 'Phd') AS clean_count
FROM ({CLEANED_HR_RAW_SQL})
"""

HR_LOAD_IDEMPOTENT_SQL = f"""
SELECT DISTINCT source_file, source_line, file_modified, {CLEAN_SELECT_SQL}
FROM ({CLEANED_HR_RAW_SQL})
"""

LOAD_RECONCILIATION_SQL = f"""
SELECT source_file, file_modified,
  count(*) AS rows_read,
  count(DISTINCT source_line) AS distinct_lines,
  count(*) FILTER (WHERE c_enrollee_id IS NULL) AS null_ids,
  count(*) FILTER (WHERE (trim(training_hours, ' ') <> '' AND c_training_hours IS NULL)
                      OR (trim(city_development_index, ' ') <> '' AND c_city_development_index IS NULL))
    AS lost_values,
  min(source_line) AS first_line,
  max(source_line) AS last_line
FROM ({CLEANED_HR_RAW_SQL})
GROUP BY source_file, file_modified
"""

HR_REJECT_QUARANTINE_SQL = f"""
WITH c AS ({CLEANED_HR_RAW_SQL})
SELECT source_file, source_line, file_modified, 'enrollee_id' AS column_name,
       CASE WHEN enrollee_id IS NULL OR trim(enrollee_id, ' ') = '' THEN 'missing'
            ELSE 'unparsable' END AS reason, enrollee_id AS raw_value
FROM c WHERE c_enrollee_id IS NULL
UNION ALL
SELECT source_file, source_line, file_modified, 'training_hours', 'unparsable', training_hours
FROM c WHERE trim(training_hours, ' ') <> '' AND c_training_hours IS NULL
UNION ALL
SELECT source_file, source_line, file_modified, 'city_development_index', 'unparsable',
       city_development_index
FROM c WHERE trim(city_development_index, ' ') <> '' AND c_city_development_index IS NULL
UNION ALL
SELECT source_file, source_line, file_modified, 'experience', 'unparsable', experience
FROM c WHERE experience IS NOT NULL AND NOT regexp_matches(experience, '[0-9]')
"""

HR_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(*) FILTER (WHERE trim({c}, ' ') = '') AS n_blank, "
    f"count(DISTINCT trim({c}, ' ')) AS n_distinct, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM hr_raw"
    for c in HR_COLUMNS)

CSV_TYPE_INFERENCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CASE
      WHEN count(*) = 0 THEN 'string'
      WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'int'
      WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
      WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
      ELSE 'string' END AS inferred_type
    FROM (SELECT {c} AS v FROM hr_raw WHERE {c} IS NOT NULL AND {c} <> '')"""
    for c in HR_COLUMNS)

QUARANTINE_SUMMARY_BY_FILE_SQL = f"""
SELECT source_file, file_modified, column_name, reason, count(*) AS n_values,
  count(DISTINCT raw_value) AS n_distinct_values
FROM ({HR_REJECT_QUARANTINE_SQL}) GROUP BY ALL
"""

# Unicode white space as the report strips it (the White_Space property).
_UNICODE_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"

CATEGORY_VARIANT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT column_name, variant, canonical, n FROM (
      SELECT '{c}' AS column_name, {c} AS variant,
        lower(regexp_replace({c}, '^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$', '', 'g')) AS canonical,
        count(*) AS n
      FROM hr_raw WHERE {c} IS NOT NULL GROUP BY {c})
    QUALIFY count(*) OVER (PARTITION BY canonical) >= 2"""
    for c in ("gender", "enrolled_university", "education_level", "major_discipline",
              "company_size", "company_type", "last_new_job"))

# -- the cleaning steps one by one ---------------------------------------------


def _hr_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hr_raw")


def trim_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows with outer U+0020 spaces stripped from the twelve CSV columns."""
    return clean.trim_all(_hr_raw(spark, tables_dir), HR_COLUMNS)


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows with NULL replaced by the eight fixed defaults."""
    return clean.fill_defaults(_hr_raw(spark, tables_dir), HR_DEFAULTS)


def extract_first_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experience text with its first run of digits as ``experience_num``."""
    raw = _hr_raw(spark, tables_dir).select(*META, "experience")
    return clean.extract_first_int(raw, "experience", "experience_num", on_error="null")


def cast_int_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollee id and training hours as 32-bit ints; outer blanks tolerated."""
    raw = _hr_raw(spark, tables_dir)
    return raw.select(*META, *[parse_int(trim_blanks(c)).alias(c)
                               for c in ("enrollee_id", "training_hours")])


def cast_float_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City development index as a 32-bit float; outer blanks tolerated."""
    raw = _hr_raw(spark, tables_dir)
    return raw.select(*META, "city",
                      parse_float(trim_blanks("city_development_index")).alias(
                          "city_development_index"))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows read from the staged HR input (one row, 0 when empty)."""
    return count_rows_op(_hr_raw(spark, tables_dir).select(), alias="n")


# -- the load ------------------------------------------------------------------


def run_hr_load(spark: SparkSession, source: DataFrame | str, warehouse: str | None,
                export: str | None, work: str) -> DataFrame:
    """Read, clean, export one CSV file, append to the warehouse.

    ``source`` is a folder of staged CSV files (read with headers, all text)
    or a DataFrame already read. An input lacking one of the twelve HR
    columns is rejected before anything is written. The cleaned batch is
    written once to ``work`` (one pass over the input, which also cuts the
    lineage); the warehouse append and the export both read that batch.
    Any read, write or export error propagates: a failed load is never
    reported as a success. Without ``warehouse`` nothing is appended. Returns the
    cleaned batch.
    """
    raw = csv_scan(spark, source) if isinstance(source, str) else source
    clean.require_columns(raw, HR_COLUMNS, "HR input")
    raw = raw.select(*HR_COLUMNS)
    log.info("HR input schema:\n%s", schema_text(raw))
    log.info("HR input, first rows: %s", raw.limit(5).collect())
    from pyspark.sql import Observation

    seen = Observation("hr_load")
    cleaned = clean_hr(raw.observe(seen, F.count(F.lit(1)).alias("rows")))
    batch_path = f"{work}/batch"
    cleaned.write.mode("errorifexists").parquet(batch_path)
    log.info("HR rows read: %s", seen.get.get("rows"))
    batch = spark.read.parquet(batch_path)
    log.info("Cleaned schema:\n%s", schema_text(batch))
    log.info("Cleaned, first rows: %s", batch.limit(5).collect())
    if export:
        csv_compact(batch, export, files=1)
    # Last, so that a run that fails before can be started again as it is.
    if warehouse:
        warehouse_append(batch, warehouse)
    return batch


def hr_file_objects(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """CSV files at ``paths`` as objects for ``load_hr_files``; tasks read them."""
    files = spark.createDataFrame([(i, "", p) for i, p in enumerate(paths)],
                                  "seq bigint, bucket string, name string")
    return with_content(deal_out(files, "seq"), "name")


def load_hr_files(objects: DataFrame, warehouse: str, export: str | None, quarantine: str,
                  work: str) -> DataFrame:
    """Load HR CSV files into a warehouse table and report on each file.

    ``objects`` has ``seq, bucket, name, content``, a row for each file.
    Files are parsed by their own headers; one that lacks a column is rejected
    and doesn't stop the others. Rows are written once to ``work``. The cleaned rows
    are exported as one CSV file, bad values written to a load of their own in
    ``quarantine``, and the cleaned rows appended last: if anything fails before, the
    warehouse is as it was, and the bad values don't count until the rows do (see
    ``read_loads``). Returns ``bucket, name, status, n_rows, n_bad``.
    """
    spark = objects.sparkSession
    file = ("seq", "bucket", "name")
    objects = objects.select("seq", "bucket", "name", "content")
    parse_hr_rows(objects).write.mode("errorifexists").parquet(f"{work}/parsed")
    raw = spark.read.parquet(f"{work}/parsed")
    batch = run_hr_load(spark, raw, None, export, work)
    load = _new_load(spark, quarantine)
    quarantine_records(raw, keep=(*file, "line_no")).write.parquet(f"{load}/records")
    warehouse_append(batch, warehouse)
    fs.touch(spark, f"{load}/{_DONE}")
    rows = raw.groupBy(*file).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = quarantine_records(raw, keep=file).groupBy(*file).agg(F.count(F.lit(1)).alias("n_bad"))
    named = with_header(objects.select(*file, "content"))
    loaded = F.when(has_all_columns(), "loaded").otherwise("rejected")
    return (named.select(*file, loaded.alias("status"))
            .join(rows, list(file), "left").join(bad, list(file), "left")
            .select("bucket", "name", "status", *[F.coalesce(c, F.lit(0)).alias(c)
                                                  for c in ("n_rows", "n_bad")]))


def load_large_csv(spark: SparkSession, path: str, warehouse: str) -> None:
    """Append the cleaned rows of one HR CSV file to a warehouse table.

    All tasks of the cluster share the file, whatever its size and wherever its
    quoted fields hold line breaks. The table has ``line_no`` besides the cleaned
    columns: the line on which the row's record begins. Columns follow the header's
    names; a file that lacks one is rejected before anything is written.
    """
    # Else a file of a few megabytes would be one task.
    with setting(spark, "spark.sql.files.openCostInBytes", "65536"):
        raw = csv_scan_split(spark, path)
        clean.require_columns(raw, HR_COLUMNS, "HR input")
        warehouse_append(clean_hr(raw.select("line_no", *HR_COLUMNS), keep=["line_no"]), warehouse)


def hr_csv_etl_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the staged HR rows and append them to a new warehouse table.

    Returns the warehouse table's rows after the load.
    """
    work = run_dir(spark, "hr_csv_etl_load")
    warehouse = f"{work}/warehouse"
    run_hr_load(spark, _hr_raw(spark, tables_dir), warehouse, f"{work}/export", work)
    return read_warehouse(spark, warehouse)


def hr_load_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged HR rows keyed by (file, modification time, line), twice.

    The second run finds every file version already loaded and adds
    nothing. Returns the loaded table.
    """
    table = f"{run_dir(spark, 'hr_load_idempotent')}/records"
    raw = _hr_raw(spark, tables_dir)
    load_file_versions(raw, table)
    load_file_versions(raw, table)
    return read_loads(spark, table)


_LOAD, _DONE = "load-", "_LOADED"


def read_loads(spark: SparkSession, table: str, part: str = "records") -> DataFrame | None:
    """The ``records`` of all finished loads of ``table``, or the file ``versions``
    they loaded; None before the first."""
    done = [f"{table}/{name}/{part}" for name, is_dir in fs.list_dir(spark, table)
            if is_dir and name.startswith(_LOAD) and fs.exists(spark, f"{table}/{name}/{_DONE}")]
    return spark.read.parquet(*sorted(done)) if done else None


def _new_load(spark: SparkSession, table: str) -> str:
    """The folder for the next load of ``table``."""
    numbers = [int(name[len(_LOAD):]) for name, _ in fs.list_dir(spark, table) if name.startswith(_LOAD)]
    return f"{table}/{_LOAD}{max(numbers, default=0) + 1:06d}"


def load_file_versions(raw: DataFrame, table: str) -> DataFrame:
    """Add the cleaned records of file versions not yet in ``table``.

    A load writes its records and its file versions to a folder of its own
    and marks it when both are complete. Only marked loads are read, so one
    that broke off counts for nothing and its rerun loads everything again.
    Copies of one (file, time, line) collapse to one record. Returns the new
    records.
    """
    spark = raw.sparkSession
    records, versions = load_new_file_versions(raw, read_loads(spark, table, "versions"))
    folder = _new_load(spark, table)
    records.write.parquet(f"{folder}/records")
    versions.withColumn("loaded_at", F.current_timestamp()).write.parquet(f"{folder}/versions")
    fs.touch(spark, f"{folder}/{_DONE}")
    return spark.read.parquet(f"{folder}/records")


def load_new_file_versions(raw: DataFrame, loaded_versions: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Rows of file versions not loaded before, cleaned and de-duplicated.

    ``loaded_versions`` holds (source_file, file_modified) of earlier loads.
    Returns the new records and the new file versions. The anti-join is on
    the small version table (broadcast by AQE).
    """
    versions = raw.select("source_file", "file_modified").distinct()
    if loaded_versions is not None:
        loaded_versions = loaded_versions.select("source_file", "file_modified")
        raw = raw.join(loaded_versions, ["source_file", "file_modified"], "left_anti")
        versions = versions.join(loaded_versions, ["source_file", "file_modified"], "left_anti")
    return clean_hr(raw, keep=META).distinct(), versions


def hr_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per raw value that cannot be converted, with the reason,
    written to its own quarantine table and read back."""
    table = f"{run_dir(spark, 'hr_reject_quarantine')}/quarantine"
    warehouse_append(quarantine_records(_hr_raw(spark, tables_dir)), table)
    return read_warehouse(spark, table)


def quarantine_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad values per staged file version, column and reason, to send back to
    the file's sender: how many, and how many distinct raw values."""
    bad = quarantine_records(_hr_raw(spark, tables_dir))
    return bad.groupBy("source_file", "file_modified", "column_name", "reason").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_distinct("raw_value").alias("n_distinct_values"))


def quarantine_records(raw: DataFrame, keep: Sequence[str] = META) -> DataFrame:
    """Bad fields of raw HR rows as (keep..., column_name, reason, raw_value).

    Built as an array of candidate records per row and exploded, so it is a
    single pass; the good fields of the same rows still load (they convert
    to values, the bad ones to NULL).
    """
    t = {c: trim_spaces(c) for c in ("enrollee_id", "training_hours", "city_development_index")}
    checks = [
        ("enrollee_id",
         F.when(t["enrollee_id"].isNull() | (t["enrollee_id"] == ""), F.lit("missing"))
          .when(parse_int(t["enrollee_id"]).isNull(), F.lit("unparsable"))),
        ("training_hours",
         F.when((t["training_hours"] != "") & parse_int(t["training_hours"]).isNull(),
                F.lit("unparsable"))),
        ("city_development_index",
         F.when((t["city_development_index"] != "")
                & parse_float(t["city_development_index"]).isNull(), F.lit("unparsable"))),
        ("experience",
         F.when(F.col("experience").isNotNull() & ~F.col("experience").rlike("[0-9]"),
                F.lit("unparsable"))),
    ]
    records = F.array(*[F.struct(F.lit(name).alias("column_name"), reason.alias("reason"),
                                 F.col(name).alias("raw_value")) for name, reason in checks])
    return (raw.select(*keep, F.explode(records).alias("r"))
            .where(F.col("r.reason").isNotNull())
            .select(*keep, "r.column_name", "r.reason", "r.raw_value"))


# -- input checks ----------------------------------------------------------------


def raw_vs_clean_predicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Women with a PhD counted on raw text and on cleaned text (one row)."""
    raw = _hr_raw(spark, tables_dir)
    filled = {c: F.coalesce(trim_spaces(c), F.lit(HR_DEFAULTS[c]))
              for c in ("gender", "education_level")}
    return raw.agg(
        F.count_if((F.col("gender") == "Female") & (F.col("education_level") == "Phd"))
        .alias("raw_count"),
        F.count_if((filled["gender"] == "Female") & (filled["education_level"] == "Phd"))
        .alias("clean_count"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file version: rows read, distinct lines, ids and numbers lost."""
    raw = _hr_raw(spark, tables_dir)
    th, cdi = trim_spaces("training_hours"), trim_spaces("city_development_index")
    lost = (((th != "") & parse_int(th).isNull())
            | ((cdi != "") & parse_float(cdi).isNull()))
    return raw.groupBy("source_file", "file_modified").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("source_line").alias("distinct_lines"),
        F.count_if(parse_int(trim_spaces("enrollee_id")).isNull()).alias("null_ids"),
        F.count_if(lost).alias("lost_values"),
        F.min("source_line").alias("first_line"),
        F.max("source_line").alias("last_line"))


def hr_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of each raw column."""
    return column_profile(_hr_raw(spark, tables_dir), HR_COLUMNS)


CATEGORY_COLUMNS = ("gender", "enrolled_university", "education_level", "major_discipline",
                    "company_size", "company_type", "last_new_job")


def category_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values differing only in case or outer white space."""
    return category_variants(_hr_raw(spark, tables_dir), CATEGORY_COLUMNS)


SPELT_COLUMNS = ("gender", "enrolled_university", "education_level", "major_discipline", "company_type")


def misspelt_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probable misspellings among the category values, with the spelling they stand for."""
    return misspelt(_hr_raw(spark, tables_dir), SPELT_COLUMNS)


def hr_column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that determine others in the cleaned HR rows, apart from 5 % of exceptions."""
    rows = _hr_raw(spark, tables_dir).dropDuplicates(META)
    # Each step shuffles the rows several times: its files go when it is done.
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return column_dependencies(clean_hr(rows), HR_COLUMNS)


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type a CSV reader's inference would give each raw column."""
    return infer_csv_types(_hr_raw(spark, tables_dir), HR_COLUMNS)


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "hr_csv_etl_load",
    "count_rows",
    "trim_all_columns",
    "fill_defaults",
    "extract_first_int",
    "cast_int_columns",
    "cast_float_columns",
    "csv_type_inference",
    "hr_column_profile",
    "hr_column_dependencies",
    "category_variant_report",
    "misspelt_categories",
    "raw_vs_clean_predicate_counts",
    "load_reconciliation",
    "hr_reject_quarantine",
    "hr_load_idempotent",
    "quarantine_summary_by_file",
)
