"""Jobs over the landing log of the object store.

``landed_objects`` has one row per stored upload: ``seq`` (arrival order),
``bucket``, ``name``, ``size``, ``modified`` and ``content``. Reports read
metadata columns only (the scan's ReadSchema leaves ``content`` out); jobs
that need bytes attach them last, by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import fs
from lakeshore.functions.time import utc_date
from lakeshore.operators.chunks import new_bytes
from lakeshore.operators import ingest
from lakeshore.operators.ordered import POSITION, number_within_groups
from lakeshore.session import run_dir
from lakeshore.sinks.files import put_files, with_content
from lakeshore.operators.clean import HR_COLUMNS
from lakeshore.sources.landed import check_headers, parse_hr_rows, parse_integer_rows
from lakeshore.sources.tables import read_table

# The fixed name of the input file the load job reads.
FIXED_INPUT_NAME = "hr_upload.csv"

# Header of the five-integer CSV files.
TABULAR_COLUMNS = ("V1", "V2", "V3", "V4", "Class")

AUDIT_ATTRIBUTES_SQL = """
SELECT seq, 'bucket' AS attribute, bucket AS value FROM landed_objects
UNION ALL SELECT seq, 'name', name FROM landed_objects
UNION ALL SELECT seq, 'size', CAST(size AS VARCHAR) FROM landed_objects
UNION ALL SELECT seq, 'modified', CAST(epoch_ms(modified) AS VARCHAR) FROM landed_objects
"""

STAGE_REPLACE_SQL = """
SELECT seq, bucket, name, size, modified, content FROM landed_objects
WHERE seq IN (SELECT max(seq) FROM landed_objects GROUP BY bucket, name)
"""

DEDUP_LANDED_UPLOADS_SQL = """
SELECT bucket, name, size, modified, min(seq) AS seq FROM landed_objects
GROUP BY bucket, name, size, modified
"""

DUPLICATE_CONTENT_GROUPS_SQL = """
SELECT sha256(content) AS content_sha256, count(*) AS n_uploads,
  count(DISTINCT (bucket, name)) AS n_keys, max(size) AS size,
  max(size) * (count(*) - 1) AS wasted_bytes, min(seq) AS first_seq
FROM landed_objects WHERE size > 0 GROUP BY 1 HAVING count(*) >= 2
"""

BUCKET_USAGE_DAILY_SQL = """
SELECT bucket, CAST(modified AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_uploads,
  CAST(sum(size) AS BIGINT) AS bytes, count(DISTINCT name) AS n_names,
  count(*) FILTER (WHERE size = 0) AS n_empty
FROM landed_objects GROUP BY 1, 2
"""

OBJECT_TYPE_SUMMARY_SQL = """
WITH b AS (SELECT *, regexp_extract(name, '[^/]*$', 0) AS base FROM landed_objects)
SELECT CASE WHEN contains(base, '.') THEN lower(regexp_extract(base, '[^.]*$', 0)) ELSE '' END
         AS extension,
  count(*) AS n_uploads, CAST(sum(size) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE size = 0) AS n_empty,
  count(*) FILTER (WHERE starts_with(base, '_') OR starts_with(base, '.')) AS n_hidden
FROM b GROUP BY 1
"""

FIXED_INPUT_VERSIONS_SQL = """
WITH v AS (
  SELECT seq, bucket, size, modified, content,
    row_number() OVER (PARTITION BY bucket ORDER BY seq) AS version_no,
    lag(content) OVER (PARTITION BY bucket ORDER BY seq) AS prev_content,
    max(seq) OVER (PARTITION BY bucket) AS last_seq
  FROM landed_objects WHERE name = 'hr_upload.csv')
SELECT seq, bucket, size, modified, CAST(version_no AS INTEGER) AS version_no,
  version_no = 1 OR content <> prev_content AS content_changed, seq = last_seq AS is_current
FROM v
"""


_HR_NAMES_SQL = "[" + ", ".join(f"'{c}'" for c in HR_COLUMNS) + "]"

LANDED_CSV_HEADER_CHECK_SQL = rf"""
WITH h AS (
  SELECT seq, bucket, name, size,
    regexp_replace(regexp_replace(split_part(decode(content), chr(10), 1), chr(13) || '$', ''),
                   '^' || chr(65279), '') AS line
  FROM landed_objects WHERE lower(name) LIKE '%.csv'),
n AS (
  SELECT *, CASE WHEN line = '' THEN []::VARCHAR[] ELSE list_transform(
    string_split(line, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) END AS names
  FROM h),
m AS (
  SELECT *, list_filter({_HR_NAMES_SQL}, lambda c: NOT list_contains(names, c)) AS missing,
    list_filter(names, lambda x: NOT list_contains({_HR_NAMES_SQL}, x)) AS extra
  FROM n)
SELECT seq, bucket, name,
  CASE WHEN size = 0 THEN 'empty' WHEN names = {_HR_NAMES_SQL} THEN 'ok'
       WHEN len(missing) = 12 THEN 'other' WHEN len(missing) > 0 THEN 'missing'
       WHEN len(extra) > 0 THEN 'extra' ELSE 'reordered' END AS status,
  missing, extra
FROM m
"""

_INT_FIELD_SQL = (
    "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END")

TABULAR_CSV_SCAN_SQL = rf"""
WITH d AS (SELECT seq, try(decode(content)) AS text FROM landed_objects),
h AS (
  SELECT seq, string_split(text, chr(10)) AS lines FROM d
  WHERE text IS NOT NULL AND list_transform(string_split(
    regexp_replace(regexp_replace(split_part(text, chr(10), 1), chr(13) || '$', ''),
                   '^' || chr(65279), ''), ','),
    lambda x: regexp_replace(x, '^"(.*)"$', '\1')) = ['V1', 'V2', 'V3', 'V4', 'Class']),
l AS (
  SELECT seq, regexp_replace(unnest(lines), chr(13) || '$', '') AS line,
    generate_subscripts(lines, 1) AS line_no FROM h),
f AS (
  SELECT seq, line_no, list_transform(string_split(line, ','), lambda x: trim(
    regexp_replace(trim(x, ' ' || chr(9) || chr(10) || chr(13)), '^"(.*)"$', '\1'),
    ' ' || chr(9) || chr(10) || chr(13))) AS fs
  FROM l WHERE line_no > 1 AND trim(line) <> '')
SELECT seq, CAST(line_no AS BIGINT) AS line_no,
  {", ".join(_INT_FIELD_SQL.format(v=f"fs[{i + 1}]") + f" AS {c}"
             for i, c in enumerate(("V1", "V2", "V3", "V4", "Class")))}
FROM f
"""

TABULAR_SHAPE_CHECKS_SQL = f"""
WITH t AS ({TABULAR_CSV_SCAN_SQL})
SELECT 'v1_not_above_v4' AS rule,
  count(*) FILTER (WHERE V1 IS NOT NULL AND V4 IS NOT NULL) AS n_checked,
  count(*) FILTER (WHERE V1 IS NOT NULL AND V4 IS NOT NULL AND NOT V1 <= V4) AS n_violations,
  count(*) FILTER (WHERE V1 IS NULL OR V4 IS NULL) AS n_unparsed FROM t
UNION ALL
SELECT 'v3_is_250_times_v2',
  count(*) FILTER (WHERE V2 IS NOT NULL AND V3 IS NOT NULL),
  count(*) FILTER (WHERE V2 IS NOT NULL AND V3 IS NOT NULL AND NOT V3 = 250 * V2),
  count(*) FILTER (WHERE V2 IS NULL OR V3 IS NULL) FROM t
UNION ALL
SELECT 'class_is_1_or_2',
  count(*) FILTER (WHERE Class IS NOT NULL),
  count(*) FILTER (WHERE Class IS NOT NULL AND Class NOT IN (1, 2)),
  count(*) FILTER (WHERE Class IS NULL) FROM t
"""

def _parsed_hr_rows_sql(staged: bool) -> str:
    """DuckDB SQL: raw HR rows of the .csv uploads (newest per key when ``staged``).

    Records are grouped from lines by quote parity (a line starts a record
    when the quotes before it are balanced); fields are split by a
    quoted-or-plain pattern and matched to the header by name.
    """
    source = ("SELECT seq, bucket, name, content FROM landed_objects WHERE seq IN "
              "(SELECT max(seq) FROM landed_objects GROUP BY bucket, name)") if staged else \
             "SELECT seq, bucket, name, content FROM landed_objects"
    return rf"""
WITH t AS (
  SELECT seq, bucket, name, regexp_replace(try(decode(content)), '^' || chr(65279), '') AS text
  FROM ({source}) WHERE lower(name) LIKE '%.csv'),
h AS (
  SELECT *, CASE WHEN first_line = '' THEN []::VARCHAR[] ELSE list_transform(
    string_split(first_line, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) END AS hdr
  FROM (SELECT *, regexp_replace(split_part(text, chr(10), 1), chr(13) || '$', '') AS first_line
        FROM t WHERE text IS NOT NULL)),
ok AS (SELECT seq, bucket, name, hdr, string_split(text, chr(10)) AS lines FROM h
       WHERE list_has_all(hdr, {_HR_NAMES_SQL})),
l AS (SELECT seq, bucket, name, hdr, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM ok),
c AS (SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY seq ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS quotes_before FROM l),
r AS (SELECT *, sum(CASE WHEN quotes_before % 2 = 0 THEN 1 ELSE 0 END) OVER (
        PARTITION BY seq ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
      FROM c),
recs AS (
  SELECT seq, bucket, name, hdr, rec, min(line_no) AS start,
    regexp_replace(string_agg(line, chr(10) ORDER BY line_no), chr(13) || '$', '') AS body
  FROM r GROUP BY seq, bucket, name, hdr, rec),
f AS (
  SELECT seq, bucket, name, hdr, start, list_transform(
      regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda v: CASE WHEN v LIKE '"%' AND v LIKE '%"' AND length(v) >= 2
                     THEN replace(v[2:length(v) - 1], '""', '"') ELSE v END) AS fields
  FROM recs WHERE start > 1 AND NOT regexp_full_match(body, '\s*'))
SELECT seq, bucket, name, CAST(start AS BIGINT) AS line_no,
  {", ".join(f"nullif(fields[list_position(hdr, '{c}')], '') AS {c}" for c in HR_COLUMNS)}
FROM f
"""


# Raw HR rows of the staged .csv uploads (newest per bucket and name).
LANDED_HR_ROWS_PARSE_SQL = _parsed_hr_rows_sql(staged=True)

# Raw HR rows of every .csv upload in the landing log.
ALL_LANDED_HR_ROWS_SQL = _parsed_hr_rows_sql(staged=False)

FETCH_OBJECTS_SQL = """
WITH k AS (SELECT DISTINCT bucket, name FROM object_listings)
SELECT o.bucket, o.name, o.seq, o.size, o.content FROM landed_objects o
WHERE o.seq IN (SELECT max(l.seq) FROM landed_objects l JOIN k USING (bucket, name)
                GROUP BY l.bucket, l.name)
"""

# Shape rules of the five-integer files: (rule, operands, condition that holds).
TABULAR_RULES = (
    ("v1_not_above_v4", ("V1", "V4"), "V1 <= V4"),
    ("v3_is_250_times_v2", ("V2", "V3"), "V3 = 250 * V2"),
    ("class_is_1_or_2", ("Class",), "Class IN (1, 2)"),
)

def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_objects")


def audit_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four audit lines per stored upload (bucket, name, size, modified); never content."""
    return ingest.audit_attributes(_landed(spark, tables_dir))


def stage_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest upload of every (bucket, name), all six columns."""
    return ingest.stage_replace(_landed(spark, tables_dir)).select(*ingest.LOG_COLUMNS)


def dedup_landed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct file (bucket, name, size, modified): its first arrival."""
    landed = _landed(spark, tables_dir)
    return ingest.first_per_identity(landed, ("bucket", "name", "size", "modified"), "seq")


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical uploads grouped by SHA-256, with the storage they waste.

    Digests are computed where the bytes are read; only 64-character digests
    are shuffled.
    """
    landed = _landed(spark, tables_dir).where(F.col("size") > 0)
    hashed = landed.select(F.sha2("content", 256).alias("content_sha256"),
                           "bucket", "name", "size", "seq")
    grouped = hashed.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_distinct("bucket", "name").alias("n_keys"),
        F.max("size").alias("size"),
        F.min("seq").alias("first_seq"))
    return (grouped.where(F.col("n_uploads") >= 2)
            .select("content_sha256", "n_uploads", "n_keys", "size",
                    (F.col("size") * (F.col("n_uploads") - 1)).alias("wasted_bytes"), "first_seq"))


def bucket_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, bytes, distinct names and empty uploads per bucket and UTC day."""
    landed = _landed(spark, tables_dir)
    return landed.groupBy("bucket", utc_date("modified").alias("day")).agg(
        F.count(F.lit(1)).alias("n_uploads"), F.sum("size").alias("bytes"),
        F.count_distinct("name").alias("n_names"), F.count_if(F.col("size") == 0).alias("n_empty"))


def object_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads by file extension, with empty and hidden-name counts."""
    landed = _landed(spark, tables_dir)
    base = F.regexp_extract("name", r"[^/]*$", 0)
    ext = F.when(base.contains("."), F.lower(F.substring_index(base, ".", -1))).otherwise("")
    hidden = base.startswith("_") | base.startswith(".")
    return landed.groupBy(ext.alias("extension")).agg(
        F.count(F.lit(1)).alias("n_uploads"), F.sum("size").alias("bytes"),
        F.count_if(F.col("size") == 0).alias("n_empty"), F.count_if(hidden).alias("n_hidden"))


def fixed_input_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload of the fixed-name input file, numbered per bucket by seq.

    Bytes are compared through their SHA-256 digest (with the size), so the
    numbering step moves 64-character digests, not file contents. A bucket may
    hold any share of them, so they are numbered by ranges.
    """
    versions = (_landed(spark, tables_dir).where(F.col("name") == FIXED_INPUT_NAME)
                .select("seq", "bucket", "size", "modified",
                        F.sha2("content", 256).alias("digest")))
    numbered = number_within_groups(versions, ["bucket"], ["seq"], previous=["digest", "size"],
                                    by="range")
    current = ingest.latest_seq_per_key(versions.select("bucket", "seq"), ["bucket"]).select(
        "seq", F.lit(True).alias("_current"))
    changed = ((F.col(POSITION) == 1) | ~F.col("digest").eqNullSafe(F.col("prev_digest"))
               | ~F.col("size").eqNullSafe(F.col("prev_size")))
    return (numbered.join(current, "seq", "left")
            .select("seq", "bucket", "size", "modified",
                    F.col(POSITION).cast("int").alias("version_no"),
                    changed.alias("content_changed"),
                    F.coalesce("_current", F.lit(False)).alias("is_current")))


def landed_csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header status of every landed ``.csv`` upload against the twelve HR columns."""
    return check_headers(_landed(spark, tables_dir))


def landed_hr_rows_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw HR rows of the staged CSV files (newest upload per bucket and name).

    Staged ``.csv`` files that cannot be parsed as HR files are recorded,
    with the reason, in the run folder's ``rejected_files`` table.
    """
    staged = ingest.stage_replace(_landed(spark, tables_dir))
    rejected = f"{run_dir(spark, 'landed_hr_rows_parse')}/rejected_files"
    rejected_hr_files(staged).write.parquet(rejected)
    return parse_hr_rows(staged)


def rejected_hr_files(objects: DataFrame) -> DataFrame:
    """Staged ``.csv`` objects that cannot be parsed as HR files, with the reason."""
    checked = check_headers(objects)
    return (checked.where(F.col("status").isin("missing", "other", "empty"))
            .select("seq", "bucket", "name",
                    F.when(F.col("status") == "empty", F.lit("empty file"))
                    .otherwise(F.concat(F.lit("missing columns: "),
                                        F.array_join("missing", ", "))).alias("reason")))


def tabular_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every five-integer CSV upload, repeats kept."""
    return parse_integer_rows(_landed(spark, tables_dir), TABULAR_COLUMNS)


def land_uploads(uploads: DataFrame, log: str, store: str | None = None,
                 order: str = "arrival", files_rows: int = 100) -> DataFrame:
    """Store uploads unchanged and append one landing-log row per upload.

    ``uploads`` has ``bucket, name, modified`` and ``content``, or the ``path`` of a file
    with it, which is read once, by the task that logs the upload. A ``seq`` given with
    them is kept; it must be unique and above those in the log. Without one,
    uploads get the next values after the log's largest, densely, in the order
    of the unique column ``order``. Nothing is parsed or validated; zero-byte
    files and names starting with ``_`` or ``.`` are stored like any other. The
    log is written in order of ``seq``, in files of at most ``files_rows`` rows,
    the batch size of the staging stream. When ``store`` is given, the newest
    upload of each (bucket, name) in the drop is stored there, replacing an
    older object; buckets are created when absent. Returns the new log rows.
    """
    spark = uploads.sparkSession
    base = log_high_water(spark, log)
    if "seq" in uploads.columns:
        landed = uploads
    else:
        # Number only the arrival keys; the bytes join back on the unique key, so
        # the global sort and its checkpoint never carry file contents.
        positions = number_within_groups(uploads.select(order), [], [order], by="range")
        landed = uploads.join(positions, order).withColumn("seq", F.lit(base) + F.col(POSITION))
    held = "content" if "content" in landed.columns else "path"
    dealt = (landed.select(F.col("seq").cast("bigint").alias("seq"), "bucket", "name", "modified", held)
             .repartitionByRange("seq").sortWithinPartitions("seq"))
    if held == "path":
        dealt = with_content(dealt)
    (dealt.select("seq", "bucket", "name", F.octet_length("content").cast("bigint").alias("size"),
                  "modified", "content")
     .write.mode("append").option("maxRecordsPerFile", files_rows).parquet(log))
    new_rows = spark.read.parquet(log).where(F.col("seq") > base)
    if store is not None:
        put_files(ingest.stage_replace(new_rows), store)
    return new_rows


def tabular_shape_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the parsed five-integer uploads against their known shape.

    Per rule: rows whose operands all parsed (``n_checked``), rows breaking
    the rule (``n_violations``) and rows where an operand is NULL because
    its field was not an integer (``n_unparsed``). One aggregate pass.
    """
    rows = tabular_csv_scan(spark, tables_dir)
    aggs = []
    for rule, operands, holds in TABULAR_RULES:
        parsed = F.lit(True)
        for c in operands:
            parsed = parsed & F.col(c).isNotNull()
        aggs += [F.count_if(parsed).alias(f"{rule}__checked"),
                 F.count_if(parsed & ~F.expr(holds)).alias(f"{rule}__violations"),
                 F.count_if(~parsed).alias(f"{rule}__unparsed")]
    wide = rows.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"),
                 F.col(f"{rule}__checked").alias("n_checked"),
                 F.col(f"{rule}__violations").alias("n_violations"),
                 F.col(f"{rule}__unparsed").alias("n_unparsed"))
        for rule, _, _ in TABULAR_RULES])))


STAGING_BACKLOG_BY_BUCKET_SQL = """
WITH w AS (
  SELECT l.* FROM landed_objects l WHERE NOT EXISTS (
    SELECT 1 FROM staging_copies s
    WHERE s.bucket = l.bucket AND s.name = l.name AND s.seq >= l.seq))
SELECT b.bucket, count(w.seq) AS n_waiting, min(w.seq) AS oldest_seq,
  arg_min(w.name, w.seq) AS oldest_name, arg_min(w.modified, w.seq) AS oldest_modified
FROM (SELECT DISTINCT bucket FROM landed_objects) b LEFT JOIN w ON w.bucket = b.bucket GROUP BY b.bucket
"""


def staging_backlog_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket, the uploads that staging has not caught up with, and the oldest.

    An upload waits until it or a newer one of its name has been copied.
    """
    copied = ingest.latest_seq_per_key(read_table(spark, tables_dir, "staging_copies")).withColumnRenamed(
        "seq", "copied_seq")
    uploads = _landed(spark, tables_dir).select("seq", "bucket", "name", "modified")
    waits = F.col("copied_seq").isNull() | (F.col("copied_seq") < F.col("seq"))
    oldest = F.min(F.when(waits, F.struct("seq", "name", "modified")))
    return (uploads.join(copied, ["bucket", "name"], "left").groupBy("bucket")
            .agg(F.count_if(waits).alias("n_waiting"), oldest.alias("_o"))
            .select("bucket", "n_waiting", F.col("_o.seq").alias("oldest_seq"),
                    F.col("_o.name").alias("oldest_name"), F.col("_o.modified").alias("oldest_modified")))


def uploads_from_files(spark: SparkSession, src: str, bucket: str) -> DataFrame:
    """All files under ``src`` as uploads into ``bucket``, in path order."""
    return ingest.list_objects(spark, src, bucket).select(
        "bucket", "name", "modified", "path", F.col("path").alias("arrival"))


def land_files(spark: SparkSession, src: str, log: str, bucket: str,
               store: str | None = None) -> DataFrame:
    """Land every file under ``src`` into ``bucket``: log rows, and objects in ``store``."""
    return land_uploads(uploads_from_files(spark, src, bucket), log, store)


def upload_new_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each upload that the store would not have, if it kept equal pieces once."""
    return new_bytes(_landed(spark, tables_dir))


def log_high_water(spark: SparkSession, log: str) -> int:
    """The largest ``seq`` in the landing log (0 when empty); reads only that column."""
    if not fs.data_files(spark, log):
        return 0
    return int(spark.read.schema("seq bigint").parquet(log).agg(F.max("seq")).first()[0] or 0)


def fetch_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current stored object of every listed (bucket, name)."""
    listing = read_table(spark, tables_dir, "object_listings")
    fetched = ingest.fetch_objects(listing, _landed(spark, tables_dir))
    return fetched.select("bucket", "name", "seq", "size", "content")


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "audit_attributes",
    "stage_replace",
    "dedup_landed_uploads",
    "duplicate_content_groups",
    "bucket_usage_daily",
    "object_type_summary",
    "fixed_input_versions",
    "landed_csv_header_check",
    "landed_hr_rows_parse",
    "tabular_csv_scan",
    "fetch_objects",
    "upload_new_bytes",
    "tabular_shape_checks",
    "staging_backlog_by_bucket",
)
