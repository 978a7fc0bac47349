"""Report queries over the HR warehouse table and the raw HR rows.

Every report is a hash aggregate with a map-side partial step: a group that
holds a third of the rows (one city, one gender) is reduced inside each task
and only one partial row per task and group is shuffled. Distinct counts
are planned by Spark as a two-level aggregate on (group, value), which
spreads a hot group over many tasks. Filters and column choices reach the
Parquet scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.text import parse_float, trim_blanks, trim_spaces
from lakeshore.operators.clean import HR_CLEAN_COLUMNS, clean_hr
from lakeshore.operators.merge import count_copies
from lakeshore.operators.profile import value_conflicts
from lakeshore.operators.query import chart_aggregate, count_rows, preview, schema_text, sql_query
from lakeshore.operators.query import filter_equals as filter_equals_op
from lakeshore.plans.hr_cleaning import CLEANED_HR_RAW_SQL
from lakeshore.sources.tables import read_table

log = logging.getLogger(__name__)

# The documented analytical question: women holding a PhD.
FEMALE_PHD = {"gender": "Female", "education_level": "Phd"}

# Education levels charted as their own columns, in chart order.
EDUCATION_LEVELS = ("Graduate", "Masters", "High School", "Phd", "Primary School", "Unknown")

HR_LOADED_COLUMNS_SQL = ", ".join(HR_CLEAN_COLUMNS)

FEMALE_PHD_COUNT_SQL = """
SELECT count(*) AS toplam FROM hr_loaded WHERE gender = 'Female' AND education_level = 'Phd'
"""

WAREHOUSE_FULL_SCAN_SQL = f"SELECT {HR_LOADED_COLUMNS_SQL} FROM hr_loaded"

FILTER_EQUALS_SQL = (f"SELECT {HR_LOADED_COLUMNS_SQL} FROM hr_loaded "
                     "WHERE gender = 'Female' AND education_level = 'Phd'")

EXPERIENCE_DISTRIBUTION_SQL = """
SELECT experience_num, count(*) AS n, count(DISTINCT enrollee_id) AS n_enrollees,
       count(*) / (SELECT count(*) FROM hr_loaded) AS share
FROM hr_loaded GROUP BY experience_num
"""

GENDER_EDUCATION_CROSSTAB_SQL = """
SELECT gender,
  count(*) FILTER (WHERE education_level = 'Graduate') AS n_graduate,
  count(*) FILTER (WHERE education_level = 'Masters') AS n_masters,
  count(*) FILTER (WHERE education_level = 'High School') AS n_high_school,
  count(*) FILTER (WHERE education_level = 'Phd') AS n_phd,
  count(*) FILTER (WHERE education_level = 'Primary School') AS n_primary_school,
  count(*) FILTER (WHERE education_level = 'Unknown') AS n_unknown,
  count(*) FILTER (WHERE education_level IS NULL OR education_level NOT IN
    ('Graduate', 'Masters', 'High School', 'Phd', 'Primary School', 'Unknown')) AS n_other,
  count(*) AS n_total
FROM hr_loaded GROUP BY gender
"""

TRAINING_HOURS_STATS_BY_GROUP_SQL = """
SELECT company_size, company_type, count(*) AS n,
  count(*) - count(training_hours) AS n_null_hours,
  avg(training_hours) AS hours_avg, stddev_samp(training_hours) AS hours_stddev,
  min(training_hours) AS hours_min, max(training_hours) AS hours_max
FROM hr_loaded GROUP BY company_size, company_type
"""

DASHBOARD_CHART_COUNTS_SQL = """
SELECT gender, education_level, count(*) AS n, count(DISTINCT enrollee_id) AS n_enrollees,
  CAST(sum(training_hours) AS BIGINT) AS hours_sum, min(training_hours) AS hours_min,
  max(training_hours) AS hours_max, avg(training_hours) AS hours_avg
FROM hr_loaded GROUP BY gender, education_level
"""

PREVIEW_FIRST_ROWS_SQL = (f"SELECT {HR_LOADED_COLUMNS_SQL} FROM hr_loaded ORDER BY "
                          + ", ".join(f"{c} ASC NULLS LAST" for c in HR_CLEAN_COLUMNS)
                          + " LIMIT 5")

WAREHOUSE_DEDUP_SQL = (f"SELECT {HR_LOADED_COLUMNS_SQL}, count(*) AS n_copies FROM hr_loaded "
                       f"GROUP BY ALL")

ENROLLEES_BY_CITY_SQL = f"""
SELECT c_city AS city, count(*) AS n_rows, count(DISTINCT c_enrollee_id) AS n_enrollees,
       avg(c_city_development_index) AS avg_index
FROM ({CLEANED_HR_RAW_SQL}) GROUP BY c_city
"""

TOP_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, city ASC) AS INTEGER) AS rank, city, n
FROM (SELECT trim(city, ' ') AS city, count(*) AS n FROM hr_raw
      WHERE city IS NOT NULL GROUP BY 1)
ORDER BY n DESC, city ASC LIMIT 10
"""

CITY_INDEX_CONFLICTS_SQL = r"""
WITH p AS (
  SELECT trim(city, ' ') AS city,
    trim(city_development_index, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM hr_raw),
v AS (
  SELECT city, TRY_CAST(t AS FLOAT) AS idx, count(*) AS n FROM p
  WHERE regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') GROUP BY 1, 2)
SELECT city, count(*) AS n_values, min(idx) AS min_index, max(idx) AS max_index,
       arg_max(idx, (n, -idx)) AS top_index, max(n) / sum(n) AS top_share
FROM v GROUP BY city HAVING count(*) >= 2
"""


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hr_loaded")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hr_raw")


def female_phd_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``toplam``: warehouse rows of women holding a PhD, compared exactly."""
    return count_rows(_loaded(spark, tables_dir), where=FEMALE_PHD, alias="toplam")


def loaded_female_phd_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented question end to end: clean and load the raw HR rows into
    a new warehouse table, then count its women holding a PhD."""
    from lakeshore.plans.hr_cleaning import hr_csv_etl_load

    return count_rows(hr_csv_etl_load(spark, tables_dir), where=FEMALE_PHD, alias="toplam")


def warehouse_full_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every warehouse row unchanged: the documented ``select * from hr_data``."""
    table = _loaded(spark, tables_dir).select(*HR_CLEAN_COLUMNS)
    return sql_query(spark, "SELECT * FROM hr_data", views={"hr_data": table})


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows matching the dashboard filter gender=Female, education=Phd."""
    return filter_equals_op(_loaded(spark, tables_dir).select(*HR_CLEAN_COLUMNS), FEMALE_PHD)


def experience_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, enrollees and share of rows per whole year of experience."""
    loaded = _loaded(spark, tables_dir)
    grouped = loaded.groupBy("experience_num").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("enrollee_id").alias("n_enrollees"))
    # The table's row count as a scalar subquery: computed once, no join.
    total = loaded.select(F.count(F.lit(1))).scalar()
    return grouped.withColumn("share", F.col("n") / total)


def gender_education_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per gender, one count column per known education level."""
    edu = F.col("education_level")
    counts = [F.count_if(edu == level).alias("n_" + level.lower().replace(" ", "_"))
              for level in EDUCATION_LEVELS]
    other = F.count_if(edu.isNull() | ~edu.isin(list(EDUCATION_LEVELS))).alias("n_other")
    return _loaded(spark, tables_dir).groupBy("gender").agg(
        *counts, other, F.count(F.lit(1)).alias("n_total"))


def training_hours_stats_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-hour statistics per company size and type."""
    h = F.col("training_hours")
    return _loaded(spark, tables_dir).groupBy("company_size", "company_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(h.isNull()).alias("n_null_hours"),
        F.avg(h).alias("hours_avg"), F.stddev_samp(h).alias("hours_stddev"),
        F.min(h).alias("hours_min"), F.max(h).alias("hours_max"))


def training_hours_quantiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of training hours per company size.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    aggregates partially on the map side; its rank error is at most
    n / accuracy (0.01 % by default).
    """
    h = F.col("training_hours")
    q = F.percentile_approx(h, [0.5, 0.9, 0.99], accuracy)
    return (_loaded(spark, tables_dir).where(h.isNotNull()).groupBy("company_size")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("company_size", "n", *[F.col("_q")[i].cast("int").alias(name)
                                           for i, name in enumerate(("p50", "p90", "p99"))]))


def dashboard_chart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, enrollees and training-hour statistics per gender and education."""
    return chart_aggregate(
        _loaded(spark, tables_dir), ["gender", "education_level"],
        [("count", "*", "n"), ("count_distinct", "enrollee_id", "n_enrollees"),
         ("sum", "training_hours", "hours_sum"), ("min", "training_hours", "hours_min"),
         ("max", "training_hours", "hours_max"), ("avg", "training_hours", "hours_avg")])


def preview_first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five warehouse rows in a repeatable order (a top-k, no full
    sort); the table's schema is reported to the log."""
    df = _loaded(spark, tables_dir).select(*HR_CLEAN_COLUMNS)
    log.info("Warehouse schema:\n%s", schema_text(df))
    return preview(df, 5, order_by=list(HR_CLEAN_COLUMNS))


def warehouse_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct warehouse rows with the number of copies of each."""
    return count_copies(_loaded(spark, tables_dir).select(*HR_CLEAN_COLUMNS))


def enrollees_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct enrollees and mean development index per cleaned city."""
    cleaned = clean_hr(_raw(spark, tables_dir))
    return cleaned.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("enrollee_id").alias("n_enrollees"),
        F.avg("city_development_index").alias("avg_index"))


def approx_distinct_enrollees_by_city(spark: SparkSession, tables_dir: str,
                                      log2_cells: int = 13) -> DataFrame:
    """Estimated distinct enrollees per city (HyperLogLog), exact row counts.

    One small binary sketch per city and task is merged, so the cost does not
    grow with the number of enrollees. 2**13 cells have a standard error of
    about 1 %, well inside 5 %, and count small cities exactly.
    """
    cleaned = clean_hr(_raw(spark, tables_dir))
    sketch = F.hll_sketch_agg("enrollee_id", F.lit(log2_cells))
    return cleaned.groupBy("city").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_enrollees"),
        F.count(F.lit(1)).alias("n_rows"))


def top_cities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with most raw rows (ties by city), ranked from 1."""
    city = trim_spaces("city")
    counts = (_raw(spark, tables_dir).where(F.col("city").isNotNull())
              .groupBy(city.alias("city")).agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col("city").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is free.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("city").asc()))
    return top.select(rank.cast("int").alias("rank"), "city", "n")


def city_index_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose parsed development index differs between rows."""
    raw = _raw(spark, tables_dir)
    parsed = raw.select(trim_spaces("city").alias("city"),
                        parse_float(trim_blanks("city_development_index")).alias("idx"))
    out = value_conflicts(parsed, "city", "idx")
    return out.select("city", "n_values", F.col("min_value").alias("min_index"),
                      F.col("max_value").alias("max_index"), F.col("top_value").alias("top_index"),
                      "top_share")


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "female_phd_count",
    "warehouse_full_scan",
    "filter_equals",
    "enrollees_by_city",
    "approx_distinct_enrollees_by_city",
    "top_cities",
    "city_index_conflicts",
    "experience_distribution",
    "gender_education_crosstab",
    "training_hours_stats_by_group",
    "training_hours_quantiles",
    "dashboard_chart_counts",
    "preview_first_rows",
    "warehouse_dedup",
    "loaded_female_phd_count",
)
