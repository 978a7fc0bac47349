"""Reports on how the enrolled population develops, for charts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.time import utc_date
from lakeshore.operators.clean import clean_hr
from lakeshore.operators.merge import latest_per_key
from lakeshore.plans.hr_cleaning import CLEANED_HR_RAW_SQL
from lakeshore.session import run_dir
from lakeshore.sinks.warehouse import read_warehouse, warehouse_append
from lakeshore.sources.tables import read_table

META = ("source_file", "source_line", "file_modified")
LOAD = ("source_file", "file_modified")
WINDOW_DAYS = 30
# Relative error of distinct counts about 0.7 %; of ranks about 0.4 % of the values.
DISTINCT_BITS, QUANTILE_SIZE = 14, 800

MONTHLY_ENROLLEE_SNAPSHOTS_SQL = f"""
WITH c AS (SELECT *, CAST(date_trunc('month', file_modified AT TIME ZONE 'UTC') AS DATE) AS sent
           FROM ({CLEANED_HR_RAW_SQL}) WHERE c_enrollee_id IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(CAST(min(sent) AS TIMESTAMP), CAST(max(sent) AS TIMESTAMP),
                                         INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
s AS (SELECT month, c_education_level, c_training_hours FROM m JOIN c ON sent <= month
      QUALIFY row_number() OVER (PARTITION BY month, c_enrollee_id
                                 ORDER BY file_modified DESC, source_line DESC, source_file DESC) = 1)
SELECT month, c_education_level AS education_level, count(*) AS n_enrollees,
  avg(c_training_hours) AS avg_training_hours
FROM s GROUP BY ALL
"""


def monthly_snapshots(raw: DataFrame) -> DataFrame:
    """Enrollees and their mean training hours per education level at each month's end.

    Each enrollee's latest record of a month holds until the month of the next one. So
    a record adds to its level in one month and is taken off in another, and running
    sums of these changes give every month's state: nobody is counted month by month.
    """
    month = F.trunc(utc_date("file_modified"), "MM").alias("month")
    cleaned = clean_hr(raw, keep=META).where(F.col("enrollee_id").isNotNull())
    last = latest_per_key(cleaned.select("*", month), ["enrollee_id", "month"],
                          ["file_modified", "source_line", "source_file"], ["education_level", "training_hours"])
    until = F.lead("month").over(Window.partitionBy("enrollee_id").orderBy("month"))
    held = last.withColumn("until", until)

    def change(when: str, sign: int):
        hours = F.col("training_hours").cast("long")
        return F.struct(F.col(when).alias("month"), F.lit(sign).alias("n"), (hours * sign).alias("hours"),
                        F.when(hours.isNotNull(), sign).otherwise(0).alias("with_hours"))

    changes = (held.select("education_level", F.explode(F.array(change("month", 1), change("until", -1))).alias("c"))
               .where("c.month is not null").groupBy("education_level", "c.month")
               .agg(*[F.coalesce(F.sum(f"c.{x}"), F.lit(0)).alias(x) for x in ("n", "hours", "with_hours")]))
    # From here on there is one row for each level and month.
    by_month = Window.partitionBy("education_level").orderBy("month")
    last_month = F.max("month").over(Window.partitionBy())
    upto = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    months = F.sequence("month", upto, F.expr("interval 1 month"))
    states = changes.select("education_level", months.alias("months"), *[
        F.sum(x).over(by_month).alias(x) for x in ("n", "hours", "with_hours")])
    return states.where("n > 0").select(
        F.explode("months").alias("month"), "education_level", F.col("n").alias("n_enrollees"),
        F.when(F.col("with_hours") > 0, F.col("hours") / F.col("with_hours")).alias("avg_training_hours"))


def monthly_enrollee_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of the enrolled population at the end of every month."""
    return monthly_snapshots(read_table(spark, tables_dir, "hr_raw"))


def load_summaries(raw: DataFrame) -> DataFrame:
    """One small row for each load (file version): its rows, a sketch of its distinct
    enrollees and one of its training hours. Sketches merge in any order."""
    cleaned = clean_hr(raw, keep=LOAD)
    hours = F.col("training_hours").cast("long")
    return cleaned.groupBy(*LOAD).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("enrollee_id", F.lit(DISTINCT_BITS)).alias("enrollees"),
        F.when(F.count(hours) > 0, F.kll_sketch_agg_bigint(hours, F.lit(QUANTILE_SIZE))).alias("hours"))


def trailing_windows(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Loads, rows, distinct enrollees and median training hours of the ``days`` up to
    each date with a load, from the loads' summaries alone."""
    def merged(by: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(by).agg(
            F.sum("n_loads").alias("n_loads"), F.sum("n_rows").alias("n_rows"),
            F.hll_union_agg("enrollees").alias("enrollees"), F.kll_merge_agg_bigint("hours").alias("hours"),
            F.max("has_hours").alias("has_hours"))

    by_day = merged("sent", summaries.select(
        utc_date("file_modified").alias("sent"), F.lit(1).cast("long").alias("n_loads"), "n_rows", "enrollees",
        "hours", F.col("hours").isNotNull().alias("has_hours")))
    windows = by_day.withColumn("day", F.explode(F.sequence("sent", F.date_add("sent", days - 1))))
    found = merged("day", windows.join(by_day.select(F.col("sent").alias("day")), "day", "left_semi"))
    return found.select(
        "day", "n_loads", "n_rows", F.hll_sketch_estimate("enrollees").alias("approx_enrollees"),
        F.when(F.col("has_hours"), F.kll_sketch_get_quantile_bigint("hours", F.lit(0.5))).cast("int")
        .alias("median_hours"))


def trailing_month_enrollees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of every load, then answer each trailing 30 days from these."""
    table = f"{run_dir(spark, 'trailing_month_enrollees')}/summaries"
    warehouse_append(load_summaries(read_table(spark, tables_dir, "hr_raw")), table)
    return trailing_windows(read_warehouse(spark, table))


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "monthly_enrollee_snapshots",
    "trailing_month_enrollees",
)
