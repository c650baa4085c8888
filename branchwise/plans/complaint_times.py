"""Working days that complaints took, by the bank's calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.plans.silver import typed
from branchwise.sources.layers import read_table


def working_days_so_far(calendar: DataFrame) -> DataFrame:
    """Each ``day`` from the calendar's first to its last, with the working days up to and including it.

    A working day has a calendar row that is neither weekend nor holiday. Days missing from the
    calendar are no working days. There is one row per day, so the running count is short.
    """
    works = (~F.col("is_weekend") & ~F.col("is_holiday")).cast("int")
    given = calendar.select(F.col("date").alias("day"), works.alias("works"))
    span = calendar.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL")
    gapless = span.select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("works"))
    days = given.unionByName(gapless).groupBy("day").agg(F.max("works").alias("works"))
    return days.select("day", F.sum("works").over(Window.orderBy("day")).alias("so_far"))


def resolution_working_days(complaints: DataFrame, calendar: DataFrame) -> DataFrame:
    """Working days after the complaint's day up to its resolution, for each resolved complaint.

    The running counts of both ends are looked up and subtracted, so a complaint costs the same however
    long it took. Null where the calendar doesn't reach over the whole time.
    """
    resolved = complaints.where((F.col("status") == "Resolved") & F.col("complaint_date").isNotNull())
    once = resolved.groupBy("complaint_id").agg(
        F.max(F.struct("branch_id", "complaint_date", "resolution_time")).alias("c")).select("complaint_id", "c.*")
    ends = once.withColumn("resolved_date", F.date_add("complaint_date", F.col("resolution_time").cast("int")))
    counts = working_days_so_far(calendar)
    made, done = counts.toDF("complaint_date", "before"), counts.toDF("resolved_date", "after")
    return ends.join(made, "complaint_date", "left").join(done, "resolved_date", "left").select(
        "complaint_id", "branch_id", "complaint_date", "resolved_date",
        (F.col("after") - F.col("before")).alias("working_days"))


def complaint_working_days(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Working days each resolved complaint took, weekends and holidays left out."""
    return resolution_working_days(typed(spark, bronze_dir, "tb_complaint"), read_table(spark, bronze_dir, "tb_dim_date"))


# ---------------------------------------------------------------- reference SQL

WORKING_DAYS_SQL = """
WITH c AS (
  SELECT DISTINCT complaint_id, branch_id, complaint_date, CAST(complaint_date + CAST(resolution_time AS INTEGER) AS DATE) AS resolved_date
  FROM s_complaint WHERE status = 'Resolved' AND complaint_date IS NOT NULL)
SELECT complaint_id, branch_id, complaint_date, resolved_date,
       CASE WHEN complaint_date >= (SELECT min(date) FROM tb_dim_date) AND resolved_date <= (SELECT max(date) FROM tb_dim_date)
            THEN (SELECT count(DISTINCT date) FROM tb_dim_date d WHERE d.date > c.complaint_date AND d.date <= c.resolved_date
                  AND NOT is_weekend AND NOT is_holiday) END AS working_days
FROM c
"""

REFERENCE_SQL = {"complaint_working_days": WORKING_DAYS_SQL}
