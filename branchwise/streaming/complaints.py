"""Alerts for complaints that stay unresolved too long, given while complaints keep coming in.

No row may arrive to tell that a complaint has become overdue, and rows may arrive late. So the
complaints that are due later wait in a table, and each batch moves the stream's day forward to the
latest complaint date of any branch. Spark's event-time timers don't fit: they drop late rows.
Waiting complaints, alerts and the day are recorded together, once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from branchwise.plans.silver import type_table
from branchwise.session import fresh_dir
from branchwise.sources.batches import BatchTables
from branchwise.streaming.transactions import one_table
from branchwise.tables import COMPLAINT

RAW_COMPLAINT_SCHEMA = T.StructType(
    [T.StructField("complaint_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in COMPLAINT.columns[1:]])
ALERT_COLUMNS = ("complaint_id", "branch_id", "customer_id", "category", "status", "complaint_date", "due_date")


def late_complaints(complaints: DataFrame, limit_days: int) -> DataFrame:
    """Complaints resolved after more than ``limit_days``, or not resolved, with their ``due_date``."""
    in_time = F.col("status").eqNullSafe("Resolved") & (F.col("resolution_time") <= limit_days)
    return complaints.where(~in_time).withColumn("due_date", F.date_add("complaint_date", limit_days)).select(*ALERT_COLUMNS)


def start_alert_stream(spark: SparkSession, source_dir: str, alerts_path: str, checkpoint: str, limit_days: int = 30,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert once to every late complaint after its due date, over all files that arrive in ``source_dir``.

    ``read_alerts`` shows the alerts given so far. Complaint ids are remembered in the stream's state, so
    copies raise no second alert. Restart with the same two paths, which belong together.
    """
    reader = spark.readStream.schema(RAW_COMPLAINT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    typed_rows = type_table(reader.parquet(source_dir), COMPLAINT).where(F.col("complaint_date").isNotNull())
    tables = BatchTables(spark, alerts_path)

    def give_alerts(batch: DataFrame, batch_id: int) -> None:
        before = tables.progress()
        if batch_id <= before.batch:
            return
        seen = Observation("latest_complaint")
        arrived = tables.write(late_complaints(batch.observe(seen, F.max("complaint_date").cast("string").alias("day")), limit_days))
        today = max(filter(None, (seen.get["day"], before.latest)), default=None)
        late = tables.read([*before.tables.get("waiting", []), arrived])
        due = F.coalesce(F.col("due_date") < F.lit(today).cast("date"), F.lit(False))
        tables.finish(batch_id, {
            "alerts": tables.with_part(before.tables.get("alerts", []), tables.write(late.where(due)), lambda alerts: alerts),
            "waiting": [tables.write(late.where(~due))],
        }, today)

    writer = typed_rows.dropDuplicates(["complaint_id"]).writeStream.foreachBatch(give_alerts).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return BatchTables(spark, alerts_path).table("alerts").select(*ALERT_COLUMNS)


def overdue_complaint_alerts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Stream the raw complaint files and return the alerts given."""
    root = fresh_dir(spark, "complaint-alerts")
    start_alert_stream(spark, one_table(bronze_dir, COMPLAINT.name), f"{root}/alerts", f"{root}/_checkpoint").awaitTermination()
    return read_alerts(spark, f"{root}/alerts")


# ---------------------------------------------------------------- reference SQL

OVERDUE_ALERTS_SQL = """
SELECT DISTINCT complaint_id, branch_id, customer_id, category, status, complaint_date, CAST(complaint_date + 30 AS DATE) AS due_date
FROM s_complaint
WHERE (status IS DISTINCT FROM 'Resolved' OR resolution_time > 30)
  AND complaint_date + 30 < (SELECT max(complaint_date) FROM s_complaint)
"""

REFERENCE_SQL = {"overdue_complaint_alerts": OVERDUE_ALERTS_SQL}
