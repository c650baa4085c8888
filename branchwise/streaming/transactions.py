"""Transactions arriving as files: streamed into silver, totalled, or loaded incrementally.

* ``start_silver_stream`` types each new raw file by the silver rules and
  appends it to the silver transaction table (file sink: exactly once
  across restarts through the checkpoint's source and sink logs).
* ``start_daily_totals_stream`` keeps per-branch daily totals. A
  transaction id counts once however often it is re-delivered
  (streaming deduplication state), and late rows are never dropped: no
  watermark, so the result does not depend on arrival order. Each
  micro-batch adds the branch-days it changed as a new part, and
  ``read_daily_totals`` takes each branch-day's latest value. Parts are
  merged once they are many, so reading stays as cheap as at the start.
* ``load_new_transactions`` is the batch form: it appends only ids not yet
  in the target, so a rerun or a restart of a load never repeats or loses one.

State at scale: the deduplication state holds every transaction id seen;
run it with the RocksDB state store (see ``branchwise.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from branchwise import DEFAULT_RUN_TS
from branchwise.functions.numbers import sum_or_zero
from branchwise.plans.silver import type_table
from branchwise.session import fresh_dir
from branchwise.sources.batches import BatchTables
from branchwise.sources.layers import read_if_present, run_token, table_path
from branchwise.tables import CUSTOMER_TRANSACTION

# Schema of raw transaction files: ids are 64-bit integers, the rest text.
RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField("transaction_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_TRANSACTION.columns[1:]]
)


def read_transaction_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_TRANSACTION_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_silver_stream(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str,
                        run_ts=DEFAULT_RUN_TS, file_glob: str | None = None,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append typed raw transaction files to the silver table at ``silver_path``."""
    raw = read_transaction_stream(spark, source_dir, file_glob, max_files_per_trigger)
    typed_rows = type_table(raw, CUSTOMER_TRANSACTION, run_ts)
    writer = (typed_rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", silver_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_totals(typed_rows: DataFrame) -> DataFrame:
    """Per branch and day: distinct transactions, amount and charges (a streaming aggregation)."""
    dated = typed_rows.where(F.col("transaction_date").isNotNull())
    once = dated.dropDuplicates(["transaction_id"])
    return once.groupBy("branch_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_or_zero("amount").alias("amount_total"),
        sum_or_zero("charges").alias("charges_total"),
    )


def start_daily_totals_stream(spark: SparkSession, source_dir: str, totals_path: str, checkpoint: str,
                              file_glob: str | None = None, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the daily totals at ``totals_path`` current over every file seen so far."""
    raw = read_transaction_stream(spark, source_dir, file_glob, max_files_per_trigger)
    totals = daily_totals(type_table(raw, CUSTOMER_TRANSACTION))
    tables = BatchTables(spark, totals_path)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        before = tables.progress()
        if batch_id <= before.batch:
            return
        changed = tables.write(batch.withColumn("batch", F.lit(batch_id).cast("bigint")))
        tables.finish(batch_id, {"totals": tables.with_part(before.tables.get("totals", []), changed, latest_totals)})

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(changes: DataFrame) -> DataFrame:
    """Each branch-day's row from the latest batch that changed it."""
    latest = changes.groupBy("branch_id", "transaction_date").agg(
        F.max(F.struct("batch", "transactions", "amount_total", "charges_total")).alias("_l"))
    return latest.select("branch_id", "transaction_date", "_l.*")


def read_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The current daily totals."""
    return latest_totals(BatchTables(spark, totals_path).table("totals")).drop("batch")


def one_row_per_id(typed_rows: DataFrame) -> DataFrame:
    """One copy of each transaction; rows sharing an id are identical.

    The rows are dealt by id first. Picking one copy sorts them, and a task that reads a file has
    far more rows to sort than its share of the ids.
    """
    return typed_rows.repartition("transaction_id").dropDuplicates(["transaction_id"])


def load_new_transactions(spark: SparkSession, raw: DataFrame, target_dir: str,
                          run_ts=DEFAULT_RUN_TS) -> int:
    """Append the typed rows of ``raw`` whose transaction id the target lacks.

    Rows sharing an id are identical, so one copy per id is kept. Ids are
    compared with the whole target and new rows are appended under
    ``load=<token of run_ts>``, so several batches may share a load time,
    and a rerun writes nothing. Returns the ids added.
    """
    batch = one_row_per_id(type_table(raw, CUSTOMER_TRANSACTION, run_ts))
    loaded = read_if_present(spark, target_dir)
    new = batch if loaded is None else batch.join(loaded.select("transaction_id"), "transaction_id", "left_anti")
    if loaded is not None and new.isEmpty():
        return 0
    seen = Observation("transactions_added")
    counted = new.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").parquet(f"{target_dir.rstrip('/')}/load={run_token(run_ts)}")
    return int(seen.get["rows"])


def read_loaded_transactions(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(target_dir).drop("load")


# ------------------------------------------------------- runnable queries


def one_table(bronze_dir: str, table: str) -> str:
    """A pattern for one raw table alone, be it one file or a folder of part files.

    A stream takes a folder or a pattern as its source, not the path of a single file.
    """
    return table_path(bronze_dir, table)[:-1] + "[t]"


def stream_silver_transactions(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Stream the raw transaction files into a new silver table; return the table."""
    root = fresh_dir(spark, "stream_silver")
    q = start_silver_stream(spark, one_table(bronze_dir, CUSTOMER_TRANSACTION.name), f"{root}/tb_customer_transaction", f"{root}/_checkpoint",
                            run_ts)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/tb_customer_transaction")


def stream_branch_daily_totals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Stream the raw transaction files into per-branch daily totals; return the totals."""
    root = fresh_dir(spark, "stream_totals")
    q = start_daily_totals_stream(spark, one_table(bronze_dir, CUSTOMER_TRANSACTION.name), f"{root}/branch_daily_totals", f"{root}/_checkpoint")
    q.awaitTermination()
    return read_daily_totals(spark, f"{root}/branch_daily_totals")


def incremental_load_transactions(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load the raw transactions into a new incremental silver table; return it."""
    root = fresh_dir(spark, "incremental")
    raw = spark.read.schema(RAW_TRANSACTION_SCHEMA).parquet(f"{bronze_dir}/tb_customer_transaction.parquet")
    load_new_transactions(spark, raw, root, run_ts)
    return read_loaded_transactions(spark, root)


# ---------------------------------------------------------------- reference SQL

REFERENCE_SQL = {
    "stream_silver_transactions": "SELECT * FROM s_transaction",
    "incremental_load_transactions": "SELECT DISTINCT * FROM s_transaction",
    "stream_branch_daily_totals": """
SELECT branch_id, transaction_date, count(*) AS transactions, coalesce(sum(amount), 0) AS amount_total,
       coalesce(sum(charges), 0) AS charges_total
FROM (SELECT DISTINCT * FROM s_transaction WHERE transaction_date IS NOT NULL)
GROUP BY ALL""",
}
