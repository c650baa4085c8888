"""Streaming and incremental transaction loads: restarts, re-deliveries, late rows."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from branchwise.streaming.transactions import (
    RAW_TRANSACTION_SCHEMA,
    load_new_transactions,
    read_daily_totals,
    read_loaded_transactions,
    start_daily_totals_stream,
    start_silver_stream,
    stream_silver_transactions,
)


def raw_tx(i, date, amount="10.00", branch="B_1"):
    # Made-up raw transaction rows in the raw text layout.
    return (i, f"A_{i % 3}", f"C_{i % 4}", branch, date, "Deposit", "Branch", amount, "0", "30", "20000", None)


BATCHES = [
    [raw_tx(1, "01-01-24"), raw_tx(2, "01-01-24", "5.5"), raw_tx(3, "02-01-24", None)],
    # Re-delivers id 2, adds a late row for the first day, a bad date and another branch.
    [raw_tx(2, "01-01-24", "5.5"), raw_tx(4, "31-12-23", "1.25"), raw_tx(5, "n/a"), raw_tx(6, "02-01-24", branch="B_2")],
    [raw_tx(7, "01-01-24", "2"), raw_tx(1, "01-01-24")],
]


def drop_file(spark, rows, folder, name, scratch, schema=RAW_TRANSACTION_SCHEMA):
    tmp = f"{scratch}/tmp_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    shutil.move(glob.glob(f"{tmp}/part-*.parquet")[0], f"{folder}/{name}.parquet")


def test_silver_stream_survives_restart(spark, scratch):
    src, out, ck = f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/ck"
    drop_file(spark, BATCHES[0], src, "f0", scratch)
    drop_file(spark, BATCHES[1], src, "f1", scratch)
    start_silver_stream(spark, src, out, ck).awaitTermination()
    start_silver_stream(spark, src, out, ck).awaitTermination()  # restart with nothing new
    drop_file(spark, BATCHES[2], src, "f2", scratch)
    start_silver_stream(spark, src, out, ck).awaitTermination()
    rows = spark.read.parquet(out)
    assert rows.count() == sum(len(b) for b in BATCHES)
    assert rows.where(F.col("transaction_id") == 2).count() == 2
    assert rows.where(F.col("transaction_date").isNull()).count() == 1
    assert rows.schema["amount"].dataType.simpleString() == "double"


def test_daily_totals_count_ids_once_and_keep_late_rows(spark, scratch):
    src, out, ck = f"{scratch}/landing", f"{scratch}/totals", f"{scratch}/ck"
    drop_file(spark, BATCHES[0], src, "f0", scratch)
    start_daily_totals_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    drop_file(spark, BATCHES[1], src, "f1", scratch)
    drop_file(spark, BATCHES[2], src, "f2", scratch)
    start_daily_totals_stream(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    got = {(r.branch_id, str(r.transaction_date)): (r.transactions, r.amount_total, r.charges_total)
           for r in read_daily_totals(spark, out).collect()}
    assert got == {
        ("B_1", "2024-01-01"): (3, 17.5, 0.0),
        ("B_1", "2024-01-02"): (1, 0.0, 0.0),
        ("B_1", "2023-12-31"): (1, 1.25, 0.0),
        ("B_2", "2024-01-02"): (1, 10.0, 0.0),
    }


def test_incremental_load_adds_only_new_ids(spark, scratch):
    target = f"{scratch}/target"
    frames = [spark.createDataFrame(b, RAW_TRANSACTION_SCHEMA) for b in BATCHES]
    assert load_new_transactions(spark, frames[0], target, "2024-01-01 00:00:00") == 3
    assert load_new_transactions(spark, frames[1], target, "2024-01-02 00:00:00") == 3
    assert load_new_transactions(spark, frames[1], target, "2024-01-02 00:00:00") == 0  # a rerun adds nothing
    assert load_new_transactions(spark, frames[2], target, "2024-01-03 00:00:00") == 1
    rows = read_loaded_transactions(spark, target)
    assert rows.count() == rows.select("transaction_id").distinct().count() == 7
    first = {r.transaction_id: str(r.record_created_date_time) for r in rows.collect()}
    assert first[1] == "2024-01-01 00:00:00" and first[7] == "2024-01-03 00:00:00"


def test_batches_under_one_load_time_keep_every_id(spark, scratch):
    for rows, added in ((BATCHES[0], 3), (BATCHES[1], 3), (BATCHES[0], 0)):
        frame = spark.createDataFrame(rows, RAW_TRANSACTION_SCHEMA)
        assert load_new_transactions(spark, frame, f"{scratch}/target", "2024-01-01 00:00:00") == added
    assert read_loaded_transactions(spark, f"{scratch}/target").count() == 6


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    frame = spark.createDataFrame(BATCHES[0], RAW_TRANSACTION_SCHEMA)
    frame.repartition(2).write.parquet(f"{scratch}/raw/tb_customer_transaction.parquet")
    frame.write.parquet(f"{scratch}/raw/tb_customer_transaction_old.parquet")
    assert stream_silver_transactions(spark, f"{scratch}/raw").count() == len(BATCHES[0])
