"""Daily runs: validation before writes, reruns, restarts, exports, seeds, JDBC."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from branchwise.plans.seeds import BRANCH_SEED_HEADER, load_seeds
from branchwise.sources.csv_files import export_with_index, read_indexed_csv
from branchwise.sources.layers import RunLog, read_table
from branchwise.tables import SPECS


def copy_raw(src: str, dst: str):
    os.makedirs(dst, exist_ok=True)
    for name in SPECS:
        shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")


def table_rows(spark, folder, table):
    return sorted(map(tuple, read_table(spark, folder, table).collect()), key=repr)


GOLD_TABLES = ["tb_employee", "tb_branch", "tb_customer", "tb_account", "vw_complaint",
               "tb_branch_performance", "tb_branch_comparison"]


def test_export_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up rows with commas, quotes, line ends, spaces and nulls.
    rows = [("a,b", 'say "hi"', 1.5, None), ("  padded  ", "line\nbreak", None, "2024-01-02"),
            ("", None, -0.1, "2024-02-29")]
    df = spark.createDataFrame(rows, "s string, t string, x double, d string").withColumn("d", F.to_date("d"))
    df.write.parquet(f"{scratch}/src")
    src = spark.read.parquet(f"{scratch}/src")
    export_with_index(src, f"{scratch}/csv")
    header = open(sorted(glob.glob(f"{scratch}/csv/part-*.csv"))[0], encoding="utf-8").readline()
    assert header.split(",")[0] in ('""', "")
    back = read_indexed_csv(spark, f"{scratch}/csv", src.schema)
    assert sorted(r.row_index for r in back.collect()) == list(range(3))
    # An empty string and a null both come back as null in CSV, the rest exactly.
    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)

    assert norm(back.drop("row_index").collect()) == norm(src.collect())


def test_seed_files_with_bom_crlf_and_spaces(spark, scratch):
    os.makedirs(f"{scratch}/seed")
    # Made-up seed rows: trailing spaces, a quoted comma, non-ASCII letters, an empty field.
    text = ("\ufeffBranch_ID,Branch_Name,City,Region,Division\r\n"
            "B_1,Head Office ,Zürich,\"North, East\",Capital\r\n"
            "B_2,Ulna Branch,Saroha,,Plains\r\n")
    with open(f"{scratch}/seed/Branch.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    with open(f"{scratch}/seed/Employee.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffEmployee_ID,Branch_ID,Name\r\nE_1,B_1,Åsa \r\n")
    branches, employees = load_seeds(spark, f"{scratch}/seed/Branch.csv", f"{scratch}/seed/Employee.csv")
    assert branches.columns == [h.lower() for h in BRANCH_SEED_HEADER]
    got = sorted(map(tuple, branches.collect()))
    assert got == [("B_1", "Head Office ", "Zürich", "North, East", "Capital"),
                   ("B_2", "Ulna Branch", "Saroha", None, "Plains")]
    assert [tuple(r) for r in employees.collect()] == [("E_1", "B_1", "Åsa ")]


def test_run_log_records_steps(spark, scratch):
    log = RunLog(spark, scratch, "2025-01-01 00:00:00")
    assert log.done() == {}
    log.record("silver.tb_a", 10)
    log.record("gold.tb_b", 20)
    log.record("silver.tb_a", 10)
    assert log.done() == {"silver.tb_a": 10, "gold.tb_b": 20}
    assert RunLog(spark, scratch, "2025-02-01 00:00:00").done() == {}
