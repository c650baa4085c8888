"""The command line writes a report where it is told to."""

import pytest

from branchwise.__main__ import find_report, main
from branchwise.plans import kpis


def test_find_report():
    assert find_report("branch_deposits_ytd") is kpis.branch_deposits_ytd
    with pytest.raises(SystemExit):
        find_report("no_such_report")


def test_report_command_writes_parquet(spark, data_root, scratch):
    assert main(["report", "loan_to_deposit_ratio", "--bronze", f"{data_root}/sf0.001", "--to", f"{scratch}/ldr"]) == 0
    written = spark.read.parquet(f"{scratch}/ldr")
    assert written.count() == kpis.loan_to_deposit_ratio(spark, f"{data_root}/sf0.001").count()
