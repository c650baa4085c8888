"""Loading around unreadable values: each raw row is either typed or set aside whole."""

import pytest

from branchwise.operators.relational import MissingColumnsError
from branchwise.plans import quarantine
from branchwise.plans.quarantine import load_with_quarantine
from branchwise.sources.layers import read_table, table_path
from branchwise.tables import ALL_TABLES, SPECS

TS = "2025-03-01 00:00:00"

# Made-up complaints: (id, date, days, faulty columns).
COMPLAINTS = [
    (1, "06-06-24", "3", set()),
    (2, "6-6-24", " 3", set()),
    (3, None, "0", set()),
    (4, "  ", "0", set()),
    (5, "2024-06-06", "3", {"complaint_date"}),
    (5, "2024-06-06", "3", {"complaint_date"}),
    (6, "31-02-21", None, {"complaint_date", "resolution_time"}),
    (7, "06-06-24", "3.5", {"resolution_time"}),
    (8, "06-06-24", "", {"resolution_time"}),
    (9, "06-06-24", "99999999999999999999", {"resolution_time"}),
    (10, "06-06-24\n", "3\n", {"complaint_date", "resolution_time"}),
]


@pytest.fixture()
def bronze(spark, data_root, scratch):
    """The small raw tables, with the complaints above in place of their own."""
    for spec in ALL_TABLES:
        if spec.name != "tb_complaint":
            read_table(spark, f"{data_root}/sf0.001", spec.name).write.parquet(table_path(scratch, spec.name))
    rows = [(i, f"C_{i}", "B_1", day, "Fees", "Mail", " text ", days, "Open", "kept") for i, day, days, _ in COMPLAINTS]
    columns = [f"{c} {'long' if c == 'complaint_id' else 'string'}" for c in SPECS["tb_complaint"].columns]
    spark.createDataFrame(rows, ", ".join([*columns, "own_column string"])).write.parquet(table_path(scratch, "tb_complaint"))
    return scratch


def test_missing_columns_stop_the_load(spark, bronze):
    read_table(spark, bronze, "tb_complaint").drop("status").write.mode("overwrite").parquet(f"{bronze}/less/tb_complaint.parquet")
    for spec in ALL_TABLES:
        if spec.name != "tb_complaint":
            read_table(spark, bronze, spec.name).limit(1).write.parquet(f"{bronze}/less/{spec.name}.parquet")
    with pytest.raises(MissingColumnsError, match="status"):
        load_with_quarantine(spark, f"{bronze}/less", f"{bronze}/out", TS)
