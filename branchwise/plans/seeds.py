"""Branch and employee seed files (CSV) loaded into typed text tables.

Seeds come from spreadsheets: UTF-8 with a byte-order mark, CRLF line
ends, a ``Mixed_Case`` header. They are read with a declared all-text
schema under lower-case names, spaces kept, empty fields null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise.sources.csv_files import read_seed_csv

# Header fields of the two seed files, in file order.
BRANCH_SEED_HEADER = ("Branch_ID", "Branch_Name", "City", "Region", "Division")
EMPLOYEE_SEED_HEADER = ("Employee_ID", "Branch_ID", "Name")


def load_seeds(spark: SparkSession, branch_path: str, employee_path: str) -> tuple[DataFrame, DataFrame]:
    """(branches, employees) from the two seed files, columns named in lower case."""
    branches = read_seed_csv(spark, branch_path, [h.lower() for h in BRANCH_SEED_HEADER])
    employees = read_seed_csv(spark, employee_path, [h.lower() for h in EMPLOYEE_SEED_HEADER])
    return branches, employees
