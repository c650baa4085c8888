"""Silver to gold dimensions: employee, branch, customer and account.

Branch and customer rows repeat their attributes on every employee or
account row; the dimension keeps the attributes of one well-defined
first row (smallest employee id, smallest account id) chosen by one
map-side-combined aggregation, never by physical row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise import DEFAULT_RUN_TS
from branchwise.operators.relational import keep_first, sort_by_key
from branchwise.plans.silver import typed
from branchwise.sources.layers import stamp_literal
from branchwise.tables import STAMP_COLUMN

EMPLOYEE_COLUMNS = ("employee_id", "branch_id", "name")
BRANCH_COLUMNS = ("branch_id", "branch_name", "city", "region", "division")
CUSTOMER_COLUMNS = (
    "customer_skey", "customer_id", "branch_id", "employee_id", "age", "age_level",
    "occupation", "income", "income_level",
)
ACCOUNT_COLUMNS = (
    "account_skey", "account_id", "customer_id", "account_type", "balance",
    "account_open_date", "account_end_date", "status",
)


def employees(branch_employee: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every employee row (no deduplication), sorted by employee id."""
    out = branch_employee.select(*EMPLOYEE_COLUMNS, stamp_literal(run_ts).alias(STAMP_COLUMN))
    return sort_by_key(out, "employee_id")


def branches(branch_employee: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per branch; attributes from its smallest employee id's row."""
    first = keep_first(branch_employee, ["branch_id"], ["employee_id"], list(BRANCH_COLUMNS[1:]))
    out = first.select(*BRANCH_COLUMNS, stamp_literal(run_ts).alias(STAMP_COLUMN))
    return sort_by_key(out, "branch_id")


def customers(accounts: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per customer; attributes from the row with the smallest account id."""
    first = keep_first(accounts, ["customer_id"], ["account_id"], CUSTOMER_VALUES)
    out = first.select(*CUSTOMER_COLUMNS, stamp_literal(run_ts).alias(STAMP_COLUMN))
    return sort_by_key(out, "customer_id")


def accounts_dimension(accounts: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every account row (versions and repeats kept), sorted by account id."""
    out = accounts.select(*ACCOUNT_COLUMNS, stamp_literal(run_ts).alias(STAMP_COLUMN))
    return sort_by_key(out, "account_id")


# Attributes the customer dimension keeps, in tie-break order.
CUSTOMER_VALUES = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]


def customer_first_row() -> Column:
    """The aggregate that picks a customer's first row (used wherever a
    customer's branch is needed, so every job agrees with the dimension)."""
    return F.min(F.struct(F.col("account_id").alias("_o0"), *[F.col(v) for v in CUSTOMER_VALUES]))


def customer_branch(accounts: DataFrame) -> DataFrame:
    """customer_id -> branch_id as the customer dimension keeps it (unsorted)."""
    first = accounts.groupBy("customer_id").agg(customer_first_row().alias("_first"))
    return first.select("customer_id", F.col("_first.branch_id").alias("branch_id"))


def dim_employee(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Employee dimension split from the branch-employee table."""
    return employees(typed(spark, bronze_dir, "tb_branch_employee", run_ts), run_ts)


def dim_branch(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Branch dimension: one row per branch id."""
    return branches(typed(spark, bronze_dir, "tb_branch_employee", run_ts), run_ts)


def dim_customer(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Customer dimension: one row per customer id."""
    return customers(typed(spark, bronze_dir, "tb_customer_account", run_ts), run_ts)


def dim_account(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Account dimension: every typed account row."""
    return accounts_dimension(typed(spark, bronze_dir, "tb_customer_account", run_ts), run_ts)


# ---------------------------------------------------------------- reference SQL

REFERENCE_SQL = {
    "dim_employee": "SELECT employee_id, branch_id, name, record_created_date_time FROM s_employee",
    "dim_branch": """
SELECT branch_id, f.branch_name, f.city, f.region, f.division, f.record_created_date_time
FROM (SELECT branch_id, min(struct_pack(e := employee_id, branch_name := branch_name, city := city,
             region := region, division := division,
             record_created_date_time := record_created_date_time)) AS f
      FROM s_employee GROUP BY branch_id)""",
    "dim_customer": """
SELECT f.customer_skey, customer_id, f.branch_id, f.employee_id, f.age, f.age_level, f.occupation, f.income,
       f.income_level, f.record_created_date_time
FROM (SELECT customer_id, min(struct_pack(a := account_id, customer_skey := customer_skey,
             branch_id := branch_id, employee_id := employee_id, age := age, age_level := age_level,
             occupation := occupation, income := income, income_level := income_level,
             record_created_date_time := record_created_date_time)) AS f
      FROM s_account GROUP BY customer_id)""",
    "dim_account": """
SELECT account_skey, account_id, customer_id, account_type, balance, account_open_date, account_end_date,
       status, record_created_date_time FROM s_account""",
}
