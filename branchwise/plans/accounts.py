"""Current-state accounts: merge account versions, latest modification winning.

The account table receives new versions of accounts (a later
``record_modifed_datetime``, a new balance, maybe a closed status). The
current-state table keeps one row per account id: the version with the
latest modification time, a missing time ranking below every time.

The history table keeps every version with the time span in which it held.

Both tables lie in hash buckets (``sources.buckets``). A merge rewrites
only the buckets whose accounts change and publishes them together, so a
small load stays cheap however many accounts there are. A stopped merge
changes nothing, and merging input that brings nothing new writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise import DEFAULT_RUN_TS
from branchwise.plans.dimensions import customer_branch
from branchwise.plans.kpis import CUSTOMER_BRANCH_SQL
from branchwise.plans.silver import duck_typed_expr, type_table
from branchwise.session import fresh_dir
from branchwise.sources.buckets import BucketedTable
from branchwise.sources.layers import read_table
from branchwise.tables import CUSTOMER_ACCOUNT

STATE_COLUMNS = (
    "account_id", "account_skey", "customer_id", "account_type", "balance",
    "account_open_date", "account_end_date", "status", "last_modified",
)
# Modification times look like 2024-04-22 01:48:14; other text means "unknown".
MODIFIED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def account_versions(raw_accounts: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Typed account rows plus ``last_modified`` (null when the text is not a time)."""
    text = F.col("record_modifed_datetime")
    modified = F.when(text.rlike(MODIFIED_PATTERN), text.try_cast("timestamp_ntz"))
    withtime = raw_accounts.withColumn("last_modified", modified)
    return type_table(withtime, CUSTOMER_ACCOUNT, run_ts).select(*STATE_COLUMNS)


def _ranked():
    # Latest time first; among equal times the comparison goes on over the
    # other columns, so a tie between differing rows still has one winner.
    return F.struct(*_ranked_names())


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per account id: its latest version (map-side combined max)."""
    g = versions.groupBy("account_id").agg(F.max(_ranked()).alias("_v"))
    return g.select("account_id", *[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS if c != "account_id"]
                    ).select(*STATE_COLUMNS)


def _table(spark: SparkSession, target_dir: str) -> BucketedTable:
    return BucketedTable(spark, target_dir, "account_id")


def current_state(spark: SparkSession, target_dir: str) -> tuple[int, DataFrame | None]:
    """(version number, rows) of the target; (0, None) if nothing was merged yet."""
    table = _table(spark, target_dir)
    rows = table.read()
    return table.version(), None if rows is None else rows.select(*STATE_COLUMNS)


def merge_account_versions(spark: SparkSession, target_dir: str, versions: DataFrame) -> int:
    """Merge account versions into the current-state table at ``target_dir``.

    New accounts are inserted, known ones replaced only by a newer
    version, none deleted. Returns the version now current.
    """
    def newest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        known = stored.select("account_id", F.col("last_modified").alias("_known"), F.lit(True).alias("_stored"))
        # Only a later time replaces a stored version; a missing time is older than any.
        later = F.col("last_modified").isNotNull() & (F.col("_known").isNull() | (F.col("last_modified") > F.col("_known")))
        newer = incoming.join(known, "account_id", "left").where(F.col("_stored").isNull() | later).select(*STATE_COLUMNS)
        return stored.join(newer.select("account_id"), "account_id", "left_anti").select(*STATE_COLUMNS).union(newer)

    return _table(spark, target_dir).merge(latest_versions(versions), newest)


def _ranked_names():
    return ["last_modified"] + [c for c in STATE_COLUMNS if c not in ("account_id", "last_modified")]


def read_current_accounts(spark: SparkSession, target_dir: str) -> DataFrame:
    _, rows = current_state(spark, target_dir)
    if rows is None:
        raise FileNotFoundError(f"no account state at {target_dir}")
    return rows


def merge_account_history(spark: SparkSession, target_dir: str, versions: DataFrame) -> int:
    """Add account versions to the history table at ``target_dir``; returns its current version.

    The table keeps one row per account and modification time. Of differing
    rows with the same time, the largest in column order stays, whatever
    order they arrive in.
    """
    def all_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        values = [c for c in STATE_COLUMNS if c not in ("account_id", "last_modified")]
        merged = stored.unionByName(incoming).groupBy("account_id", "last_modified").agg(F.max(F.struct(*values)).alias("_v"))
        return merged.select("account_id", "last_modified", "_v.*").select(*STATE_COLUMNS)

    return _table(spark, target_dir).merge(versions.select(*STATE_COLUMNS), all_versions)


def read_account_history(spark: SparkSession, target_dir: str) -> DataFrame:
    """Each account's versions in time order, with the span in which each held.

    A missing modification time comes before all others.
    """
    in_time = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("last_modified"))
    until = F.lead("last_modified").over(in_time)
    return read_current_accounts(spark, target_dir).select(
        "account_id", F.row_number().over(in_time).alias("version"), F.col("last_modified").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"), "account_skey", "customer_id",
        "account_type", "balance", "account_open_date", "account_end_date", "status")


def accounts_by_branch_status(latest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts and balances per (customer's branch, status) from the latest versions.

    Counted per (customer, status) first, so the join with the customer
    dimension sees one row per customer and status.
    """
    per_customer = latest.groupBy("customer_id", "status").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("balance").alias("_b"))
    j = per_customer.join(customer_branch(accounts), "customer_id", "inner")
    return j.groupBy("branch_id", "status").agg(
        F.sum("_n").cast("bigint").alias("accounts"),
        F.coalesce(F.sum("_b"), F.lit(0.0)).alias("balance_total"),
    )


# ------------------------------------------------------- runnable queries


def upsert_dim_account(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Merge the raw account versions into a new current-state account table."""
    target = fresh_dir(spark, "account_state")
    versions = account_versions(read_table(spark, bronze_dir, CUSTOMER_ACCOUNT.name), run_ts)
    merge_account_versions(spark, target, versions)
    return read_current_accounts(spark, target)


def account_history(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Merge the raw account versions into a new history table and read it."""
    target = fresh_dir(spark, "account_history")
    versions = account_versions(read_table(spark, bronze_dir, CUSTOMER_ACCOUNT.name), run_ts)
    merge_account_history(spark, target, versions)
    return read_account_history(spark, target)


def current_accounts_by_branch(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Accounts and balances per branch and status from each account's latest version."""
    raw = read_table(spark, bronze_dir, CUSTOMER_ACCOUNT.name)
    latest = latest_versions(account_versions(raw, run_ts))
    return accounts_by_branch_status(latest, type_table(raw, CUSTOMER_ACCOUNT, run_ts))


# ---------------------------------------------------------------- reference SQL

_VERSIONS_SQL = f"""
versions AS (
  SELECT account_id, account_skey, customer_id, account_type,
         {duck_typed_expr(CUSTOMER_ACCOUNT, "balance")} AS balance,
         {duck_typed_expr(CUSTOMER_ACCOUNT, "account_open_date")} AS account_open_date,
         {duck_typed_expr(CUSTOMER_ACCOUNT, "account_end_date")} AS account_end_date, status,
         CASE WHEN regexp_full_match(record_modifed_datetime,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_cast(record_modifed_datetime AS TIMESTAMP) END AS last_modified
  FROM tb_customer_account
),
latest AS (
  SELECT account_id, arg_max(struct_pack(account_skey := account_skey, customer_id := customer_id,
         account_type := account_type, balance := balance, account_open_date := account_open_date,
         account_end_date := account_end_date, status := status, last_modified := last_modified),
         coalesce(last_modified, TIMESTAMP '0001-01-01 00:00:00')) AS v
  FROM versions GROUP BY account_id
)"""

UPSERT_DIM_ACCOUNT_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT account_id, v.account_skey, v.customer_id, v.account_type, v.balance, v.account_open_date,
       v.account_end_date, v.status, v.last_modified
FROM latest
"""

CURRENT_ACCOUNTS_SQL = f"""
WITH {_VERSIONS_SQL}, {CUSTOMER_BRANCH_SQL}
SELECT c.branch_id, l.v.status AS status, count(*) AS accounts, coalesce(sum(l.v.balance), 0) AS balance_total
FROM latest l JOIN cust c ON c.customer_id = l.v.customer_id
GROUP BY ALL
"""

REFERENCE_SQL = {
    "upsert_dim_account": UPSERT_DIM_ACCOUNT_SQL,
    "current_accounts_by_branch": CURRENT_ACCOUNTS_SQL,
}
