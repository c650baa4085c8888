"""Overviews of customers, regions and open complaints.

Repeated deliveries of a transaction, survey response or complaint share
an id and are identical, so they are folded by id first. Rows are dealt by
id, or combined before they are dealt by branch or customer, so a hot
branch or customer costs one row per task and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.numbers import safe_divide, sum_or_zero
from branchwise.operators.relational import keep_first, spread
from branchwise.plans.accounts import account_versions, latest_versions
from branchwise.plans.dimensions import customer_branch
from branchwise.plans.kpis import with_calendar
from branchwise.plans.silver import typed
from branchwise.sources.layers import read_table

# A resolution time beyond this many days lies past any report's last month.
MAX_DAYS = 1_000_000


def customer_months(transactions: DataFrame) -> DataFrame:
    """Transactions, accounts used and amount per customer and calendar month."""
    month = ["customer_id", "fin_year", "fin_month"]
    dated = with_calendar(transactions, "transaction_date").where(F.col("fin_year").isNotNull())
    per_id = dated.groupBy(*month, "account_id", "transaction_id").agg(F.max("amount").alias("amount"))
    per_account = per_id.groupBy(*month, "account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_a"))
    return per_account.groupBy(*month).agg(
        F.sum("_n").alias("transactions"), F.count("account_id").alias("accounts"),
        sum_or_zero("_a").alias("amount_total"))


def complaint_backlog(complaints: DataFrame) -> DataFrame:
    """Unresolved complaints per branch at each month end, without gaps.

    Open and escalated complaints count from their month on, as only the
    latest status is known. Resolved ones count from their month until the
    first month end on or after their resolution. Each complaint is booked
    as a change in one or two months, and the changes are summed over the
    branch's months.
    """
    per_id = complaints.where(F.col("complaint_date").isNotNull()).groupBy("branch_id", "complaint_id").agg(
        F.max("complaint_date").alias("day"), F.max("status").alias("status"),
        F.max("resolution_time").alias("days"))
    counted = {"open_complaints": F.col("status") == "Open", "escalated_complaints": F.col("status") == "Escalated",
               "since_resolved": (F.col("status") == "Resolved") & F.col("days").isNotNull()}
    days = F.greatest(F.least("days", F.lit(MAX_DAYS)), F.lit(0)).cast("int")
    changes = per_id.select("branch_id", F.last_day("day").alias("month_end"),
                            *[F.when(c, 1).otherwise(0).alias(name) for name, c in counted.items()])
    resolved = per_id.where(counted["since_resolved"]).select(
        "branch_id", F.last_day(F.date_add("day", days)).alias("month_end"),
        F.lit(0).alias("open_complaints"), F.lit(0).alias("escalated_complaints"), F.lit(-1).alias("since_resolved"))
    # One empty change per branch and month, up to the latest complaint of any branch.
    latest = complaints.agg(F.trunc(F.max("complaint_date"), "month")).scalar()
    months = complaints.groupBy("branch_id").agg(F.trunc(F.min("complaint_date"), "month").alias("first")).where(
        F.col("first").isNotNull()).select(
        "branch_id", F.explode(F.sequence("first", latest, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    empty = months.select("branch_id", F.last_day("month").alias("month_end"), *[F.lit(0).alias(c) for c in counted])
    sums = changes.unionByName(resolved).unionByName(empty).groupBy("branch_id", "month_end").agg(
        *[F.sum(c).alias(c) for c in counted])
    so_far = Window.partitionBy("branch_id").orderBy("month_end")
    totals = sums.where(F.col("month_end") <= F.last_day(latest)).select(
        "branch_id", "month_end", *[F.sum(c).over(so_far).alias(c) for c in counted])
    return totals.withColumn("backlog", sum((F.col(c) for c in counted), F.lit(0)).cast("bigint"))


def quarters_by_region(statements: DataFrame, branch_employee: DataFrame) -> DataFrame:
    """Quarterly figures of the bank, each region and each division.

    Statements are summed per branch and quarter before they meet the
    branches' regions. ``level`` tells a subtotal from a missing region.
    """
    quarter = ["fin_year", "fin_quarter"]
    per_branch = statements.where(F.col("date").isNotNull()).groupBy(
        "branch_id", F.year("date").alias("fin_year"), F.quarter("date").alias("fin_quarter")).agg(
        *[F.sum(c).alias(c) for c in ("deposits", "loans", "net_profit")])
    regions = keep_first(branch_employee, ["branch_id"], ["employee_id"],
                         ["branch_name", "city", "region", "division"]).select("branch_id", "region", "division")
    levels = per_branch.join(regions, "branch_id", "left").groupingSets(
        [quarter, [*quarter, "region"], [*quarter, "region", "division"]], *quarter, "region", "division")
    level = F.when(F.grouping("region") == 1, "bank").when(F.grouping("division") == 1, "region").otherwise("division")
    out = levels.agg(level.alias("level"), F.count(F.lit(1)).alias("branches"),
                     *[sum_or_zero(c).alias(c) for c in ("deposits", "loans", "net_profit")])
    return out.select("level", "region", "division", *quarter, "branches", "deposits", "loans", "net_profit",
                      safe_divide("loans", "deposits").alias("loan_to_deposit_ratio"))


def customer_profiles(accounts: DataFrame, current_accounts: DataFrame, transactions: DataFrame,
                      feedback: DataFrame, complaints: DataFrame) -> DataFrame:
    """One row per customer found in any table: accounts, transactions, answers, complaints.

    The sources are stacked and folded in one aggregation, so a customer
    missing from some of them needs no outer joins.
    """
    def once(df, key, **values):
        return spread(df.select("customer_id", key, *values.values()), "customer_id", key).groupBy("customer_id", key).agg(
            *[F.max(c).alias(name) for name, c in values.items()])

    one = F.lit(1)
    parts = [
        customer_branch(accounts),
        current_accounts.select("customer_id", one.alias("accounts"), "balance",
                                F.when(~F.col("status").eqNullSafe("Closed"), 1).alias("open_accounts")),
        once(transactions, "transaction_id", amount="amount", transaction_date="transaction_date")
        .drop("transaction_id").withColumn("transactions", one),
        once(feedback, "response_id", nps="nps").drop("response_id").withColumn("responses", one),
        once(complaints, "complaint_id", status="status").select(
            "customer_id", one.alias("complaints"),
            F.when(~F.col("status").eqNullSafe("Resolved"), 1).alias("unresolved")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("branch_id").alias("branch_id"),
        F.count("accounts").alias("accounts"), F.count("open_accounts").alias("open_accounts"),
        sum_or_zero("balance").alias("balance_total"),
        F.count("transactions").alias("transactions"), sum_or_zero("amount").alias("amount_total"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count("responses").alias("responses"), F.avg("nps").alias("avg_nps"),
        F.count("complaints").alias("complaints"), F.count("unresolved").alias("unresolved"))


# ------------------------------------------------------- runnable queries


def monthly_customer_activity(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Transactions, accounts used and amount per customer and month."""
    return customer_months(typed(spark, bronze_dir, "tb_customer_transaction"))


def complaint_backlog_by_branch(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Unresolved complaints per branch at each month end."""
    return complaint_backlog(typed(spark, bronze_dir, "tb_complaint"))


def regional_performance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Quarterly deposits, loans and profit per region and division, with subtotals."""
    return quarters_by_region(typed(spark, bronze_dir, "tb_branch_financial_statement"),
                              typed(spark, bronze_dir, "tb_branch_employee"))


def customer_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Accounts, balance, transactions, survey answers and complaints per customer."""
    versions = account_versions(read_table(spark, bronze_dir, "tb_customer_account"))
    return customer_profiles(
        typed(spark, bronze_dir, "tb_customer_account"), latest_versions(versions),
        *[typed(spark, bronze_dir, t) for t in ("tb_customer_transaction", "tb_feedback", "tb_complaint")])
