"""How much customers move through the branches, and days on which they spend far more than usual.

Re-delivered transactions share an id and count once. Amounts are summed as decimals, so neither a
position nor a limit ever depends on rounding or on the order of the rows. All sums are combined
before their shuffle, by customer first: a hot branch or customer never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.functions.numbers import safe_divide
from branchwise.plans.kpis import MONTH_KEYS, with_calendar
from branchwise.plans.silver import typed

# Amounts as exact decimals; digits beyond the sixth place are rounded.
MONEY = "decimal(20,6)"
SPENDING = ("Withdrawal", "Transfer", "Payment")


def _amounts(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """The exact ``total`` of the transactions per ``keys``, each id once and null amounts as 0."""
    per_id = transactions.groupBy(*keys, "transaction_id").agg(F.max("amount").cast(MONEY).alias("amount"))
    return per_id.groupBy(*keys).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("total"))


def top_customers(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest amounts per branch and month, and their share of the branch's amount.

    Each task ranks the customers it has and hands on ``k`` per branch and month, so the final ranking
    is small however many customers a branch has. Equal amounts are ranked by ``customer_id``.
    """
    dated = with_calendar(transactions, "transaction_date").where(F.col("fin_year").isNotNull())
    customers = _amounts(dated, [*MONTH_KEYS, "customer_id"])
    place = F.row_number().over(Window.partitionBy(*MONTH_KEYS).orderBy(F.desc("total"), "customer_id"))
    best = customers.withColumn("position", place).where(F.col("position") <= k)
    branches = customers.groupBy(*MONTH_KEYS).agg(F.sum("total").alias("branch_total"))
    return best.join(branches, MONTH_KEYS).select(
        *MONTH_KEYS, "position", "customer_id", F.col("total").cast("double").alias("amount_total"),
        safe_divide("total", "branch_total").alias("branch_share"))


def unusual_days(transactions: DataFrame, window_days: int = 90, least_days: int = 5, times: int = 5) -> DataFrame:
    """Days on which a customer spent more than ``times`` the mean of their earlier spending days.

    Only the ``window_days`` calendar days before count, and at least ``least_days`` of them must have
    spending. A customer has one row per day here, so the frames stay small. Late transactions count on
    their own date.
    """
    spending = transactions.where(F.col("transaction_type").isin(*SPENDING) & F.col("transaction_date").isNotNull())
    days = _amounts(spending, ["customer_id", "transaction_date"])
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-window_days, -1)
    seen = days.select("*", F.count(F.lit(1)).over(before).alias("earlier_days"), F.sum("total").over(before).alias("earlier"))
    # Compared without a division, so a day right at the limit is never reported.
    over = F.col("total") * F.col("earlier_days").cast("decimal(5,0)") > F.col("earlier") * F.lit(times)
    return seen.where((F.col("earlier_days") >= least_days) & over).select(
        "customer_id", "transaction_date", F.col("total").cast("double").alias("spent"),
        safe_divide("earlier", "earlier_days").alias("usual"), "earlier_days")


# ------------------------------------------------------- runnable queries


def top_customers_by_branch_month(spark: SparkSession, bronze_dir: str, k: int = 10) -> DataFrame:
    """The customers who move the most money through each branch each month."""
    return top_customers(typed(spark, bronze_dir, "tb_customer_transaction"), k)


def unusual_customer_spending(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Days on which customers spent over five times what is usual for them."""
    return unusual_days(typed(spark, bronze_dir, "tb_customer_transaction"))


# ---------------------------------------------------------------- reference SQL

TOP_CUSTOMERS_SQL = """
WITH customers AS (
  SELECT branch_id, CAST(year(transaction_date) AS INTEGER) AS fin_year, CAST(month(transaction_date) AS INTEGER) AS fin_month,
         customer_id, coalesce(sum(CAST(amount AS DECIMAL(20,6))), 0) AS total
  FROM (SELECT DISTINCT * FROM s_transaction WHERE transaction_date IS NOT NULL) GROUP BY ALL)
SELECT branch_id, fin_year, fin_month,
       CAST(row_number() OVER (PARTITION BY branch_id, fin_year, fin_month ORDER BY total DESC, customer_id) AS INTEGER) AS position,
       customer_id, CAST(total AS DOUBLE) AS amount_total,
       CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY branch_id, fin_year, fin_month) AS DOUBLE), 0) AS branch_share
FROM customers QUALIFY position <= 10
"""

UNUSUAL_SPENDING_SQL = """
WITH days AS (
  SELECT customer_id, transaction_date, coalesce(sum(CAST(amount AS DECIMAL(20,6))), 0) AS total
  FROM (SELECT DISTINCT * FROM s_transaction WHERE transaction_date IS NOT NULL
        AND transaction_type IN ('Withdrawal', 'Transfer', 'Payment')) GROUP BY ALL)
SELECT d.customer_id, d.transaction_date, CAST(d.total AS DOUBLE) AS spent,
       CAST(sum(e.total) AS DOUBLE) / count(*) AS usual, count(*) AS earlier_days
FROM days d JOIN days e ON e.customer_id = d.customer_id
  AND e.transaction_date < d.transaction_date AND e.transaction_date >= d.transaction_date - 90
GROUP BY d.customer_id, d.transaction_date, d.total
HAVING count(*) >= 5 AND d.total * count(*) > 5 * sum(e.total)
"""

REFERENCE_SQL = {
    "top_customers_by_branch_month": TOP_CUSTOMERS_SQL,
    "unusual_customer_spending": UNUSUAL_SPENDING_SQL,
}
