"""Customer activity per branch and month: transactions, surveys, complaints.

Re-delivered rows share an id and are identical, so each report first
collapses them by grouping on (report keys, id), and the following
roll-ups only see one row per id. The head-office branch holds a large
share of all transactions; rows are dealt by id or by customer and month, or
combined before they are dealt by branch, so no task receives a whole branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.numbers import sum_or_zero
from branchwise.operators.relational import spread
from branchwise.plans.kpis import MONTH_KEYS, loan_to_deposit_by_month, with_calendar
from branchwise.plans.silver import typed
from branchwise.tables import SCORE_COLUMNS

# Net promoter score bands on the 0-10 recommendation answer.
PROMOTER_MIN = 9
DETRACTOR_MAX = 6


def transaction_totals(transactions: DataFrame) -> DataFrame:
    t = with_calendar(transactions, "transaction_date").select(*MONTH_KEYS, "customer_id", "transaction_id", "amount", "charges")
    # Dealt by customer and month, rows meet in one task both by id and by customer.
    t = spread(t, *MONTH_KEYS, "customer_id").where(F.col("fin_year").isNotNull())
    per_id = t.groupBy(*MONTH_KEYS, "customer_id", "transaction_id").agg(
        F.max("amount").alias("amount"), F.max("charges").alias("charges")
    )
    per_customer = per_id.groupBy(*MONTH_KEYS, "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_a"), F.sum("charges").alias("_c")
    )
    return per_customer.groupBy(*MONTH_KEYS).agg(
        F.sum("_n").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).alias("customers"),
        sum_or_zero("_a").alias("amount_total"),
        sum_or_zero("_c").alias("charges_total"),
    )


def promoter_scores(feedback: DataFrame) -> DataFrame:
    f = with_calendar(feedback, "response_date").where(F.col("fin_year").isNotNull())
    per_id = f.groupBy(*MONTH_KEYS, "response_id").agg(F.max("nps").alias("nps"))
    g = per_id.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("nps") >= PROMOTER_MIN, 1)).alias("promoters"),
        F.count(F.when(F.col("nps") <= DETRACTOR_MAX, 1)).alias("detractors"),
    )
    score = F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("responses")
    return g.withColumn("nps_score", score)


def service_scores(feedback: DataFrame) -> DataFrame:
    f = with_calendar(feedback, "response_date").where(F.col("fin_year").isNotNull())
    per_id = f.groupBy(*MONTH_KEYS, "response_id").agg(*[F.max(c).alias(c) for c in SCORE_COLUMNS])
    return per_id.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.avg(c).alias(f"avg_{c}") for c in SCORE_COLUMNS],
    )


def complaint_resolution(complaints: DataFrame) -> DataFrame:
    c = with_calendar(complaints, "complaint_date").where(F.col("fin_year").isNotNull())
    per_id = c.groupBy(*MONTH_KEYS, "category", "complaint_id").agg(
        F.max("status").alias("status"), F.max("resolution_time").alias("resolution_time")
    )
    return per_id.groupBy(*MONTH_KEYS, "category").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count(F.when(~F.col("status").eqNullSafe("Resolved"), 1)).alias("unresolved"),
        F.avg("resolution_time").alias("avg_resolution_time"),
        F.max("resolution_time").cast("bigint").alias("max_resolution_time"),
    )


# Relative standard error of the distinct-customer sketch (HyperLogLog++).
# At 1% an estimate stays well inside 5% of the true count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_customers(transactions: DataFrame) -> DataFrame:
    t = with_calendar(transactions, "transaction_date").where(F.col("fin_year").isNotNull())
    return t.groupBy(*MONTH_KEYS).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    per_id = (
        transactions.where(F.col("amount").isNotNull())
        .groupBy("branch_id", "transaction_id")
        .agg(F.max("amount").alias("amount"))
    )
    q = per_id.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("branch_id", "n", F.col("_q")[0].alias("median_amount"),
                    F.col("_q")[1].alias("p95_amount"))


def monthly_scorecard(statements: DataFrame, transactions: DataFrame, feedback: DataFrame,
                      complaints: DataFrame) -> DataFrame:
    """Union the four monthly reports and fold them per branch-month.

    A union followed by one aggregation replaces three full outer joins:
    one shuffle instead of three, and each source contributes at most one
    value per branch-month (complaints are summed over categories).
    """
    def part(df, **cols):
        return df.select(*MONTH_KEYS, *[
            (F.col(cols[n]) if n in cols else F.lit(None)).cast(t).alias(n)
            for n, t in (("loan_to_deposit_ratio", "double"), ("transactions", "bigint"),
                         ("amount_total", "double"), ("nps_score", "double"),
                         ("complaints", "bigint"), ("unresolved", "bigint"))
        ])

    ldr = part(loan_to_deposit_by_month(statements), loan_to_deposit_ratio="loan_to_deposit_ratio")
    tx = part(transaction_totals(transactions), transactions="transactions", amount_total="amount_total")
    nps = part(promoter_scores(feedback), nps_score="nps_score")
    cmp = part(complaint_resolution(complaints), complaints="complaints", unresolved="unresolved")
    u = ldr.unionByName(tx).unionByName(nps).unionByName(cmp)
    return u.groupBy(*MONTH_KEYS).agg(
        F.max("loan_to_deposit_ratio").alias("loan_to_deposit_ratio"),
        F.max("transactions").alias("transactions"),
        F.max("amount_total").alias("amount_total"),
        F.max("nps_score").alias("nps_score"),
        F.sum("complaints").alias("complaints"),
        F.sum("unresolved").alias("unresolved"),
    )


# ------------------------------------------------------- runnable queries


def transaction_totals_by_branch_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Transactions, distinct customers, amounts and charges per branch-month."""
    return transaction_totals(typed(spark, bronze_dir, "tb_customer_transaction"))


def net_promoter_score_by_branch_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Net promoter score per branch-month from distinct survey responses."""
    return promoter_scores(typed(spark, bronze_dir, "tb_feedback"))


def feedback_scores_by_branch_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Mean of each of the ten service scores per branch-month."""
    return service_scores(typed(spark, bronze_dir, "tb_feedback"))


def complaint_resolution_by_branch_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Complaints, unresolved complaints and resolution times per branch, month and category."""
    return complaint_resolution(typed(spark, bronze_dir, "tb_complaint"))


def approx_distinct_customers_by_branch_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Approximate distinct transacting customers per branch-month (HyperLogLog++)."""
    return approx_customers(typed(spark, bronze_dir, "tb_customer_transaction"))


def approx_amount_quantiles_by_branch(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of transaction amounts per branch."""
    return approx_amount_quantiles(typed(spark, bronze_dir, "tb_customer_transaction"))


def branch_monthly_scorecard(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Loan-to-deposit ratio, activity, NPS and complaints per branch-month."""
    return monthly_scorecard(
        typed(spark, bronze_dir, "tb_branch_financial_statement"),
        typed(spark, bronze_dir, "tb_customer_transaction"),
        typed(spark, bronze_dir, "tb_feedback"),
        typed(spark, bronze_dir, "tb_complaint"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the exact reports (the approximate ones have none:
# their tests check the error bounds against exact counts instead).

_TX_SQL = """
tx AS (
  SELECT branch_id, year(transaction_date) AS fin_year, month(transaction_date) AS fin_month,
         count(DISTINCT transaction_id) AS transactions, count(DISTINCT customer_id) AS customers,
         coalesce(sum(amount), 0) AS amount_total, coalesce(sum(charges), 0) AS charges_total
  FROM (SELECT DISTINCT transaction_id, branch_id, customer_id, transaction_date, amount, charges
        FROM s_transaction WHERE transaction_date IS NOT NULL)
  GROUP BY ALL
)"""

_NPS_SQL = """
nps AS (
  SELECT branch_id, year(response_date) AS fin_year, month(response_date) AS fin_month,
         count(*) AS responses, count(*) FILTER (WHERE nps >= 9) AS promoters,
         count(*) FILTER (WHERE nps <= 6) AS detractors,
         100.0 * (count(*) FILTER (WHERE nps >= 9) - count(*) FILTER (WHERE nps <= 6)) / count(*) AS nps_score
  FROM (SELECT DISTINCT response_id, branch_id, response_date, nps FROM s_feedback
        WHERE response_date IS NOT NULL)
  GROUP BY ALL
)"""

_COMPLAINT_SQL = """
cmp AS (
  SELECT branch_id, year(complaint_date) AS fin_year, month(complaint_date) AS fin_month, category,
         count(*) AS complaints, count(*) FILTER (WHERE status IS DISTINCT FROM 'Resolved') AS unresolved,
         avg(resolution_time) AS avg_resolution_time, max(resolution_time) AS max_resolution_time
  FROM (SELECT DISTINCT complaint_id, branch_id, complaint_date, category, status, resolution_time
        FROM s_complaint WHERE complaint_date IS NOT NULL)
  GROUP BY ALL
)"""

TRANSACTION_TOTALS_SQL = f"WITH {_TX_SQL} SELECT * FROM tx"
NET_PROMOTER_SQL = f"WITH {_NPS_SQL} SELECT * FROM nps"
COMPLAINT_RESOLUTION_SQL = f"WITH {_COMPLAINT_SQL} SELECT * FROM cmp"

FEEDBACK_SCORES_SQL = f"""
SELECT branch_id, year(response_date) AS fin_year, month(response_date) AS fin_month,
       count(*) AS responses, {', '.join(f'avg({c}) AS avg_{c}' for c in SCORE_COLUMNS)}
FROM (SELECT DISTINCT response_id, branch_id, response_date, {', '.join(SCORE_COLUMNS)}
      FROM s_feedback WHERE response_date IS NOT NULL)
GROUP BY ALL
"""

SCORECARD_SQL = f"""
WITH {_TX_SQL}, {_NPS_SQL}, {_COMPLAINT_SQL},
ldr AS (
  SELECT branch_id, year(date) AS fin_year, month(date) AS fin_month,
         coalesce(sum(loans), 0) / nullif(coalesce(sum(deposits), 0), 0) AS loan_to_deposit_ratio
  FROM s_statement WHERE date IS NOT NULL GROUP BY ALL
),
cm AS (SELECT branch_id, fin_year, fin_month, sum(complaints) AS complaints, sum(unresolved) AS unresolved
       FROM cmp GROUP BY ALL),
k AS (SELECT branch_id, fin_year, fin_month FROM ldr UNION SELECT branch_id, fin_year, fin_month FROM tx
      UNION SELECT branch_id, fin_year, fin_month FROM nps UNION SELECT branch_id, fin_year, fin_month FROM cm)
SELECT k.branch_id, k.fin_year, k.fin_month, ldr.loan_to_deposit_ratio, tx.transactions, tx.amount_total,
       nps.nps_score, CAST(cm.complaints AS BIGINT) AS complaints, CAST(cm.unresolved AS BIGINT) AS unresolved
FROM k LEFT JOIN ldr USING (branch_id, fin_year, fin_month) LEFT JOIN tx USING (branch_id, fin_year, fin_month)
LEFT JOIN nps USING (branch_id, fin_year, fin_month) LEFT JOIN cm USING (branch_id, fin_year, fin_month)
"""

REFERENCE_SQL = {
    "transaction_totals_by_branch_month": TRANSACTION_TOTALS_SQL,
    "net_promoter_score_by_branch_month": NET_PROMOTER_SQL,
    "feedback_scores_by_branch_month": FEEDBACK_SCORES_SQL,
    "complaint_resolution_by_branch_month": COMPLAINT_RESOLUTION_SQL,
    "branch_monthly_scorecard": SCORECARD_SQL,
}
