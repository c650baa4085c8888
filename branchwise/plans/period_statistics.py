"""Customers, transactions and typical amounts per branch for any period, from stored summaries.

Each branch and day has one summary: an exact count, a HyperLogLog sketch of its customers and a KLL
sketch of its amounts. Sketches merge without loss of accuracy, so a period is answered by merging
those inside it. Whole calendar months are stored merged as well, so a year costs twelve summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.plans.silver import typed
from branchwise.session import fresh_dir
from branchwise.sources.layers import Versions

# 2**14 registers: a relative standard error of 0.8 % for merged sketches.
CUSTOMER_SKETCH_LOG2 = 14
# A rank error of about 0.5 % of the amounts; up to this many amounts the result is exact.
AMOUNT_SKETCH_SIZE = 800


def daily_summaries(transactions: DataFrame) -> DataFrame:
    """One summary per branch and day with a transaction; re-delivered ids count once."""
    per_id = transactions.where(F.col("transaction_date").isNotNull()).groupBy(
        "branch_id", "transaction_date", "transaction_id").agg(F.max("customer_id").alias("customer_id"), F.max("amount").alias("amount"))
    return per_id.groupBy("branch_id", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_agg("customer_id", F.lit(CUSTOMER_SKETCH_LOG2)).alias("customers"),
        F.count("amount").alias("amounts"),
        F.kll_sketch_agg_double("amount", F.lit(AMOUNT_SKETCH_SIZE)).alias("amount_sketch"))


def merged() -> list[Column]:
    """Aggregates that merge summaries into one."""
    return [F.sum("transactions").alias("transactions"), F.hll_union_agg("customers").alias("customers"),
            F.sum("amounts").alias("amounts"),
            F.kll_merge_agg_double("amount_sketch", F.lit(AMOUNT_SKETCH_SIZE)).alias("amount_sketch")]


def store_summaries(spark: SparkSession, folder: str, transactions: DataFrame) -> int:
    """Replace the summaries in ``folder`` by those of ``transactions``; returns the new version.

    Days are summarised once and the months are merged from them. Readers see both or neither.
    """
    versions = Versions(spark, folder)
    number = versions.begin()
    path = versions.path(number)
    daily_summaries(transactions).write.parquet(f"{path}/level=day")
    days = spark.read.parquet(f"{path}/level=day")
    months = days.groupBy("branch_id", F.trunc("day", "month").alias("day")).agg(*merged())
    months.write.parquet(f"{path}/level=month")
    versions.publish(number)
    return number


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries with their ``level``; a month's ``day`` is its first."""
    versions = Versions(spark, folder)
    number = versions.newest()
    if number is None:
        raise FileNotFoundError(f"no summaries at {folder}")
    return spark.read.parquet(versions.path(number))


def pieces(periods: DataFrame) -> DataFrame:
    """The summaries that make up each period: ``level`` and ``day``, with whole months as one piece."""
    days = periods.distinct().where("period_start <= period_end").select(
        "period_start", "period_end", F.explode(F.sequence("period_start", "period_end")).alias("day"))
    month = F.trunc("day", "month")
    whole = (month >= F.col("period_start")) & (F.last_day("day") <= F.col("period_end"))
    return days.select("period_start", "period_end", F.when(whole, "month").otherwise("day").alias("level"),
                       F.when(whole, month).otherwise(F.col("day")).alias("day")).distinct()


def period_statistics(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Statistics per branch for each of ``periods`` (``period_start``, ``period_end``, both included).

    Branches without a transaction in a period have no row for it. ``approx_customers`` has a standard
    error of 0.8 %. The median and 95th percentile are amounts that occurred, or null if none did.
    """
    found = summaries.join(pieces(periods), ["level", "day"]).groupBy("branch_id", "period_start", "period_end").agg(*merged())

    def quantile(q: float) -> Column:
        return F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("amount_sketch", F.lit(q)))

    return found.select(
        "branch_id", "period_start", "period_end", "transactions",
        F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"),
        quantile(0.5).alias("median_amount"), quantile(0.95).alias("p95_amount"))


def years_to_month_ends(summaries: DataFrame) -> DataFrame:
    """The twelve calendar months up to each month end, from the first month with transactions to the last."""
    span = summaries.where("level = 'month'").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.select(F.add_months("month", -11).alias("period_start"), F.last_day("month").alias("period_end"))


def branch_statistics_any_period(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarise all transactions once, then answer each year up to a month end from the summaries."""
    folder = fresh_dir(spark, "branch-summaries")
    store_summaries(spark, folder, typed(spark, bronze_dir, "tb_customer_transaction"))
    summaries = read_summaries(spark, folder)
    return period_statistics(summaries, years_to_month_ends(summaries))
