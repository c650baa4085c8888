"""The state an account was in when something happened to it.

An as-of join cut into days: a state is looked up for each account and day with a transaction, carried
on from the last day on which the account changed. Transactions then meet the states by account and
day, so even an account that makes up a third of them is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise import DEFAULT_RUN_TS
from branchwise.plans.accounts import account_history
from branchwise.plans.silver import typed

FIRST_DAY = "0001-01-01"


def with_state_of_day(events: DataFrame, day: str, states: DataFrame, since: str, key: str,
                      order: str, values: Sequence[str]) -> DataFrame:
    """Each row of ``events`` with the ``order`` and ``values`` that held for its ``key`` at the end of its ``day``.

    ``states`` has one row per ``key`` and ``order``. Of those whose day ``since`` is null or not after the
    event's, the one with the highest ``order`` holds. Events without a day or without any state get
    nulls. The columns of ``events`` must differ from ``order`` and ``values``.
    """
    held = F.struct(order, *values)
    changes = states.select(key, F.coalesce(since, F.lit(FIRST_DAY).cast("date")).alias("day"), held.alias("state"))
    asked = events.where(F.col(day).isNotNull()).select(key, F.col(day).alias("day")).distinct()
    # One row per key and day from here on, however many events and changes a day has.
    days = changes.unionByName(asked, allowMissingColumns=True).groupBy(key, "day").agg(F.max("state").alias("state"))
    so_far = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = days.select(F.col(key), F.col("day"), F.max("state").over(so_far).alias("state"))
    e, s = events.alias("e"), known.alias("s")
    return e.join(s, (F.col(f"e.{key}") == F.col(f"s.{key}")) & (F.col(f"e.{day}") == F.col("s.day")), "left").select(
        "e.*", *[F.col(f"s.state.{c}").alias(c) for c in (order, *values)])


def account_state_of_transactions(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """One row per transaction id with its account's version in force at the end of its day."""
    columns = ("account_id", "transaction_date", "amount")
    once = transactions.groupBy("transaction_id").agg(F.max(F.struct(*columns)).alias("t")).select("transaction_id", "t.*")
    versions = history.withColumn("since", F.to_date("valid_from"))
    return with_state_of_day(once, "transaction_date", versions, "since", "account_id", "version",
                             ["account_type", "status", "balance"])


def transactions_with_account_state(spark: SparkSession, bronze_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every transaction with the state its account was in that day."""
    return account_state_of_transactions(
        typed(spark, bronze_dir, "tb_customer_transaction", run_ts), account_history(spark, bronze_dir, run_ts))
