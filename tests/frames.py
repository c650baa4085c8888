"""Small typed frames that the tests build by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

STATEMENT = T.StructType([
    T.StructField("branch_id", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "cash_balance", "deposits", "loans", "interest_income", "interest_expense", "net_profit",
        "asset", "liabilites")],
])

INVESTMENT = T.StructType([
    T.StructField("investment_id", T.LongType()),
    T.StructField("branch_id", T.StringType()),
    T.StructField("investment_type", T.StringType()),
    T.StructField("investment_date", T.DateType()),
    T.StructField("investment_amount", T.DoubleType()),
    T.StructField("risk_weight_percent", T.LongType()),
])

ACCOUNT = T.StructType([
    T.StructField("customer_skey", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("branch_id", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("age_level", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("income", T.LongType()),
    T.StructField("income_level", T.StringType()),
    T.StructField("account_skey", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("account_open_date", T.DateType()),
    T.StructField("account_end_date", T.DateType()),
    T.StructField("status", T.StringType()),
])


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def statement_row(branch, date, deposits, net_profit=0.0, cash=0.0, loans=0.0, income=0.0,
                  expense=0.0, asset=0.0, liabilites=0.0):
    def f(x):
        return None if x is None else float(x)

    return (branch, d(date) if date else None, f(cash), f(deposits), f(loans), f(income), f(expense),
            f(net_profit), f(asset), f(liabilites))


def account_row(customer, branch, account, open_date="2020-01-01", status="Active", employee="E_1"):
    return (int(customer.split("_")[1]), customer, branch, employee, 40, "Older", "Clerk", 30000, "Low",
            int(account.split("_")[1]), account, "Savings", 10.0, d(open_date) if open_date else None,
            None, status)
