"""Branch KPIs: period measures, ratios, risk, capital adequacy, account totals.

Two families live here. The *as-written* KPIs reproduce the bank's
established formulas exactly, including the ones whose result differs from
what the column name suggests (running sums over month totals, a
"previous month" taken from the previous row of the whole table, a
risk-weighted asset that multiplies two sums, account totals that run
over branches). The *corrected* KPIs compute what the names intend, by
calendar within each branch.

The as-written formulas depend on row order; here that order is an
explicit input (``STATEMENT_ORDER``); rows are ranked within a
branch-month, and what crosses its boundary comes from small tables per
month and per branch, so no step funnels the table through one task. Aggregates are always taken
before fan-out joins: the statement-by-investment join multiplies rows,
so every figure that sums over it is computed in closed form first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise import DEFAULT_RUN_TS
from branchwise.functions.dates import calendar_month, calendar_year
from branchwise.functions.labels import risk_class
from branchwise.functions.numbers import round_half_even, safe_divide, sum_or_zero
from branchwise.plans.dimensions import CUSTOMER_VALUES, branches, customer_branch, customer_first_row
from branchwise.plans.silver import typed

MONTH_KEYS = ["branch_id", "fin_year", "fin_month"]

# The five statement measures and the names of their period columns:
# (measure, month total, running year, previous month, previous year, total).
PERIOD_COLUMNS = (
    ("deposits", "current_month_deposits", "current_year_deposits", "pre_month_deposits",
     "pre_year_deposits", "total_deposit"),
    ("net_profit", "current_month_profit", "current_year_profit", "pre_month_profit",
     "pre_year_profit", "net_profit"),
    ("asset", "current_month_asset", "current_year_asset", "pre_month_asset",
     "pre_year_asset", "total_asset"),
    ("interest_income", "current_month_income", "current_year_income", "pre_month_income",
     "pre_year_income", "total_income"),
    ("loans", "current_month_loan", "current_year_loan", "pre_month_loan",
     "pre_year_loan", "total_loan"),
)
MEASURES = tuple(p[0] for p in PERIOD_COLUMNS)

# Row order of the statement table that the as-written formulas follow:
# branch id as text, then date, then the five measures, all ascending
# with nulls last. The remaining money columns only break full ties.
STATEMENT_ORDER = (
    "date", "deposits", "net_profit", "asset", "interest_income", "loans",
    "cash_balance", "interest_expense", "liabilites",
)

# Column order of the branch performance mart.
PERFORMANCE_COLUMNS = (
    "date", "cash_balance", "interest_expense", "liabilites", "branch_id",
    "current_month_deposits", "pre_month_deposits", "current_year_deposits",
    "current_month_profit", "pre_month_profit", "pre_year_deposits", "total_deposit",
    "current_month_asset", "pre_month_asset", "pre_month_loan", "current_month_loan",
    "current_year_profit", "pre_month_income", "pre_year_profit", "net_profit",
    "current_year_asset", "pre_year_asset", "total_asset", "current_year_loan",
    "pre_year_loan", "total_loan", "current_month_income", "current_year_income",
    "pre_year_income", "net_income", "loan_to_deposit_ratio", "net_interest_margin",
    "risk_weighted_asset", "fin_month", "fin_year", "risk_classification",
    "capital_adequate_ratio", "total_accounts", "current_total_accounts",
    "previous_month_accounts",
)


def _period_names():
    out = []
    for _, cm, cy, pm, py, tot in PERIOD_COLUMNS:
        out += [cm, cy, pm, py, tot]
    return out


PERIOD_OUTPUT = ["branch_id", "date", "fin_year", "fin_month"] + _period_names()


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add fin_year and fin_month: plain calendar parts, null for a null date."""
    return df.withColumns(
        {"fin_year": calendar_year(date_col), "fin_month": calendar_month(date_col)}
    )


def _within_order() -> list[Column]:
    return [F.asc_nulls_last(c) for c in STATEMENT_ORDER]


# ---------------------------------------------------------------- statements


def monthly_statements(statements: DataFrame) -> DataFrame:
    """Statement sums per branch and calendar month (null dates left out).

    ``statement_rows`` counts rows, repeats included; each money column
    sums with nulls adding 0 (an all-null month gives 0).
    """
    s = with_calendar(statements, "date").where(F.col("fin_year").isNotNull())
    money = ("cash_balance", "deposits", "loans", "interest_income", "interest_expense",
             "net_profit", "asset", "liabilites")
    return s.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("statement_rows"), *[sum_or_zero(c).alias(c) for c in money]
    )


def loan_to_deposit_by_month(statements: DataFrame) -> DataFrame:
    m = monthly_statements(statements)
    return m.select(
        *MONTH_KEYS,
        F.col("loans").alias("loans_total"),
        F.col("deposits").alias("deposits_total"),
        safe_divide("loans", "deposits").alias("loan_to_deposit_ratio"),
    )


def deposits_year_to_date(statements: DataFrame) -> DataFrame:
    """Deposits this month and year to date with the month's loan-to-deposit ratio."""
    m = monthly_statements(statements)
    ytd = Window.partitionBy("branch_id", "fin_year").orderBy("fin_month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return m.select(
        *MONTH_KEYS,
        F.col("deposits").alias("deposits_month"),
        F.sum("deposits").over(ytd).alias("deposits_ytd"),
        F.col("loans").alias("loans_month"),
        safe_divide("loans", "deposits").alias("loan_to_deposit_ratio"),
    )


def interest_margin(statements: DataFrame) -> DataFrame:
    """Per row: net interest income and margin over non-cash assets, to 2 places."""
    net_income = F.col("interest_income") - F.col("interest_expense")
    margin = round_half_even(safe_divide(net_income, F.col("asset") - F.col("cash_balance")))
    return statements.select(
        "branch_id", "date", net_income.alias("net_income"), margin.alias("net_interest_margin")
    )


def _order_key() -> list[Column]:
    """``STATEMENT_ORDER`` as struct fields whose ascending order puts nulls last."""
    fields = []
    for i, c in enumerate(STATEMENT_ORDER):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return fields


# How far back the as-written "previous year" figure looks, in rows.
YEAR_BACK_ROWS = 12


# The branch-month of a statement row. Rows without a date share one bucket after
# all others of their branch, so no step has to group or join on nulls.
BUCKET_KEYS = ["branch_id", "_year", "_month"]
NO_DATE = 99999


def _by_bucket(months: DataFrame) -> DataFrame:
    """A table keyed by ``MONTH_KEYS``, keyed by ``BUCKET_KEYS`` instead."""
    return months.withColumnsRenamed({"fin_year": "_year", "fin_month": "_month"})


def _newest(rows: Column) -> Column:
    """The last ``YEAR_BACK_ROWS`` elements of an array."""
    return F.slice(rows, F.greatest(F.size(rows) - (YEAR_BACK_ROWS - 1), F.lit(1)), YEAR_BACK_ROWS)


def branch_edges(buckets: DataFrame) -> DataFrame:
    """What a branch's first rows need from the branches before it in text order.

    ``_edge_last`` is the last row of the previous branch, ``_edge_back`` the
    year totals of the 12 rows before the branch. The window over all
    branches sees one row per branch.
    """
    ends = buckets.groupBy("branch_id").agg(F.max_by(
        F.struct(F.col("_last"), _newest(F.concat("_back", "_own")).alias("back")),
        F.struct("_year", "_month")).alias("_end"))
    w = Window.orderBy("branch_id")
    before = F.collect_list("_end.back").over(w.rowsBetween(-YEAR_BACK_ROWS, -1))
    return ends.select("branch_id", F.lag("_end._last").over(w).alias("_edge_last"),
                       _newest(F.flatten(before)).alias("_edge_back"))


def statement_buckets(s: DataFrame) -> DataFrame:
    """One row per (branch, year, month) bucket of the statement order.

    Holds what rows need from outside their own bucket: the branch's rows in
    earlier buckets, the bucket's month totals, the running-year total of the
    branch-year's earlier months, the year totals, the measures of the
    previous bucket's last row, and ``_back``, the year totals of the 12 rows
    before the bucket. Windows run within a branch, over its months; only the
    first 12 rows of a branch look further back, through ``branch_edges``.
    """
    dated = F.col("_year") != NO_DATE
    last = F.max(F.struct(*_order_key(), *[F.col(m).alias(m) for m in MEASURES]))
    b = s.groupBy(*BUCKET_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.when(dated, F.coalesce(F.sum(m), F.lit(0.0))).alias(f"_cm_{m}") for m in MEASURES],
        last.alias("_last"),
    ).repartition("branch_id")
    # Year totals and the earlier months' share share one ordered window.
    year = Window.partitionBy("branch_id", "_year").orderBy("_month")
    whole = year.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = year.rowsBetween(Window.unboundedPreceding, -1)
    b = b.select(
        "*",
        F.struct(*[F.sum(f"_cm_{m}").over(whole).alias(m) for m in MEASURES]).alias("_ys"),
        *[F.coalesce(F.sum(F.col(f"_cm_{m}") * F.col("_n")).over(earlier), F.lit(0.0)).alias(f"_cy0_{m}")
          for m in MEASURES],
    ).withColumn("_own", F.array_repeat("_ys", F.least("_n", F.lit(YEAR_BACK_ROWS)).cast("int")))
    branch = Window.partitionBy("branch_id").orderBy("_year", "_month")
    b = b.withColumns({
        "_off": F.coalesce(F.sum("_n").over(branch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_previous": F.lag("_last").over(branch),
        "_back": _newest(F.flatten(F.collect_list("_own").over(branch.rowsBetween(-YEAR_BACK_ROWS, -1)))),
    })
    previous = F.coalesce("_previous", "_edge_last")
    return b.join(branch_edges(b), "branch_id").select(
        *BUCKET_KEYS, "_off", "_ys", *[f"_cm_{m}" for m in MEASURES], *[f"_cy0_{m}" for m in MEASURES],
        *[previous[m].alias(f"_pl_{m}") for m in MEASURES],
        _newest(F.concat("_edge_back", "_back")).alias("_back"))


def period_measures_by_row_order(statements: DataFrame) -> DataFrame:
    """The five period measures by the as-written row-order formulas.

    Returns every statement row (branch ids are never null) with fin_year,
    fin_month, its position ``pos`` among the branch's rows in
    ``STATEMENT_ORDER`` and, per measure, the month total, the running year
    total of month totals, the previous row's raw value, the year total of
    the row 12 positions back and their sum. The raw measures stay under
    their own names; the profit total is in ``_total_net_profit`` (callers
    rename it).

    The statement rows are shuffled once, by ``BUCKET_KEYS``, and ranked
    within that bucket in one sort, which also gives the in-bucket previous
    row. Later steps on the same keys find the rows in place. The running
    year total is the earlier months' share (month total times rows, from the
    bucket table) plus this month's total times the row's rank. Values that
    cross a bucket boundary (the first row's previous row, the first twelve
    rows' year-back figure) come from the per-bucket table.
    """
    base = with_calendar(statements, "date").withColumns({
        "_year": F.coalesce("fin_year", F.lit(NO_DATE)), "_month": F.coalesce("fin_month", F.lit(NO_DATE))})
    ordered = Window.partitionBy(*BUCKET_KEYS).orderBy(*_within_order())
    s = base.withColumns({"_rank": F.row_number().over(ordered),
                          **{f"_lag_{m}": F.lag(m).over(ordered) for m in MEASURES}})
    j = s.join(statement_buckets(base), BUCKET_KEYS)

    out = {"pos": F.col("_off") + F.col("_rank") - 1}
    first = F.col("_rank") == 1
    near = F.col("_rank") <= YEAR_BACK_ROWS
    # Rank 1 looks at the 12th row before the bucket, rank 12 at the last one.
    picked = F.try_element_at("_back", F.least("_rank", F.lit(YEAR_BACK_ROWS)) - (YEAR_BACK_ROWS + 1))
    for m, cm, cy, pm, py, tot in PERIOD_COLUMNS:
        running = F.col(f"_cy0_{m}") + F.col(f"_cm_{m}") * F.col("_rank")
        year_back_sum = F.coalesce(F.when(near, picked[m]).otherwise(F.col("_ys")[m]), F.lit(0.0))
        out[cm] = F.col(f"_cm_{m}")
        out[cy] = running
        out[pm] = F.when(first, F.col(f"_pl_{m}")).otherwise(F.col(f"_lag_{m}"))
        out[py] = year_back_sum
        out["_total_" + m if tot == m else tot] = running + year_back_sum
    helpers = [c for c in j.columns if c.startswith(("_cm_", "_cy0_", "_lag_", "_pl_"))]
    return j.withColumns(out).drop(*helpers, "_off", "_rank", "_back", "_ys")


def with_month_capital(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Add the month's as-written capital ratio and the columns of ``months`` to dated rows.

    ``months`` has one row per branch-month with its ``risk_weighted_asset``;
    rows of other months drop out. In closed form, (P + K) / (f * R): the
    as-written formula sums over the statement-by-investment join, f
    statement rows times r investments; r cancels. f, P (profit totals) and K
    (cash) are windows over the rows' own partitioning, R comes from the
    month table.
    """
    month_w = Window.partitionBy(*BUCKET_KEYS)
    r = rows.where(F.col("_year") != NO_DATE).withColumns({
        "_f": F.count(F.lit(1)).over(month_w),
        "_p": F.coalesce(F.sum("_total_net_profit").over(month_w), F.lit(0.0)),
        "_k": F.coalesce(F.sum("cash_balance").over(month_w), F.lit(0.0)),
    })
    ratio = safe_divide(F.col("_p") + F.col("_k"), F.col("_f") * F.col("risk_weighted_asset"))
    return r.join(_by_bucket(months), BUCKET_KEYS).withColumn("capital_adequate_ratio", ratio).drop("_f", "_p", "_k")


def _period_select(df: DataFrame) -> DataFrame:
    cols = []
    for c in PERIOD_OUTPUT:
        cols.append(F.col("_total_net_profit").alias("net_profit") if c == "net_profit" else F.col(c))
    return df.select(*cols)


def monthly_period_measures(statements: DataFrame) -> DataFrame:
    """Calendar period measures per branch-month (the corrected definitions).

    Works on the month table (one row per branch-month), so the windows
    run over a branch's months, never over its raw rows.
    """
    m = monthly_statements(statements).withColumn(
        "_mi", F.col("fin_year") * 12 + F.col("fin_month") - 1
    )
    ytd = Window.partitionBy("branch_id", "fin_year").orderBy("fin_month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_month = Window.partitionBy("branch_id").orderBy("_mi").rangeBetween(-1, -1)
    prev_year = Window.partitionBy("branch_id").orderBy("fin_year").rangeBetween(-1, -1)
    cols = {}
    for meas, cm, cy, pm, py, tot in PERIOD_COLUMNS:
        cols[cm] = F.col(meas)
        cols[cy] = F.sum(meas).over(ytd)
        cols[pm] = F.coalesce(F.sum(meas).over(prev_month), F.lit(0.0))
        cols[py] = F.coalesce(F.sum(meas).over(prev_year), F.lit(0.0))
    m = m.withColumns(cols)
    totals = {}
    for meas, cm, cy, pm, py, tot in PERIOD_COLUMNS:
        # The profit total keeps a private name: net_profit holds the raw sum here.
        totals["_total_net_profit" if tot == meas else tot] = F.col(cy) + F.col(py)
    return m.withColumns(totals).drop("_mi")


def period_measures_by_calendar(statements: DataFrame) -> DataFrame:
    """Corrected period measures on every statement row (null-date rows get nulls)."""
    monthly = monthly_period_measures(statements)
    keep = [c for c in monthly.columns if c not in MEASURES and not c.startswith("_") or c.startswith("_total_")]
    keep = [c for c in keep if c not in ("statement_rows", "cash_balance", "interest_expense", "liabilites")]
    s = with_calendar(statements, "date")
    return s.join(monthly.select(*keep), MONTH_KEYS, "left")


# ------------------------------------------------------------- investments


def classified_investments(investments: DataFrame) -> DataFrame:
    return investments.withColumn("risk_classification", risk_class("risk_weight_percent"))


def risk_weighted_by_month(investments: DataFrame) -> DataFrame:
    """As written: month's total amount times total weight / 100 (a product of sums)."""
    i = with_calendar(investments, "investment_date").where(F.col("fin_year").isNotNull())
    g = i.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("investments"),
        sum_or_zero("investment_amount").alias("amount_total"),
        F.sum("risk_weight_percent").cast("bigint").alias("weight_total"),
    )
    return g.withColumn(
        "risk_weighted_asset", F.col("amount_total") * F.col("weight_total") / F.lit(100.0)
    )


def risk_weighted_by_month_corrected(investments: DataFrame) -> DataFrame:
    """Corrected: sum of each investment's amount times its own weight / 100."""
    i = with_calendar(investments, "investment_date").where(F.col("fin_year").isNotNull())
    weighted = F.col("investment_amount") * F.col("risk_weight_percent") / F.lit(100.0)
    return i.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("investments"),
        sum_or_zero("investment_amount").alias("amount_total"),
        F.max("risk_weight_percent").cast("bigint").alias("max_weight"),
        sum_or_zero(weighted).alias("risk_weighted_asset"),
    )


def exposure_by_risk_class(investments: DataFrame) -> DataFrame:
    i = classified_investments(with_calendar(investments, "investment_date")).where(
        F.col("fin_year").isNotNull()
    )
    weighted = F.col("investment_amount") * F.col("risk_weight_percent") / F.lit(100.0)
    return i.groupBy(*MONTH_KEYS, "risk_classification").agg(
        F.count(F.lit(1)).alias("investments"),
        sum_or_zero("investment_amount").alias("amount_total"),
        sum_or_zero(weighted).alias("weighted_amount"),
    )


# ----------------------------------------------------------------- capital


def capital_ratio_by_month(period_rows: DataFrame, rwa: DataFrame) -> DataFrame:
    """As written, in closed form: (P + K) / (f * R) per branch-month.

    The as-written formula sums over the statement-by-investment join: f statement
    rows times r investments. r cancels, so the month needs only f, the
    sum P of the profit totals, the cash sum K and the month's R; the
    fan-out is never materialised.
    """
    p = period_rows.where(F.col("fin_year").isNotNull()).groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("_f"),
        sum_or_zero("_total_net_profit").alias("_p"),
        sum_or_zero("cash_balance").alias("_k"),
    )
    j = p.join(rwa.select(*MONTH_KEYS, "risk_weighted_asset"), MONTH_KEYS, "inner")
    ratio = safe_divide(F.col("_p") + F.col("_k"), F.col("_f") * F.col("risk_weighted_asset"))
    return j.select(*MONTH_KEYS, "risk_weighted_asset", ratio.alias("capital_adequate_ratio"))


def capital_ratio_by_month_corrected(statements: DataFrame, rwa_corrected: DataFrame) -> DataFrame:
    m = monthly_statements(statements)
    j = m.join(rwa_corrected, MONTH_KEYS, "inner")
    ratio = safe_divide(F.col("net_profit") + F.col("cash_balance"), F.col("risk_weighted_asset"))
    return j.select(
        *MONTH_KEYS,
        "risk_weighted_asset",
        ratio.alias("capital_adequate_ratio"),
        risk_class("max_weight").alias("risk_classification"),
    )


# ---------------------------------------------------------------- accounts


def account_totals_by_branch(accounts: DataFrame) -> DataFrame:
    """As written: accounts per branch, with running totals over branches in text order.

    Accounts are counted per customer before the join with the customer
    dimension, so a customer with very many account rows costs one row.
    The running total is a window over one row per branch.
    """
    per_customer = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), customer_first_row().alias("_first")
    )
    j = per_customer.select("_n", F.col("_first.branch_id").alias("branch_id")).where(
        F.col("branch_id").isNotNull()
    )
    totals = j.groupBy("branch_id").agg(F.sum("_n").cast("bigint").alias("total_accounts"))
    run = Window.orderBy("branch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = totals.withColumn("current_total_accounts", F.sum("total_accounts").over(run).cast("bigint"))
    return totals.withColumn(
        "previous_month_accounts", (F.col("current_total_accounts") - F.col("total_accounts")).cast("bigint")
    )


def account_openings_by_month(accounts: DataFrame) -> DataFrame:
    """Corrected: distinct accounts opened per branch-month with running totals."""
    opened = (
        accounts.where(F.col("account_open_date").isNotNull())
        .groupBy("account_id")
        .agg(F.min(F.struct("account_open_date", "customer_id")).alias("_first"))
        .select("account_id", F.col("_first.account_open_date").alias("open_date"),
                F.col("_first.customer_id").alias("customer_id"))
    )
    per = opened.join(customer_branch(accounts), "customer_id", "inner").withColumns(
        {"acc_year": F.year("open_date"), "acc_month": F.month("open_date")}
    )
    g = per.groupBy("branch_id", "acc_year", "acc_month").agg(
        F.count(F.lit(1)).alias("accounts_opened")
    )
    run = Window.partitionBy("branch_id").orderBy("acc_year", "acc_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    g = g.withColumn("current_total_accounts", F.sum("accounts_opened").over(run).cast("bigint"))
    return g.withColumn(
        "previous_month_accounts", F.col("current_total_accounts") - F.col("accounts_opened")
    )


def enriched_accounts(accounts: DataFrame) -> DataFrame:
    # Branch totals go to the customers, one row each; accounts then join once, by customer.
    customers = customer_branch(accounts).join(account_totals_by_branch(accounts), "branch_id")
    a = accounts.select(
        "account_skey", "account_id", "customer_id", "account_type", "balance",
        "account_open_date", "account_end_date", "status",
    )
    j = a.join(customers, "customer_id")
    return j.select(
        "account_skey", "account_id", "customer_id", "branch_id", "account_type", "balance",
        "account_open_date", "account_end_date", "status",
        F.year("account_open_date").alias("acc_year"),
        F.month("account_open_date").alias("acc_month"),
        "total_accounts", "current_total_accounts", "previous_month_accounts",
    )


# -------------------------------------------------------------------- marts


def performance_mart(statements: DataFrame, investments: DataFrame, accounts: DataFrame) -> DataFrame:
    """The 40-column branch performance mart, as written.

    Month and branch figures are merged into one small table first, so the
    statement rows meet one join with it and the fan-out join with the
    investments, all on the keys they are already partitioned by.
    """
    months = risk_weighted_by_month(investments).select(*MONTH_KEYS, "risk_weighted_asset").join(
        account_totals_by_branch(accounts), "branch_id")
    rows = with_month_capital(period_measures_by_row_order(statements), months)

    net_income = F.col("interest_income") - F.col("interest_expense")
    margin = round_half_even(safe_divide(net_income, F.col("asset") - F.col("cash_balance")))
    rows = rows.withColumns({
        "net_income": net_income, "net_interest_margin": margin,
        "loan_to_deposit_ratio": safe_divide("current_month_loan", "current_month_deposits"),
    })
    inv = classified_investments(with_calendar(investments, "investment_date")).where(
        F.col("fin_year").isNotNull()
    ).select(*MONTH_KEYS, "risk_classification")
    j = rows.join(_by_bucket(inv), BUCKET_KEYS)
    cols = [F.col("_total_net_profit").alias("net_profit") if c == "net_profit" else F.col(c)
            for c in PERFORMANCE_COLUMNS]
    return j.select(*cols)


def comparison_by_branch_year(statements: DataFrame, investments: DataFrame,
                              accounts: DataFrame, branch_employee: DataFrame) -> DataFrame:
    """As written: the first performance row of each branch-year, with the branch name.

    "First" is the earliest statement row in ``STATEMENT_ORDER`` among
    those that reach the mart; found with a min over (position, values)
    on statement rows, before any fan-out.
    """
    # A row reaches the mart when its month has a capital ratio (so at least
    # one dated investment) and its branch has accounts.
    months = risk_weighted_by_month(investments).select(*MONTH_KEYS, "risk_weighted_asset").join(
        account_totals_by_branch(accounts), "branch_id", "left_semi")
    reach = with_month_capital(period_measures_by_row_order(statements), months)
    first = reach.groupBy("branch_id", "fin_year").agg(
        F.min(F.struct("pos", "total_deposit", "total_loan", "capital_adequate_ratio")).alias("_f")
    )
    names = branches(branch_employee).select("branch_id", "branch_name")
    return first.join(names, "branch_id", "left").select(
        "branch_id", "branch_name", "fin_year",
        F.col("_f.total_deposit").alias("total_deposit"),
        F.col("_f.total_loan").alias("total_loan"),
        F.col("_f.capital_adequate_ratio").alias("capital_adequate_ratio"),
    )


def comparison_by_branch_year_corrected(statements: DataFrame, investments: DataFrame,
                                        accounts: DataFrame, branch_employee: DataFrame) -> DataFrame:
    """Corrected: figures as of each branch-year's latest month with statements and investments."""
    monthly = monthly_period_measures(statements)
    capital = capital_ratio_by_month_corrected(statements, risk_weighted_by_month_corrected(investments))
    totals = account_totals_by_branch(accounts).select("branch_id")
    months = capital.join(totals, "branch_id", "left_semi").join(
        monthly.select(*MONTH_KEYS, "total_deposit", "total_loan"), MONTH_KEYS, "inner"
    )
    latest = months.groupBy("branch_id", "fin_year").agg(
        F.max(F.struct("fin_month", "total_deposit", "total_loan", "capital_adequate_ratio")).alias("_l")
    )
    names = branches(branch_employee).select("branch_id", "branch_name")
    return latest.join(names, "branch_id", "left").select(
        "branch_id", "branch_name", "fin_year",
        F.col("_l.fin_month").alias("fin_month"),
        F.col("_l.total_deposit").alias("total_deposit"),
        F.col("_l.total_loan").alias("total_loan"),
        F.col("_l.capital_adequate_ratio").alias("capital_adequate_ratio"),
    )


def performance_mart_corrected(statements: DataFrame, investments: DataFrame,
                               accounts: DataFrame) -> DataFrame:
    """One row per branch-month with statements and investments, by the corrected rules.

    Period measures by calendar, net income and margin on the month's
    sums, the loan-to-deposit ratio, risk-weighted assets as the sum of
    weighted amounts, the class of the month's largest weight, the
    capital ratio on raw profit, and the branch's accounts opened up to
    that month (carried forward over months without openings).
    """
    monthly = monthly_period_measures(statements)
    rwa = risk_weighted_by_month_corrected(investments)
    capital = capital_ratio_by_month_corrected(statements, rwa)
    m = monthly.join(rwa.select(*MONTH_KEYS, "investments", "amount_total"), MONTH_KEYS, "inner").join(
        capital, MONTH_KEYS, "inner"
    )
    net_income = F.col("interest_income") - F.col("interest_expense")
    m = m.withColumns({
        "net_income": net_income,
        "net_interest_margin": round_half_even(
            safe_divide(net_income, F.col("asset") - F.col("cash_balance"))),
        "loan_to_deposit_ratio": safe_divide("loans", "deposits"),
        "_mi": F.col("fin_year") * 12 + F.col("fin_month"),
    })
    openings = account_openings_by_month(accounts).select(
        "branch_id", (F.col("acc_year") * 12 + F.col("acc_month")).alias("_mi"),
        "current_total_accounts",
    )
    # As-of lookup: the latest opening month at or before each mart month,
    # as one window per branch over months (bounded by the calendar).
    tagged = m.select("branch_id", "_mi", F.lit(None).cast("bigint").alias("current_total_accounts"),
                      F.lit(1).alias("_is_mart")).unionByName(
        openings.withColumn("_is_mart", F.lit(0)))
    asof = Window.partitionBy("branch_id").orderBy("_mi", "_is_mart").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = tagged.withColumn(
        "_acc", F.coalesce(F.last("current_total_accounts", ignorenulls=True).over(asof), F.lit(0))
    ).where(F.col("_is_mart") == 1).select("branch_id", "_mi", F.col("_acc").cast("bigint").alias("accounts_to_date"))
    out = m.join(carried, ["branch_id", "_mi"], "left")
    cols = ["branch_id", "fin_year", "fin_month", "statement_rows", "cash_balance",
            "interest_expense", "liabilites"] + _period_names_corrected() + [
        "net_income", "net_interest_margin", "loan_to_deposit_ratio", "investments",
        "amount_total", "risk_weighted_asset", "risk_classification", "capital_adequate_ratio",
        "accounts_to_date"]
    return out.withColumnsRenamed({"_total_net_profit": "net_profit_total"}).select(*cols)


def _period_names_corrected():
    out = []
    for m, cm, cy, pm, py, tot in PERIOD_COLUMNS:
        out += [cm, cy, pm, py, "net_profit_total" if tot == m else tot]
    return out


# ------------------------------------------------------- runnable queries


def _statements(spark, bronze_dir, run_ts=DEFAULT_RUN_TS):
    return typed(spark, bronze_dir, "tb_branch_financial_statement", run_ts)


def _investments(spark, bronze_dir, run_ts=DEFAULT_RUN_TS):
    return typed(spark, bronze_dir, "tb_risk_weighted_asset", run_ts)


def _accounts(spark, bronze_dir, run_ts=DEFAULT_RUN_TS):
    return typed(spark, bronze_dir, "tb_customer_account", run_ts)


def branch_deposits_ytd(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per branch-month: deposits this month and year to date, loans, loan-to-deposit ratio."""
    return deposits_year_to_date(_statements(spark, bronze_dir))


def statement_monthly_rollup(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Statement money columns summed per branch and calendar month."""
    m = monthly_statements(_statements(spark, bronze_dir))
    return m.select(*MONTH_KEYS, F.col("statement_rows").cast("bigint"), "cash_balance", "deposits",
                    "loans", "interest_income", "interest_expense", "net_profit", "asset", "liabilites")


def loan_to_deposit_ratio(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Loans over deposits per branch and calendar month."""
    return loan_to_deposit_by_month(_statements(spark, bronze_dir))


def net_interest_margin(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per statement row: net interest income and margin, rounded half to even."""
    return interest_margin(_statements(spark, bronze_dir))


def period_measures(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Period measures by the as-written row-order formulas."""
    return _period_select(period_measures_by_row_order(_statements(spark, bronze_dir)))


def period_measures_corrected(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Period measures by calendar within each branch."""
    return _period_select(period_measures_by_calendar(_statements(spark, bronze_dir)))


def risk_classification(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each investment labelled High, Medium or Low Risk by its weight."""
    return classified_investments(_investments(spark, bronze_dir)).select(
        "investment_id", "branch_id", "investment_date", "investment_amount",
        "risk_weight_percent", "risk_classification")


def risk_weighted_asset(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Risk-weighted assets per branch-month as a product of sums."""
    return risk_weighted_by_month(_investments(spark, bronze_dir))


def risk_weighted_asset_corrected(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Risk-weighted assets per branch-month as a sum of weighted amounts."""
    return risk_weighted_by_month_corrected(_investments(spark, bronze_dir))


def investment_exposure_by_risk_class(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Investment count, amount and weighted amount per branch, month and risk class."""
    return exposure_by_risk_class(_investments(spark, bronze_dir))


def capital_adequacy_ratio(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Capital adequacy per branch-month by the as-written formula."""
    rows = period_measures_by_row_order(_statements(spark, bronze_dir))
    return capital_ratio_by_month(rows, risk_weighted_by_month(_investments(spark, bronze_dir)))


def capital_adequacy_ratio_corrected(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Capital adequacy per branch-month on raw profit over corrected risk-weighted assets."""
    return capital_ratio_by_month_corrected(
        _statements(spark, bronze_dir), risk_weighted_by_month_corrected(_investments(spark, bronze_dir)))


def branch_account_totals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Accounts per branch with running totals over branches in text order."""
    return account_totals_by_branch(_accounts(spark, bronze_dir))


def branch_account_totals_corrected(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Accounts opened per branch-month with the branch's running totals."""
    return account_openings_by_month(_accounts(spark, bronze_dir)).select(
        "branch_id", "acc_year", "acc_month", F.col("accounts_opened").cast("bigint"),
        "current_total_accounts", F.col("previous_month_accounts").cast("bigint"))


def account_enriched(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Account rows with their customer's branch, opening month and branch totals."""
    return enriched_accounts(_accounts(spark, bronze_dir))


def branch_performance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The 40-column branch KPI mart by the as-written formulas."""
    return performance_mart(_statements(spark, bronze_dir), _investments(spark, bronze_dir),
                            _accounts(spark, bronze_dir))


def branch_performance_corrected(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The branch KPI mart by corrected calendar rules, one row per branch-month."""
    return performance_mart_corrected(_statements(spark, bronze_dir), _investments(spark, bronze_dir),
                                      _accounts(spark, bronze_dir))


def branch_comparison(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per branch-year: the first performance row's totals and capital ratio."""
    return comparison_by_branch_year(
        _statements(spark, bronze_dir), _investments(spark, bronze_dir), _accounts(spark, bronze_dir),
        typed(spark, bronze_dir, "tb_branch_employee"))


def branch_comparison_corrected(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per branch-year: totals and capital ratio as of the latest complete month."""
    return comparison_by_branch_year_corrected(
        _statements(spark, bronze_dir), _investments(spark, bronze_dir), _accounts(spark, bronze_dir),
        typed(spark, bronze_dir, "tb_branch_employee"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same KPIs, written straight from their
# definitions (single-node windows are fine there). The tests compare the
# Spark plans with them; ``s_*`` are the typed tables of
# ``branchwise.plans.silver.with_typed_tables``.

_MONTHLY_SQL = """
monthly AS (
  SELECT branch_id, year(date) AS fin_year, month(date) AS fin_month,
         count(*) AS statement_rows,
         coalesce(sum(cash_balance), 0) AS cash_balance, coalesce(sum(deposits), 0) AS deposits,
         coalesce(sum(loans), 0) AS loans, coalesce(sum(interest_income), 0) AS interest_income,
         coalesce(sum(interest_expense), 0) AS interest_expense,
         coalesce(sum(net_profit), 0) AS net_profit, coalesce(sum(asset), 0) AS asset,
         coalesce(sum(liabilites), 0) AS liabilites
  FROM s_statement WHERE date IS NOT NULL GROUP BY ALL
)"""

DEPOSITS_YTD_SQL = f"""
WITH {_MONTHLY_SQL}
SELECT branch_id, fin_year, fin_month, deposits AS deposits_month,
       sum(deposits) OVER (PARTITION BY branch_id, fin_year ORDER BY fin_month) AS deposits_ytd,
       loans AS loans_month, loans / nullif(deposits, 0) AS loan_to_deposit_ratio
FROM monthly
"""

STATEMENT_ROLLUP_SQL = f"""
WITH {_MONTHLY_SQL}
SELECT * FROM monthly
"""

LOAN_TO_DEPOSIT_SQL = f"""
WITH {_MONTHLY_SQL}
SELECT branch_id, fin_year, fin_month, loans AS loans_total, deposits AS deposits_total,
       loans / nullif(deposits, 0) AS loan_to_deposit_ratio
FROM monthly
"""

NET_INTEREST_MARGIN_SQL = """
SELECT branch_id, date, interest_income - interest_expense AS net_income,
       round_even((interest_income - interest_expense) / nullif(asset - cash_balance, 0) * 100, 0) / 100
         AS net_interest_margin
FROM s_statement
"""


def _row_order_sql() -> str:
    order = ", ".join(f"{c} NULLS LAST" for c in ("branch_id",) + STATEMENT_ORDER)
    month_cols, run_cols, out_cols = [], [], []
    for m, cm, cy, pm, py, tot in PERIOD_COLUMNS:
        month_cols.append(
            f"CASE WHEN fin_year IS NOT NULL THEN coalesce(sum({m}) OVER "
            f"(PARTITION BY branch_id, fin_year, fin_month), 0) END AS cm_{m}, "
            f"CASE WHEN fin_year IS NOT NULL THEN coalesce(sum({m}) OVER "
            f"(PARTITION BY branch_id, fin_year), 0) END AS ys_{m}"
        )
        run_cols.append(
            f"sum(cm_{m}) OVER (PARTITION BY branch_id, fin_year ORDER BY pos "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cy_{m}, "
            f"lag({m}) OVER (ORDER BY pos) AS pm_{m}, "
            f"coalesce(lag(ys_{m}, 12) OVER (ORDER BY pos), 0) AS py_{m}"
        )
        out_cols.append(
            f"cm_{m} AS {cm}, cy_{m} AS {cy}, pm_{m} AS {pm}, py_{m} AS {py}, cy_{m} + py_{m} AS {tot}"
        )
    return f"""
WITH o AS (
  SELECT *, year(date) AS fin_year, month(date) AS fin_month,
         row_number() OVER (ORDER BY {order}) AS pos
  FROM s_statement
), g AS (SELECT *, {', '.join(month_cols)} FROM o),
r AS (SELECT *, {', '.join(run_cols)} FROM g),
pm AS (
  SELECT pos, branch_id, date, fin_year, fin_month, cash_balance, interest_expense, interest_income,
         asset, liabilites, {', '.join(out_cols)}
  FROM r
)"""


PERIOD_MEASURES_SQL = _row_order_sql() + f"\nSELECT {', '.join(PERIOD_OUTPUT)} FROM pm\n"


def _calendar_sql() -> str:
    cols = []
    for m, cm, cy, pm, py, tot in PERIOD_COLUMNS:
        cols.append(
            f"{m} AS {cm}, "
            f"sum({m}) OVER (PARTITION BY branch_id, fin_year ORDER BY fin_month) AS {cy}, "
            f"coalesce((SELECT x.{m} FROM monthly x WHERE x.branch_id = monthly.branch_id AND "
            f"x.fin_year * 12 + x.fin_month = monthly.fin_year * 12 + monthly.fin_month - 1), 0) AS {pm}, "
            f"coalesce((SELECT sum(x.{m}) FROM monthly x WHERE x.branch_id = monthly.branch_id AND "
            f"x.fin_year = monthly.fin_year - 1), 0) AS {py}"
        )
    totals = ", ".join(f"{cy} + {py} AS {tot}" for m, cm, cy, pm, py, tot in PERIOD_COLUMNS)
    return f"""
WITH {_MONTHLY_SQL},
mp AS (SELECT branch_id, fin_year, fin_month, {', '.join(cols)} FROM monthly),
mt AS (SELECT *, {totals} FROM mp)"""


PERIOD_MEASURES_CORRECTED_SQL = _calendar_sql() + f"""
SELECT s.branch_id, s.date, year(s.date) AS fin_year, month(s.date) AS fin_month,
       {', '.join('mt.' + c for c in _period_names())}
FROM s_statement s LEFT JOIN mt
  ON s.branch_id = mt.branch_id AND year(s.date) = mt.fin_year AND month(s.date) = mt.fin_month
"""

RISK_CLASSIFICATION_SQL = """
SELECT investment_id, branch_id, investment_date, investment_amount, risk_weight_percent,
       CASE WHEN risk_weight_percent >= 50 THEN 'High Risk'
            WHEN risk_weight_percent >= 30 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_classification
FROM s_investment
"""

_RWA_SQL = """
rwa AS (
  SELECT branch_id, year(investment_date) AS fin_year, month(investment_date) AS fin_month,
         count(*) AS investments, coalesce(sum(investment_amount), 0) AS amount_total,
         CAST(sum(risk_weight_percent) AS BIGINT) AS weight_total,
         coalesce(sum(investment_amount), 0) * sum(risk_weight_percent) / 100 AS risk_weighted_asset
  FROM s_investment WHERE investment_date IS NOT NULL GROUP BY ALL
)"""

_RWA_CORRECTED_SQL = """
rwac AS (
  SELECT branch_id, year(investment_date) AS fin_year, month(investment_date) AS fin_month,
         count(*) AS investments, coalesce(sum(investment_amount), 0) AS amount_total,
         max(risk_weight_percent) AS max_weight,
         coalesce(sum(investment_amount * risk_weight_percent / 100), 0) AS risk_weighted_asset
  FROM s_investment WHERE investment_date IS NOT NULL GROUP BY ALL
)"""

RISK_WEIGHTED_ASSET_SQL = f"WITH {_RWA_SQL} SELECT * FROM rwa"
RISK_WEIGHTED_ASSET_CORRECTED_SQL = f"WITH {_RWA_CORRECTED_SQL} SELECT * FROM rwac"

INVESTMENT_EXPOSURE_SQL = """
SELECT branch_id, year(investment_date) AS fin_year, month(investment_date) AS fin_month,
       CASE WHEN risk_weight_percent >= 50 THEN 'High Risk'
            WHEN risk_weight_percent >= 30 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_classification,
       count(*) AS investments, coalesce(sum(investment_amount), 0) AS amount_total,
       coalesce(sum(investment_amount * risk_weight_percent / 100), 0) AS weighted_amount
FROM s_investment WHERE investment_date IS NOT NULL GROUP BY ALL
"""

_CAPITAL_SQL = f"""{_RWA_SQL},
cap AS (
  SELECT p.branch_id, p.fin_year, p.fin_month, r.risk_weighted_asset,
         (sum(p.net_profit) + coalesce(sum(p.cash_balance), 0)) / nullif(count(*) * r.risk_weighted_asset, 0)
           AS capital_adequate_ratio
  FROM pm p JOIN rwa r USING (branch_id, fin_year, fin_month)
  WHERE p.date IS NOT NULL
  GROUP BY p.branch_id, p.fin_year, p.fin_month, r.risk_weighted_asset
)"""

CAPITAL_ADEQUACY_SQL = _row_order_sql() + f", {_CAPITAL_SQL}\nSELECT * FROM cap\n"

CAPITAL_ADEQUACY_CORRECTED_SQL = f"""
WITH {_MONTHLY_SQL}, {_RWA_CORRECTED_SQL}
SELECT branch_id, fin_year, fin_month, r.risk_weighted_asset,
       (m.net_profit + m.cash_balance) / nullif(r.risk_weighted_asset, 0) AS capital_adequate_ratio,
       CASE WHEN r.max_weight >= 50 THEN 'High Risk'
            WHEN r.max_weight >= 30 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_classification
FROM monthly m JOIN rwac r USING (branch_id, fin_year, fin_month)
"""

_CUSTOMER_FIELDS = ", ".join(f"{c} := {c}" for c in CUSTOMER_VALUES)
CUSTOMER_BRANCH_SQL = f"""
cust AS (
  SELECT customer_id, min(struct_pack(a := account_id, {_CUSTOMER_FIELDS})).branch_id AS branch_id
  FROM s_account GROUP BY customer_id
),
acct_totals AS (
  SELECT c.branch_id, count(*) AS total_accounts FROM s_account a JOIN cust c USING (customer_id)
  WHERE c.branch_id IS NOT NULL GROUP BY c.branch_id
),
bat AS (
  SELECT branch_id, total_accounts,
         CAST(sum(total_accounts) OVER (ORDER BY branch_id) AS BIGINT) AS current_total_accounts,
         CAST(coalesce(sum(total_accounts) OVER (ORDER BY branch_id ROWS BETWEEN UNBOUNDED PRECEDING
              AND 1 PRECEDING), 0) AS BIGINT) AS previous_month_accounts
  FROM acct_totals
)"""

BRANCH_ACCOUNT_TOTALS_SQL = f"WITH {CUSTOMER_BRANCH_SQL} SELECT * FROM bat"

BRANCH_ACCOUNT_TOTALS_CORRECTED_SQL = f"""
WITH {CUSTOMER_BRANCH_SQL},
opened AS (
  SELECT account_id, min(account_open_date) AS open_date,
         arg_min(customer_id, account_open_date) AS customer_id
  FROM s_account WHERE account_open_date IS NOT NULL GROUP BY account_id
),
g AS (
  SELECT c.branch_id, year(o.open_date) AS acc_year, month(o.open_date) AS acc_month,
         count(*) AS accounts_opened
  FROM opened o JOIN cust c USING (customer_id) GROUP BY ALL
)
SELECT branch_id, acc_year, acc_month, accounts_opened,
       CAST(sum(accounts_opened) OVER (PARTITION BY branch_id ORDER BY acc_year, acc_month) AS BIGINT)
         AS current_total_accounts,
       CAST(sum(accounts_opened) OVER (PARTITION BY branch_id ORDER BY acc_year, acc_month)
            - accounts_opened AS BIGINT) AS previous_month_accounts
FROM g
"""

ACCOUNT_ENRICHED_SQL = f"""
WITH {CUSTOMER_BRANCH_SQL}
SELECT a.account_skey, a.account_id, a.customer_id, c.branch_id, a.account_type, a.balance,
       a.account_open_date, a.account_end_date, a.status,
       year(a.account_open_date) AS acc_year, month(a.account_open_date) AS acc_month,
       b.total_accounts, b.current_total_accounts, b.previous_month_accounts
FROM s_account a JOIN cust c USING (customer_id) JOIN bat b ON b.branch_id = c.branch_id
"""

BRANCH_PERFORMANCE_SQL = _row_order_sql() + f""", {_CAPITAL_SQL}, {CUSTOMER_BRANCH_SQL}, {_MONTHLY_SQL},
inv AS (
  SELECT branch_id, year(investment_date) AS fin_year, month(investment_date) AS fin_month,
         CASE WHEN risk_weight_percent >= 50 THEN 'High Risk'
              WHEN risk_weight_percent >= 30 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_classification
  FROM s_investment WHERE investment_date IS NOT NULL
)
SELECT p.date, p.cash_balance, p.interest_expense, p.liabilites, p.branch_id,
       p.current_month_deposits, p.pre_month_deposits, p.current_year_deposits,
       p.current_month_profit, p.pre_month_profit, p.pre_year_deposits, p.total_deposit,
       p.current_month_asset, p.pre_month_asset, p.pre_month_loan, p.current_month_loan,
       p.current_year_profit, p.pre_month_income, p.pre_year_profit, p.net_profit,
       p.current_year_asset, p.pre_year_asset, p.total_asset, p.current_year_loan,
       p.pre_year_loan, p.total_loan, p.current_month_income, p.current_year_income,
       p.pre_year_income, p.interest_income - p.interest_expense AS net_income,
       m.loans / nullif(m.deposits, 0) AS loan_to_deposit_ratio,
       round_even((p.interest_income - p.interest_expense) / nullif(p.asset - p.cash_balance, 0) * 100, 0) / 100
         AS net_interest_margin,
       c.risk_weighted_asset, p.fin_month, p.fin_year, i.risk_classification, c.capital_adequate_ratio,
       b.total_accounts, b.current_total_accounts, b.previous_month_accounts
FROM pm p
JOIN cap c USING (branch_id, fin_year, fin_month)
JOIN monthly m USING (branch_id, fin_year, fin_month)
JOIN inv i USING (branch_id, fin_year, fin_month)
JOIN bat b ON b.branch_id = p.branch_id
WHERE p.date IS NOT NULL
"""

BRANCH_COMPARISON_SQL = _row_order_sql() + f""", {_CAPITAL_SQL}, {CUSTOMER_BRANCH_SQL},
branch AS (
  SELECT branch_id, min(struct_pack(e := employee_id, n := branch_name)).n AS branch_name
  FROM s_employee GROUP BY branch_id
),
reach AS (
  SELECT p.branch_id, p.fin_year, p.pos, p.total_deposit, p.total_loan, c.capital_adequate_ratio
  FROM pm p JOIN cap c USING (branch_id, fin_year, fin_month)
  WHERE p.date IS NOT NULL AND p.branch_id IN (SELECT branch_id FROM bat)
)
SELECT branch_id, branch_name, fin_year, f.total_deposit, f.total_loan, f.capital_adequate_ratio
FROM (
  SELECT r.branch_id, b.branch_name, r.fin_year,
         min(struct_pack(p := r.pos, total_deposit := r.total_deposit, total_loan := r.total_loan,
                         capital_adequate_ratio := r.capital_adequate_ratio)) AS f
  FROM reach r LEFT JOIN branch b USING (branch_id)
  GROUP BY r.branch_id, b.branch_name, r.fin_year
)
"""

BRANCH_COMPARISON_CORRECTED_SQL = _calendar_sql() + f""", {_RWA_CORRECTED_SQL}, {CUSTOMER_BRANCH_SQL},
branch AS (
  SELECT branch_id, min(struct_pack(e := employee_id, n := branch_name)).n AS branch_name
  FROM s_employee GROUP BY branch_id
),
capc AS (
  SELECT branch_id, fin_year, fin_month,
         (m.net_profit + m.cash_balance) / nullif(r.risk_weighted_asset, 0) AS capital_adequate_ratio
  FROM monthly m JOIN rwac r USING (branch_id, fin_year, fin_month)
  WHERE branch_id IN (SELECT branch_id FROM bat)
),
latest AS (SELECT branch_id, fin_year, max(fin_month) AS fin_month FROM capc GROUP BY ALL)
SELECT l.branch_id, b.branch_name, l.fin_year, l.fin_month, mt.total_deposit, mt.total_loan,
       c.capital_adequate_ratio
FROM latest l JOIN capc c USING (branch_id, fin_year, fin_month)
JOIN mt USING (branch_id, fin_year, fin_month)
LEFT JOIN branch b ON b.branch_id = l.branch_id
"""

# Query name -> reference SQL (before the typed-table CTEs are added).
REFERENCE_SQL = {
    "branch_deposits_ytd": DEPOSITS_YTD_SQL,
    "statement_monthly_rollup": STATEMENT_ROLLUP_SQL,
    "loan_to_deposit_ratio": LOAN_TO_DEPOSIT_SQL,
    "net_interest_margin": NET_INTEREST_MARGIN_SQL,
    "period_measures": PERIOD_MEASURES_SQL,
    "period_measures_corrected": PERIOD_MEASURES_CORRECTED_SQL,
    "risk_classification": RISK_CLASSIFICATION_SQL,
    "risk_weighted_asset": RISK_WEIGHTED_ASSET_SQL,
    "risk_weighted_asset_corrected": RISK_WEIGHTED_ASSET_CORRECTED_SQL,
    "investment_exposure_by_risk_class": INVESTMENT_EXPOSURE_SQL,
    "capital_adequacy_ratio": CAPITAL_ADEQUACY_SQL,
    "capital_adequacy_ratio_corrected": CAPITAL_ADEQUACY_CORRECTED_SQL,
    "branch_account_totals": BRANCH_ACCOUNT_TOTALS_SQL,
    "branch_account_totals_corrected": BRANCH_ACCOUNT_TOTALS_CORRECTED_SQL,
    "account_enriched": ACCOUNT_ENRICHED_SQL,
    "branch_performance": BRANCH_PERFORMANCE_SQL,
    "branch_comparison": BRANCH_COMPARISON_SQL,
    "branch_comparison_corrected": BRANCH_COMPARISON_CORRECTED_SQL,
}
