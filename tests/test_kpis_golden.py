"""Worked cases for the KPI formulas, both as written and corrected."""

import pytest

from branchwise.plans import kpis
from tests.frames import ACCOUNT, INVESTMENT, STATEMENT, account_row, d, statement_row

# Six statements: two branches, a month with two rows, a gap month, and a
# branch change that the as-written previous month crosses.
GOLDEN = [
    statement_row("B_1", "2023-11-28", 100, net_profit=10, cash=5),
    statement_row("B_1", "2023-12-28", 200, net_profit=20, cash=5),
    statement_row("B_1", "2024-01-10", 300, net_profit=30, cash=5),
    statement_row("B_1", "2024-01-20", 50, net_profit=5, cash=5),
    statement_row("B_1", "2024-03-28", 400, net_profit=40, cash=5),
    statement_row("B_2", "2024-01-28", 1000, net_profit=100, cash=50),
]


@pytest.fixture()
def statements(spark):
    return spark.createDataFrame(GOLDEN, STATEMENT)


def by_date(rows):
    return {(r.branch_id, str(r.date)): r for r in rows}


def test_period_measures_as_written(statements):
    rows = by_date(kpis._period_select(kpis.period_measures_by_row_order(statements)).collect())
    expect = {  # month total, running year, previous row, previous year, profit total
        ("B_1", "2023-11-28"): (100, 100, None, 0, 10),
        ("B_1", "2023-12-28"): (200, 300, 100, 0, 30),
        ("B_1", "2024-01-10"): (350, 350, 200, 0, 35),
        ("B_1", "2024-01-20"): (350, 700, 300, 0, 70),
        ("B_1", "2024-03-28"): (400, 1100, 50, 0, 110),
        ("B_2", "2024-01-28"): (1000, 1000, 400, 0, 100),
    }
    for key, (cm, cy, pm, py, profit) in expect.items():
        r = rows[key]
        assert (r.current_month_deposits, r.current_year_deposits, r.pre_month_deposits,
                r.pre_year_deposits, r.net_profit) == (cm, cy, pm, py, profit), key
        assert r.total_deposit == cy + py


def test_period_measures_corrected(statements):
    rows = by_date(kpis._period_select(kpis.period_measures_by_calendar(statements)).collect())
    expect = {
        ("B_1", "2023-11-28"): (100, 100, 0, 0),
        ("B_1", "2023-12-28"): (200, 300, 100, 0),
        ("B_1", "2024-01-10"): (350, 350, 200, 300),
        ("B_1", "2024-01-20"): (350, 350, 200, 300),
        ("B_1", "2024-03-28"): (400, 750, 0, 300),
        ("B_2", "2024-01-28"): (1000, 1000, 0, 0),
    }
    for key, (cm, cy, pm, py) in expect.items():
        r = rows[key]
        assert (r.current_month_deposits, r.current_year_deposits, r.pre_month_deposits,
                r.pre_year_deposits) == (cm, cy, pm, py), key


def test_twelve_row_lag(spark):
    rows = []
    for year in (2022, 2023):
        for m in range(1, 13):
            rows.append(statement_row("B_1", f"{year}-{m:02d}-28", 1.0))
    for m in range(1, 13):
        rows.append(statement_row("B_2", f"2023-{m:02d}-28", 1.0))
    df = spark.createDataFrame(rows, STATEMENT)
    written = kpis.period_measures_by_row_order(df).orderBy("branch_id", "pos").collect()
    assert [r.pre_year_deposits for r in written] == [0.0] * 12 + [12.0] * 24
    corrected = by_date(kpis._period_select(kpis.period_measures_by_calendar(df)).collect())
    assert all(r.pre_year_deposits == 0 for k, r in corrected.items() if k[0] == "B_2")
    assert all(r.pre_year_deposits == 12 for k, r in corrected.items() if k[0] == "B_1" and k[1] >= "2023")


def test_branches_shorter_than_the_lag(spark):
    # B_1 has two rows, B_2 to B_5 one each, B_6 nine: the lag of 12 crosses all of them.
    rows = [statement_row("B_1", f"{y}-05-28", y) for y in (2022, 2023)]
    rows += [statement_row(f"B_{b}", "2023-05-28", b) for b in (2, 3, 4, 5)]
    rows += [statement_row("B_6", f"2023-{m:02d}-28", 10.0) for m in range(1, 10)]
    written = kpis.period_measures_by_row_order(spark.createDataFrame(rows, STATEMENT)).orderBy("branch_id", "pos").collect()
    assert [r.pre_year_deposits for r in written] == [0.0] * 12 + [2022.0, 2023.0, 2.0]
    assert [r.pre_month_deposits for r in written] == [None, 2022.0, 2023.0, 2.0, 3.0, 4.0, 5.0] + [10.0] * 8


def test_null_dates_and_null_measures(spark):
    rows = GOLDEN + [
        statement_row("B_1", None, 999),
        ("B_3", d("2024-05-28"), None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, STATEMENT)
    written = kpis._period_select(kpis.period_measures_by_row_order(df)).collect()
    nulls = [r for r in written if r.date is None]
    assert len(nulls) == 1 and nulls[0].current_month_deposits is None and nulls[0].total_deposit is None
    b3 = [r for r in written if r.branch_id == "B_3"][0]
    assert b3.current_month_deposits == 0 and b3.current_year_deposits == 0
    corrected = kpis._period_select(kpis.period_measures_by_calendar(df)).collect()
    assert [r.current_month_deposits for r in corrected if r.date is None] == [None]
    monthly = kpis.monthly_statements(df).collect()
    assert sum(r.statement_rows for r in monthly) == len(GOLDEN) + 1


def investments(spark):
    return spark.createDataFrame([
        (1, "B_1", "Bond", d("2024-01-05"), 1000.0, 50),
        (2, "B_1", "Loan", d("2024-01-15"), 2000.0, 30),
        (3, "B_2", "Equity", d("2024-01-20"), 500.0, 29),
        (4, "B_1", "Equity", None, 700.0, 100),
    ], INVESTMENT)


def test_risk_and_capital(spark, statements):
    inv = investments(spark)
    rwa = {r.branch_id: r.risk_weighted_asset for r in kpis.risk_weighted_by_month(inv).collect()}
    assert rwa == {"B_1": 2400.0, "B_2": 145.0}
    rwac = {r.branch_id: r.risk_weighted_asset for r in kpis.risk_weighted_by_month_corrected(inv).collect()}
    assert rwac == {"B_1": 1100.0, "B_2": 145.0}
    rows = kpis.period_measures_by_row_order(statements)
    cap = {r.branch_id: r.capital_adequate_ratio
           for r in kpis.capital_ratio_by_month(rows, kpis.risk_weighted_by_month(inv)).collect()}
    assert cap["B_1"] == pytest.approx(115 / 4800) and cap["B_2"] == pytest.approx(150 / 145)
    capc = {r.branch_id: (r.capital_adequate_ratio, r.risk_classification)
            for r in kpis.capital_ratio_by_month_corrected(statements, kpis.risk_weighted_by_month_corrected(inv)).collect()}
    assert capc["B_1"][0] == pytest.approx(45 / 1100) and capc["B_1"][1] == "High Risk"
    assert capc["B_2"] == (pytest.approx(150 / 145), "Low Risk")


def test_account_totals_run_over_branches_in_text_order(spark):
    rows = [account_row("C_1", "B_1", "A_1"), account_row("C_1", "B_9", "A_2"),
            account_row("C_2", "B_10", "A_3"), account_row("C_2", "B_10", "A_3"),
            account_row("C_3", "B_10", "A_4", status="Closed"), account_row("C_4", "B_2", "A_5")]
    acc = spark.createDataFrame(rows, ACCOUNT)
    got = [(r.branch_id, r.total_accounts, r.current_total_accounts, r.previous_month_accounts)
           for r in kpis.account_totals_by_branch(acc).orderBy("branch_id").collect()]
    # C_1 keeps B_1 (its smallest account id), so both of its accounts count there.
    assert got == [("B_1", 2, 2, 0), ("B_10", 3, 5, 2), ("B_2", 1, 6, 5)]


def test_performance_mart_fans_out_and_drops(spark, statements):
    inv = investments(spark)
    acc = spark.createDataFrame([account_row("C_1", "B_1", "A_1")], ACCOUNT)
    mart = kpis.performance_mart(statements, inv, acc)
    assert mart.columns == list(kpis.PERFORMANCE_COLUMNS)
    rows = mart.collect()
    # Two January statements of B_1 times two dated investments; B_2 has no accounts.
    assert len(rows) == 4 and {r.branch_id for r in rows} == {"B_1"}
    assert {r.risk_classification for r in rows} == {"High Risk", "Medium Risk"}
    assert all(r.capital_adequate_ratio == pytest.approx(115 / 4800) for r in rows)
    assert all(r.total_accounts == 1 for r in rows)


def test_comparison_keeps_earliest_row_and_unknown_branch(spark, statements):
    inv = investments(spark)
    acc = spark.createDataFrame([account_row("C_1", "B_1", "A_1"), account_row("C_2", "B_2", "A_2")], ACCOUNT)
    employees = spark.createDataFrame([("E_1", "B_1", "Ann", "Main ", "X", "North", "N-1")],
                                      "employee_id string, branch_id string, name string, branch_name string, "
                                      "city string, region string, division string")
    got = {r.branch_id: r for r in kpis.comparison_by_branch_year(statements, inv, acc, employees).collect()}
    assert got["B_1"].branch_name == "Main " and got["B_1"].total_deposit == 350
    assert got["B_2"].branch_name is None and got["B_2"].total_deposit == 1000
