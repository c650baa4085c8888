"""Worked cases of the reports and dimensions, on rows made up for the tests."""

import pytest

from branchwise.plans import activity, dimensions, kpis
from tests.frames import ACCOUNT, INVESTMENT, STATEMENT, account_row, d, statement_row


def rows(df, *keys):
    """Rows by their key columns, without the load time."""
    names = [c for c in df.columns if c not in (*keys, "record_created_date_time")]
    found = {tuple(r[k] for k in keys): tuple(r[n] for n in names) for r in df.collect()}
    return found


@pytest.fixture(scope="module")
def statements(spark):
    return spark.createDataFrame([
        statement_row("B_1", "2023-12-31", 40, loans=10),
        statement_row("B_1", "2024-01-15", 100, loans=50, income=9, expense=4, asset=1000, cash=200),
        statement_row("B_1", "2024-01-31", None, loans=30, income=1, expense=None, asset=10, cash=10),
        statement_row("B_1", "2024-03-31", 20, loans=None, income=1.005, expense=0, asset=100, cash=0),
        statement_row("B_2", "2024-01-31", 0, loans=7, income=5, expense=1, asset=3, cash=3),
        statement_row("B_2", None, 999, loans=999, income=2, expense=1, asset=8, cash=0),
    ], STATEMENT)


def test_deposits_and_ratio_by_month(statements):
    assert rows(kpis.deposits_year_to_date(statements), "branch_id", "fin_year", "fin_month") == {
        ("B_1", 2023, 12): (40, 40, 10, 0.25), ("B_1", 2024, 1): (100, 100, 80, 0.8),
        ("B_1", 2024, 3): (20, 120, 0, 0), ("B_2", 2024, 1): (0, 0, 7, None)}
    assert rows(kpis.loan_to_deposit_by_month(statements), "branch_id", "fin_year", "fin_month") == {
        ("B_1", 2023, 12): (10, 40, 0.25), ("B_1", 2024, 1): (80, 100, 0.8),
        ("B_1", 2024, 3): (0, 20, 0), ("B_2", 2024, 1): (7, 0, None)}


def test_monthly_sums_take_nulls_as_nothing(statements):
    january = kpis.monthly_statements(statements).where("branch_id = 'B_1' AND fin_year = 2024 AND fin_month = 1").first()
    assert (january.statement_rows, january.deposits, january.interest_income, january.interest_expense,
            january.asset, january.cash_balance) == (2, 100, 10, 4, 1010, 210)


def test_interest_margin_per_row(statements):
    found = rows(kpis.interest_margin(statements), "branch_id", "date")
    assert found["B_1", d("2024-01-15")] == (5, 0.01)  # 5 / 800
    assert found["B_1", d("2024-01-31")] == (None, None)
    assert found["B_2", d("2024-01-31")] == (4, None)  # all assets are cash
    assert found["B_2", None] == (1, 0.12)  # 0.125 goes to the even digit


def test_exposure_by_risk_class(spark):
    day = d("2024-05-02")
    investments = spark.createDataFrame([
        (1, "B_1", "Bond", day, 100.0, 150), (2, "B_1", "Bond", day, 50.0, 150), (3, "B_1", "Bond", day, None, 150),
        (4, "B_1", "Bill", day, 200.0, 0), (5, "B_1", "Bill", None, 9.0, 0),
    ], INVESTMENT)
    assert rows(kpis.exposure_by_risk_class(investments), "branch_id", "fin_month", "risk_classification") == {
        ("B_1", 5, "High Risk"): (2024, 3, 150, 225), ("B_1", 5, "Low Risk"): (2024, 1, 200, 0)}


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([
        account_row("C_1", "B_2", "A_3", "2021-02-03"), account_row("C_1", "B_1", "A_1", "2020-01-01"),
        account_row("C_2", "B_1", "A_2", None), account_row("C_2", "B_1", "A_2", None, status="Closed"),
    ], ACCOUNT)


def test_accounts_get_their_customers_branch(accounts):
    found = {(r.account_id, r.status): (r.customer_id, r.branch_id, r.acc_year, r.acc_month, r.total_accounts)
             for r in kpis.enriched_accounts(accounts).collect()}
    assert {k: v[:4] for k, v in found.items()} == {
        ("A_3", "Active"): ("C_1", "B_1", 2021, 2), ("A_1", "Active"): ("C_1", "B_1", 2020, 1),
        ("A_2", "Active"): ("C_2", "B_1", None, None), ("A_2", "Closed"): ("C_2", "B_1", None, None)}
    assert len({v[4] for v in found.values()}) == 1


def test_dimensions_keep_the_smallest_id(spark, accounts):
    staff = spark.createDataFrame([
        ("E_2", "B_1", "Ann", "Main ", "Rome", "North", "X"), ("E_1", "B_1", None, "Main", "Rome", None, "X"),
        ("E_3", "B_10", "Bo", "Port", "Bari", "South", "Y"), ("E_3", "B_10", "Bo", "Port", "Bari", "South", "Y"),
        ("E_4", "B_2", "Cy", "Hill", "Bari", "South", "Y"),
    ], "employee_id string, branch_id string, name string, branch_name string, city string, region string, division string")
    branches = dimensions.branches(staff).collect()
    assert [r.branch_id for r in branches] == ["B_1", "B_10", "B_2"]
    assert (branches[0].branch_name, branches[0].region) == ("Main", None)
    assert [(r.employee_id, r.name) for r in dimensions.employees(staff).collect()] == [
        ("E_1", None), ("E_2", "Ann"), ("E_3", "Bo"), ("E_3", "Bo"), ("E_4", "Cy")]
    assert [(r.customer_id, r.branch_id) for r in dimensions.customers(accounts).collect()] == [("C_1", "B_1"), ("C_2", "B_1")]
    assert [r.account_id for r in dimensions.accounts_dimension(accounts).collect()] == ["A_1", "A_2", "A_2", "A_3"]


def test_activity_counts_each_id_once(spark):
    day = d("2024-05-02")
    moved = [(1, "C_1", "B_1", day, 10.0, 1.0), (1, "C_1", "B_1", day, 10.0, 1.0), (2, "C_2", "B_1", day, None, 0.5), (3, "C_1", "B_1", None, 9.0, 9.0)]
    transactions = spark.createDataFrame(moved, "transaction_id long, customer_id string, branch_id string, transaction_date date, amount double, charges double")
    assert rows(activity.transaction_totals(transactions), "branch_id", "fin_year", "fin_month") == {("B_1", 2024, 5): (2, 2, 10, 1.5)}
    answers = spark.createDataFrame([(i, "B_1", day, n) for i, n in enumerate([10, 9, 8, 7, 6, 0, 0])] + [(0, "B_1", day, 10)],
                                    "response_id long, branch_id string, response_date date, nps long")
    assert rows(activity.promoter_scores(answers), "branch_id", "fin_year", "fin_month") == {
        ("B_1", 2024, 5): (7, 2, 3, pytest.approx(-100 / 7))}
    complaints = spark.createDataFrame(
        [(1, "B_1", day, "Fees", "Resolved", 4), (1, "B_1", day, "Fees", "Resolved", 4), (2, "B_1", day, "Fees", "Open", 0), (3, "B_1", day, "App", "Escalated", 9)],
        "complaint_id long, branch_id string, complaint_date date, category string, status string, resolution_time long")
    assert rows(activity.complaint_resolution(complaints), "branch_id", "category") == {
        ("B_1", "Fees"): (2024, 5, 2, 1, 2.0, 4), ("B_1", "App"): (2024, 5, 1, 1, 9.0, 9)}
