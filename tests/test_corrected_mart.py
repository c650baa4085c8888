"""The corrected performance mart against a brute-force pandas computation."""

import pandas as pd
import pytest

from branchwise.plans import audits, kpis
from branchwise.plans.silver import typed


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return (typed(spark, folder, "tb_branch_financial_statement"),
            typed(spark, folder, "tb_risk_weighted_asset"),
            typed(spark, folder, "tb_customer_account"))


def test_corrected_mart_matches_brute_force(inputs):
    statements, investments, accounts = inputs
    mart = kpis.performance_mart_corrected(statements, investments, accounts).toPandas()
    st = statements.toPandas().dropna(subset=["date"])
    st["y"] = pd.to_datetime(st["date"]).dt.year
    st["m"] = pd.to_datetime(st["date"]).dt.month
    inv = investments.toPandas().dropna(subset=["investment_date"])
    inv["y"] = pd.to_datetime(inv["investment_date"]).dt.year
    inv["m"] = pd.to_datetime(inv["investment_date"]).dt.month
    acc = accounts.toPandas()

    first_row = acc.sort_values(["customer_id", "account_id", "customer_skey", "branch_id", "employee_id"])
    branch_of = first_row.drop_duplicates("customer_id").set_index("customer_id")["branch_id"]
    opened = acc.dropna(subset=["account_open_date"]).sort_values(["account_open_date", "customer_id"])
    opened = opened.drop_duplicates("account_id")
    opened["branch"] = opened["customer_id"].map(branch_of)
    opened["mi"] = pd.to_datetime(opened["account_open_date"]).dt.year * 12 + pd.to_datetime(
        opened["account_open_date"]).dt.month

    expected_months = set(zip(st.branch_id, st.y, st.m)) & set(zip(inv.branch_id, inv.y, inv.m))
    assert set(zip(mart.branch_id, mart.fin_year, mart.fin_month)) == expected_months
    for row in mart.itertuples():
        s = st[(st.branch_id == row.branch_id) & (st.y == row.fin_year)]
        month = s[s.m == row.fin_month]
        year_to_date = s[s.m <= row.fin_month]
        prev_year = st[(st.branch_id == row.branch_id) & (st.y == row.fin_year - 1)]
        assert row.statement_rows == len(month)
        assert row.current_month_deposits == pytest.approx(month.deposits.fillna(0).sum())
        assert row.current_year_deposits == pytest.approx(year_to_date.deposits.fillna(0).sum())
        assert row.total_deposit == pytest.approx(year_to_date.deposits.fillna(0).sum()
                                                  + prev_year.deposits.fillna(0).sum())
        i = inv[(inv.branch_id == row.branch_id) & (inv.y == row.fin_year) & (inv.m == row.fin_month)]
        rwa = (i.investment_amount.fillna(0) * i.risk_weight_percent / 100).sum()
        assert row.risk_weighted_asset == pytest.approx(rwa)
        capital = month.net_profit.fillna(0).sum() + month.cash_balance.fillna(0).sum()
        if rwa == 0:
            assert pd.isna(row.capital_adequate_ratio)
        else:
            assert row.capital_adequate_ratio == pytest.approx(capital / rwa)
        top = i.risk_weight_percent.max()
        assert row.risk_classification == ("High Risk" if top >= 50 else "Medium Risk" if top >= 30 else "Low Risk")
        to_date = opened[(opened.branch == row.branch_id) & (opened.mi <= row.fin_year * 12 + row.fin_month)]
        assert row.accounts_to_date == len(to_date)


def test_schema_report_flags_missing_and_extra_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw = audits.read_raw_tables(spark, folder)
    raw["tb_complaint"] = raw["tb_complaint"].drop("status").withColumn("priority", raw["tb_complaint"]["channel"])
    rows = {(r[0], r[1]): r[2:] for r in audits.schema_rows(raw)}
    assert rows[("tb_complaint", "status")] == (True, False, None)
    assert rows[("tb_complaint", "priority")] == (False, True, "string")
    assert rows[("tb_dim_date", "date_key")] == (False, True, "bigint")
    assert audits.missing_required(raw) == ["tb_complaint.status"]
