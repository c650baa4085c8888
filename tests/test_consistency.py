"""Results do not depend on input partitioning, and independent paths agree."""

import pytest

from branchwise.plans import kpis
from branchwise.plans.silver import typed
from tests.compare import differences


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = f"{data_root}/odd"
    return (typed(spark, folder, "tb_branch_financial_statement"),
            typed(spark, folder, "tb_risk_weighted_asset"),
            typed(spark, folder, "tb_customer_account"),
            typed(spark, folder, "tb_branch_employee"))


def test_row_order_measures_ignore_input_partitioning(inputs):
    # Double sums may differ in the last bits with the addition order, so
    # results are compared with a relative tolerance.
    statements = inputs[0]
    results = [kpis._period_select(kpis.period_measures_by_row_order(statements.repartition(n))).toPandas()
               for n in (1, 5, 13)]
    assert not differences(results[1], results[0])
    assert not differences(results[2], results[0])


def test_mart_capital_ratio_matches_month_report(inputs):
    statements, investments, accounts, _ = inputs
    month = {(r.branch_id, r.fin_year, r.fin_month): r.capital_adequate_ratio
             for r in kpis.capital_ratio_by_month(kpis.period_measures_by_row_order(statements),
                                                  kpis.risk_weighted_by_month(investments)).collect()}
    mart = kpis.performance_mart(statements, investments, accounts).collect()
    assert mart
    for r in mart:
        expected = month[(r.branch_id, r.fin_year, r.fin_month)]
        assert r.capital_adequate_ratio == pytest.approx(expected) if expected is not None \
            else r.capital_adequate_ratio is None


def test_corrected_comparison_matches_corrected_mart(inputs):
    statements, investments, accounts, employees = inputs
    mart = {(r.branch_id, r.fin_year, r.fin_month): r
            for r in kpis.performance_mart_corrected(statements, investments, accounts).collect()}
    comparison = kpis.comparison_by_branch_year_corrected(statements, investments, accounts, employees).collect()
    assert comparison
    for c in comparison:
        m = mart[(c.branch_id, c.fin_year, c.fin_month)]
        assert c.fin_month == max(k[2] for k in mart if k[:2] == (c.branch_id, c.fin_year))
        assert c.total_deposit == pytest.approx(m.total_deposit)
        assert c.total_loan == pytest.approx(m.total_loan)
        assert (c.capital_adequate_ratio is None and m.capital_adequate_ratio is None) or \
            c.capital_adequate_ratio == pytest.approx(m.capital_adequate_ratio)
