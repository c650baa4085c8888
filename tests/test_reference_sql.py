"""Each plan with a reference statement matches DuckDB on the small and odd tables."""

import duckdb
import pytest

from branchwise.plans import (
    accounts, activity, audits, complaint_times, dimensions, kpis, quarantine, silver, spending,
)
from branchwise.streaming import complaints, transactions
from branchwise.tables import SPECS
from tests.compare import differences, register_raw_tables

# Plans whose result is a table computed straight from the raw folder.
CASES = []
for module in (silver, dimensions, kpis, activity, audits, accounts, quarantine, spending, complaint_times):
    for name in module.REFERENCE_SQL:
        CASES.append((module, name))
CASES.append((transactions, "incremental_load_transactions"))
CASES.append((complaints, "overdue_complaint_alerts"))
CASES.append((transactions, "stream_branch_daily_totals"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference(spark, data_root, folder, module, name):
    path = f"{data_root}/{folder}"
    actual = getattr(module, name)(spark, path).toPandas()
    con = duckdb.connect()
    register_raw_tables(con, path, SPECS)
    expected = con.execute(silver.with_typed_tables(module.REFERENCE_SQL[name])).df()
    assert sorted(actual.columns) == sorted(expected.columns)
    problems = differences(actual, expected[list(actual.columns)])
    assert not problems, "\n".join(problems)
