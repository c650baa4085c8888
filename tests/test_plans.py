"""Plan shape: no Python in the hot path, no cartesian products, pruned scans,
and no single-task step over fact rows."""

import contextlib
import io
import re

import pytest

from branchwise.operators import relational
from branchwise.plans import activity, audits, kpis, overviews
from branchwise.plans.load_changes import changed_rows
from branchwise.plans.silver import typed
from branchwise.streaming.transactions import one_row_per_id
from branchwise.tables import ALL_TABLES


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PLANS = {
    "branch_deposits_ytd": lambda s, d: kpis.branch_deposits_ytd(s, d),
    "period_measures": lambda s, d: kpis.period_measures(s, d),
    "branch_performance": lambda s, d: kpis.branch_performance(s, d),
    "branch_comparison": lambda s, d: kpis.branch_comparison(s, d),
    "transaction_totals": lambda s, d: activity.transaction_totals_by_branch_month(s, d),
    "scorecard": lambda s, d: activity.branch_monthly_scorecard(s, d),
    "approx_quantiles": lambda s, d: activity.approx_amount_quantiles_by_branch(s, d),
    "duplicates": lambda s, d: audits.duplicate_row_audit(s, d),
    "orphans": lambda s, d: audits.orphan_references(s, d),
}

# Single-partition exchanges allowed per plan. Each one moves bounded data:
# a window over one row per branch, or the final step of a whole-table aggregate (one partial row per map task).
SINGLE_TASK_STEPS = {
    "period_measures": 1,  # last rows of the branches
    "branch_performance": 2,  # the same, running account totals over branches
    "branch_comparison": 1,  # last rows of the branches
    "duplicates": 8,  # one whole-table total per raw table
    "orphans": 11,  # one whole-table total per reference check
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_shape(spark, data_root, name):
    text = plan_text(PLANS[name](spark, f"{data_root}/sf0.001"))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text, banned
    assert text.count("Arguments: SinglePartition") == SINGLE_TASK_STEPS.get(name, 0)


def exchanges(df, metric="shuffleRecordsWritten") -> list[tuple[str, int]]:
    """(partitioning, rows received or another metric) of every shuffle of ``df``, after running it."""
    found = []

    def walk(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        if kind == "ShuffleExchangeExec":
            found.append((node.outputPartitioning().toString(),
                          node.metrics().apply(metric).value()))
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    df.collect()
    walk(df._jdf.queryExecution().executedPlan())
    return found


@pytest.fixture()
def sort_merge_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("report", [kpis.period_measures, kpis.branch_performance, kpis.branch_comparison])
def test_one_task_sees_one_row_per_branch(spark, data_root, sort_merge_joins, report):
    folder = f"{data_root}/sf0.1"
    statements = typed(spark, folder, "tb_branch_financial_statement")
    branches = max(statements.select("branch_id").distinct().count(),
                   typed(spark, folder, "tb_customer_account").select("branch_id").distinct().count())
    moved = exchanges(report(spark, folder))
    single = [rows for partitioning, rows in moved if "SinglePartition" in partitioning]
    assert single and max(single) <= branches
    assert sum(rows == statements.count() for _, rows in moved) <= 2


def test_account_rows_are_not_shuffled_by_branch(spark, data_root, sort_merge_joins):
    folder = f"{data_root}/sf0.01"
    customers = typed(spark, folder, "tb_customer_account").select("customer_id").distinct().count()
    by_branch = [rows for partitioning, rows in exchanges(kpis.account_enriched(spark, folder))
                 if "branch_id" in partitioning]
    assert by_branch and max(by_branch) <= customers


def test_number_audit_scans_each_table_once(spark, data_root):
    text = plan_text(audits.number_parse_audit(spark, f"{data_root}/sf0.001"))
    assert text.count("ReadSchema:") == 6


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(kpis.branch_deposits_ytd(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<branch_id:string,date:string,deposits:string,loans:string>"]


def test_typed_scan_prunes_unused_columns(spark, data_root):
    df = typed(spark, f"{data_root}/sf0.001", "tb_customer_transaction").select("branch_id", "amount")
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(df))
    assert schemas == ["struct<branch_id:string,amount:string>"]


def test_loads_are_compared_without_shuffling_their_texts(spark):
    rows = spark.range(300).selectExpr("id AS complaint_id", "repeat(cast(id AS string), 5000) AS description")
    changes = changed_rows(rows.where("id < 200"), rows.where("id >= 100"), "complaint_id")
    assert changes.count() == 200
    assert sum(size for _, size in exchanges(changes, "dataSize")) < 300 * 500


def test_repeated_rows_are_counted_without_shuffling_their_texts(spark):
    rows = spark.range(300).selectExpr("id % 200 AS own_id", "repeat(cast(id % 200 AS string), 5000) AS description")
    report = audits.duplicate_report({spec.name: rows for spec in ALL_TABLES})
    assert {(r.rows, r.distinct_rows, r.keys_with_several_rows) for r in report.collect()} == {(300, 200, 100)}
    assert sum(size for _, size in exchanges(report, "dataSize")) < len(ALL_TABLES) * 300 * 500


def test_copies_of_transactions_are_dealt_by_id_before_they_are_sorted(spark, data_root):
    text = plan_text(one_row_per_id(typed(spark, f"{data_root}/sf0.001", "tb_customer_transaction")))
    assert text.count("Arguments: hashpartitioning(transaction_id") == text.count("REPARTITION_BY_COL") == 1


# Tables of each report whose rows are dealt evenly before they are folded by id.
SPREAD_TABLES = {
    activity.transaction_totals_by_branch_month: 1,
    activity.branch_monthly_scorecard: 1,
    overviews.customer_profile: 3,
}


@pytest.mark.parametrize("report", SPREAD_TABLES)
def test_rows_are_spread_before_they_are_folded_by_id(spark, data_root, report):
    assert plan_text(report(spark, f"{data_root}/sf0.001")).count("REPARTITION_BY_NUM") == SPREAD_TABLES[report]


def test_larger_tables_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    assert relational.spread(spark.range(4950), "id").rdd.getNumPartitions() == 50
    assert relational.spread(spark.range(10), "id").rdd.getNumPartitions() == 8


def test_transactions_are_dealt_by_customer_once(spark, data_root):
    text = plan_text(activity.branch_monthly_scorecard(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Arguments: hashpartitioning\([^)]*customer_id", text)) == 1
