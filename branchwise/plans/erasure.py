"""Erases customers from the silver and gold tables of a finished daily run.

The requests are remembered first, so later runs leave these customers out even if the
erasure itself stops. The tables are then written anew and published together: readers
see either none or all of them without the customers.

Earlier attempts of a run still hold the erased rows in their files. ``outdated_folders``
names them; delete them once no reader uses them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise import DEFAULT_RUN_TS
from branchwise.operators.relational import sort_by_key
from branchwise.plans.jobs import (
    GOLD_TABLES, RunFolders, export_performance, export_statement, published_attempt, run_root, run_steps,
)
from branchwise.sources.erasures import remember_erasure, without_customers
from branchwise.sources.layers import RunLog, Versions, read_table, replace_table
from branchwise.tables import ALL_TABLES

# Dimensions are stored in the order of these columns.
SORTED_BY = {"tb_employee": "employee_id", "tb_branch": "branch_id", "tb_customer": "customer_id", "tb_account": "account_id"}


def erase_customers(spark: SparkSession, out_root: str, customers: DataFrame, run_ts=DEFAULT_RUN_TS,
                    writers: int = 4) -> DataFrame:
    """Take every row of ``customers`` (``customer_id``) out of the run ``run_ts`` below ``out_root``.

    Ids match as exact text; rows without an id stay. Tables without a ``customer_id``, among them
    the branch KPIs, keep their rows. Returns ``layer``, ``table_name``, ``rows_erased`` and
    ``rows_kept`` for each table with customers.
    """
    erased = remember_erasure(spark, out_root, customers)
    before = RunFolders.published(spark, out_root, run_ts)
    rows_before = RunLog(spark, before.root, run_ts).done()

    def work(after: RunFolders) -> DataFrame:
        log, steps, with_customers = RunLog(spark, after.root, run_ts), [], []
        layers = (("silver", before.silver, after.silver, [s.name for s in ALL_TABLES]),
                  ("gold", before.gold, after.gold, GOLD_TABLES))
        for layer, source, target, names in layers:
            for name in names:
                rows = read_table(spark, source, name)
                kept = without_customers(rows, erased)
                if layer == "gold" and name in SORTED_BY:
                    kept = sort_by_key(kept, SORTED_BY[name])
                with_customers.append("customer_id" in rows.columns)
                steps.append((f"{layer}.{name}", lambda df=kept, to=target, t=name: replace_table(df, to, t)))
        counts = run_steps(spark, log, {}, steps, writers)
        run_steps(spark, log, {}, [
            ("silver.export_statement", lambda: export_statement(spark, after.silver, after.silver_exports)),
            ("gold.export_performance", lambda: export_performance(spark, after.gold, after.gold_exports)),
        ], writers)
        result = [(*step.split(".", 1), rows_before[step] - n, n)
                  for (step, _), n, listed in zip(steps, counts, with_customers, strict=True) if listed]
        return spark.createDataFrame(result, "layer string, table_name string, rows_erased long, rows_kept long")

    return published_attempt(spark, run_root(out_root, run_ts), False, work)


def outdated_folders(spark: SparkSession, out_root: str, run_ts=DEFAULT_RUN_TS) -> list[str]:
    """Folders of the run's attempts before the published one, which may still hold erased customers."""
    attempts = Versions(spark, run_root(out_root, run_ts))
    return [attempts.path(n) for n in range(1, attempts.newest() or 1)]
