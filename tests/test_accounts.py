"""Current-state accounts: merge by latest modification, idempotent reruns."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from branchwise.plans.accounts import (
    account_versions,
    accounts_by_branch_status,
    current_state,
    latest_versions,
    merge_account_history,
    merge_account_versions,
    read_account_history,
    read_current_accounts,
)
from branchwise.plans.silver import type_table
from branchwise.sources.batches import BatchTables
from branchwise.tables import CUSTOMER_ACCOUNT

RAW_COLUMNS = CUSTOMER_ACCOUNT.columns


def raw_account(account, customer, branch, balance, status, modified, open_date="01-02-20"):
    # Made-up raw account rows in the raw text layout.
    n = int(account.split("_")[1])
    return (n, customer, branch, "E_1", "40", "Older", "Clerk", "30000", "Middle", 1000 + n, account,
            "Savings", balance, open_date, None, status, "2020-01-01 00:00:00", modified)


def raw_frame(spark, rows):
    schema = ", ".join(f"{c} {'bigint' if c.endswith('_skey') else 'string'}" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


FIRST = [
    raw_account("A_1", "C_1", "B_1", "10.00", "Active", "2021-01-01 10:00:00"),
    raw_account("A_1", "C_1", "B_1", "20.00", "Closed", "2022-06-01 09:00:00"),
    raw_account("A_2", "C_2", "B_2", "5.00", "Active", None),
    raw_account("A_2", "C_2", "B_2", "6.00", "Dormant", "2020-03-03 03:03:03"),
    raw_account("A_3", "C_2", "B_2", "7.00", "Active", "not a time"),
    raw_account("A_3", "C_2", "B_2", "7.00", "Active", "not a time"),
]


def state(spark, target):
    return {r.account_id: (r.balance, r.status) for r in read_current_accounts(spark, target).collect()}


def test_merge_keeps_latest_and_reruns_are_no_ops(spark, scratch):
    target = f"{scratch}/accounts"
    v1 = merge_account_versions(spark, target, account_versions(raw_frame(spark, FIRST)))
    assert state(spark, target) == {"A_1": (20.0, "Closed"), "A_2": (6.0, "Dormant"), "A_3": (7.0, "Active")}
    assert merge_account_versions(spark, target, account_versions(raw_frame(spark, FIRST))) == v1
    later = [
        raw_account("A_1", "C_1", "B_1", "99.00", "Active", "2021-05-05 00:00:00"),  # older: ignored
        raw_account("A_2", "C_2", "B_2", "8.00", "Active", "2024-01-01 00:00:00"),  # newer: wins
        raw_account("A_4", "C_3", "B_1", "1.00", "Active", "2024-01-01 00:00:00"),  # new account
    ]
    v2 = merge_account_versions(spark, target, account_versions(raw_frame(spark, later)))
    assert v2 == v1 + 1 and current_state(spark, target)[0] == v2
    assert state(spark, target) == {"A_1": (20.0, "Closed"), "A_2": (8.0, "Active"),
                                    "A_3": (7.0, "Active"), "A_4": (1.0, "Active")}


def test_a_stopped_merge_changes_nothing(spark, scratch):
    target = f"{scratch}/accounts"
    merge_account_versions(spark, target, account_versions(raw_frame(spark, FIRST)))
    before = state(spark, target)
    later = account_versions(raw_frame(spark, [
        raw_account("A_9", "C_9", "B_1", "1.00", "Active", None), raw_account("A_1", "C_1", "B_1", "2.00", "Active", "2024-01-01 00:00:00")]))
    # The merge stops after writing its buckets, before it records them.
    with mock.patch.object(BatchTables, "finish", side_effect=RuntimeError("stopped")), pytest.raises(RuntimeError, match="stopped"):
        merge_account_versions(spark, target, later)
    assert state(spark, target) == before
    merge_account_versions(spark, target, later)
    assert state(spark, target) == before | {"A_9": (1.0, "Active"), "A_1": (2.0, "Active")}


def test_a_small_merge_rewrites_only_its_buckets(spark, scratch):
    target = f"{scratch}/accounts"
    rows = [raw_account(f"A_{i}", "C_1", "B_1", "1.00", "Active", "2021-01-01 00:00:00") for i in range(500)]
    merge_account_versions(spark, target, account_versions(raw_frame(spark, rows)))
    before = BatchTables(spark, target).progress().tables
    # One account is new to the load's time; the other brings nothing new.
    load = [raw_account("A_7", "C_1", "B_1", "5.00", "Closed", "2022-01-01 00:00:00"), rows[8]]
    merge_account_versions(spark, target, account_versions(raw_frame(spark, load)))
    after = BatchTables(spark, target).progress().tables
    assert len(before) > 20 and before.keys() == after.keys()
    assert sum(before[b] != after[b] for b in before) == 1
    assert state(spark, target) == {f"A_{i}": (1.0, "Active") for i in range(500)} | {"A_7": (5.0, "Closed")}


def test_history_takes_late_versions_in_time_order(spark, scratch):
    def history(target):
        return [(r.account_id, r.version, str(r.valid_from), str(r.valid_to), r.is_current, r.balance)
                for r in read_account_history(spark, target).orderBy("account_id", "version").collect()]

    late = [raw_account("A_1", "C_1", "B_1", "15.00", "Active", "2021-07-01 00:00:00"),
            raw_account("A_2", "C_2", "B_2", "4.00", "Active", None)]  # loses its tie with balance 5
    twice, once = f"{scratch}/twice", f"{scratch}/once"
    merge_account_history(spark, twice, account_versions(raw_frame(spark, FIRST)))
    number = merge_account_history(spark, twice, account_versions(raw_frame(spark, late)))
    assert merge_account_history(spark, twice, account_versions(raw_frame(spark, FIRST[:2]))) == number
    merge_account_history(spark, once, account_versions(raw_frame(spark, late + FIRST)))
    expected = [
        ("A_1", 1, "2021-01-01 10:00:00", "2021-07-01 00:00:00", False, 10.0),
        ("A_1", 2, "2021-07-01 00:00:00", "2022-06-01 09:00:00", False, 15.0),
        ("A_1", 3, "2022-06-01 09:00:00", "None", True, 20.0),
        ("A_2", 1, "None", "2020-03-03 03:03:03", False, 5.0),
        ("A_2", 2, "2020-03-03 03:03:03", "None", True, 6.0),
        ("A_3", 1, "None", "None", True, 7.0),
    ]
    assert history(twice) == history(once) == expected
    # Rows that lose a tie bring nothing new, however often they come.
    number = current_state(spark, twice)[0]
    assert merge_account_history(spark, twice, account_versions(raw_frame(spark, late))) == number


def test_accounts_by_branch_status(spark):
    raw = raw_frame(spark, FIRST)
    read_latest = latest_versions(account_versions(raw))
    got = {(r.branch_id, r.status): (r.accounts, r.balance_total)
           for r in accounts_by_branch_status(read_latest, type_table(raw, CUSTOMER_ACCOUNT)).collect()}
    assert got == {("B_1", "Closed"): (1, 20.0), ("B_2", "Dormant"): (1, 6.0), ("B_2", "Active"): (1, 7.0)}
    assert read_latest.where(F.col("last_modified").isNull()).count() == 1
