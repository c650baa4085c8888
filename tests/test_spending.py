"""Hand-worked cases of the spending reports, and account states against a search through all versions."""

import datetime as dt
import random

import pytest

from branchwise.plans.account_states import account_state_of_transactions
from branchwise.plans.complaint_times import resolution_working_days
from branchwise.plans.spending import top_customers, unusual_days
from tests.frames import d

# Made-up transactions in the typed layout.
SCHEMA = ("transaction_id long, account_id string, customer_id string, branch_id string, transaction_date date, "
          "transaction_type string, amount double")


def moved(i, customer, amount, day="2024-01-05", branch="B_1", kind="Payment", account="A_1"):
    return (i, account, customer, branch, d(day) if day else None, kind, amount)


def test_positions_are_exact_and_ties_go_by_customer(spark):
    rows = [moved(i, "C_b", 0.1) for i in range(10)] + [moved(20, "C_a", 1.0), moved(21, "C_c", 1.000001)]
    rows += [moved(30, "C_d", None), moved(30, "C_d", None), moved(31, "C_e", -0.5), moved(40, "C_a", 7.0, day=None)]
    rows += [rows[0], moved(50, "C_z", 3.0, day="2024-02-01"), moved(51, "C_z", 0.0, branch="B_2")]
    found = top_customers(spark.createDataFrame(rows, SCHEMA), k=4).collect()
    first = [(r.position, r.customer_id, r.amount_total) for r in sorted(found) if (r.branch_id, r.fin_month) == ("B_1", 1)]
    assert first == [(1, "C_c", 1.000001), (2, "C_a", 1.0), (3, "C_b", 1.0), (4, "C_d", 0.0)]
    shares = {(r.branch_id, r.fin_month, r.customer_id): r.branch_share for r in found}
    assert shares["B_1", 1, "C_a"] == pytest.approx(1 / 2.500001)
    assert shares["B_1", 2, "C_z"] == 1 and shares["B_2", 1, "C_z"] is None


def test_a_day_right_at_the_limit_is_usual(spark):
    days = [str(d("2024-01-01") + dt.timedelta(days=10 * i)) for i in range(12)]
    rows = [moved(i, "C_1", 0.1, day) for i, day in enumerate(days[:5])]
    rows += [moved(100, "C_1", 0.5, days[5]), moved(101, "C_2", 9.0, days[5])]  # exactly five times 0.1
    rows += [moved(200 + i, "C_3", 0.1, day) for i, day in enumerate(days[:5])] + [moved(300, "C_3", 0.51, days[5])]
    # Deposits don't count; the first day lies 91 days before the last.
    rows += [moved(400 + i, "C_4", 1.0, day) for i, day in enumerate(["2024-01-01", *days[6:10]])]
    rows += [moved(500, "C_4", 90.0, "2024-04-01"), moved(501, "C_4", 1e6, days[6], kind="Deposit")]
    found = unusual_days(spark.createDataFrame(rows + rows[-9:], SCHEMA)).collect()
    assert [(r.customer_id, str(r.transaction_date), r.spent, r.earlier_days) for r in found] == [("C_3", days[5], 0.51, 5)]
    assert found[0].usual == pytest.approx(0.1)


def test_account_states_equal_a_search_through_all_versions(spark):
    draw = random.Random(5)
    first = dt.datetime(2024, 1, 1)
    versions = []
    for a in range(12):
        times = sorted(first + dt.timedelta(hours=draw.randrange(900)) for _ in range(draw.randrange(1, 6)))
        times[0] = None if a % 3 == 0 else times[0]
        versions += [(f"A_{a}", n, t, "Savings", draw.choice(["Active", "Closed"]), float(n)) for n, t in enumerate(times, 1)]
    # One account has most of the transactions; A_12 is unknown.
    rows = [moved(i, "C_1", float(i), str((first + dt.timedelta(days=draw.randrange(40))).date()) if i % 50 else None,
                  account=f"A_{draw.choice([*range(13), *[1] * 20])}") for i in range(600)]
    history = spark.createDataFrame(versions, "account_id string, version int, valid_from timestamp_ntz, account_type string, status string, balance double")
    found = account_state_of_transactions(spark.createDataFrame(rows + rows[:99], SCHEMA), history).collect()
    expected = []
    for i, account, _, _, day, _, amount in rows:
        held = [v for v in versions if day and v[0] == account and (v[2] is None or v[2].date() <= day)]
        state = max(held, key=lambda v: v[1]) if held else [None] * 6
        expected.append((i, account, day, amount, state[1], *state[3:]))
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_working_days_between_two_dates(spark):
    # 2024-01-06 and 07 are a weekend; the 8th is a holiday; the 10th is missing; the 9th stands twice.
    days = [d(f"2024-01-{n:02}") for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 11, 12)]
    calendar = spark.createDataFrame([(x, x.day in (6, 7), x.day == 8) for x in days], "date date, is_weekend boolean, is_holiday boolean")
    cases = {1: ("01", 0, 0), 2: ("05", 2, 0), 3: ("05", 4, 1), 4: ("04", 8, 4), 5: ("12", 1, None), 6: ("09", 1, 0), 7: ("01", 11, 7)}
    rows = [(i, "B_1", d(f"2024-01-{day}"), n, "Resolved") for i, (day, n, _) in cases.items()]
    rows += [(8, "B_1", d("2023-12-31"), 2, "Resolved"), (9, "B_1", d("2024-01-02"), 2, "Open"), (10, "B_1", None, 2, "Resolved"), rows[0]]
    complaints = spark.createDataFrame(rows, "complaint_id long, branch_id string, complaint_date date, resolution_time long, status string")
    found = {r.complaint_id: r.working_days for r in resolution_working_days(complaints, calendar).collect()}
    assert found == {i: n for i, (_, _, n) in cases.items()} | {8: None}
    assert {r.working_days for r in resolution_working_days(complaints, calendar.limit(0)).collect()} == {None}
