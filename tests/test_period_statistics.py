"""Period statistics from stored summaries against the transactions themselves."""

import datetime as dt
import math
import random

import pytest

from branchwise.plans.period_statistics import period_statistics, pieces, read_summaries, store_summaries, years_to_month_ends

FIRST = dt.date(2023, 11, 20)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    # Made-up transactions; B_2 has few, and none with an amount in some periods.
    out = [(i, f"C_{draw.randrange(3000)}", "B_2" if i % 400 == 0 else "B_1", FIRST + dt.timedelta(days=draw.randrange(130)),
            None if i % 800 == 0 or i % 31 == 0 else round(draw.lognormvariate(3, 2), 2)) for i in range(20_000)]
    return out + out[:500] + [(99_999, "C_1", "B_1", None, 1.0)]


def test_any_period_keeps_the_bounds(spark, rows, scratch):
    schema = "transaction_id long, customer_id string, branch_id string, transaction_date date, amount double"
    store_summaries(spark, scratch, spark.createDataFrame(rows, schema))
    summaries = read_summaries(spark, scratch)
    asked = [(FIRST, FIRST), (FIRST, dt.date(2024, 3, 31)), (dt.date(2023, 12, 1), dt.date(2024, 1, 31)),
             (dt.date(2023, 12, 30), dt.date(2024, 2, 2)), (dt.date(2030, 1, 1), dt.date(2030, 2, 1)), (dt.date(2024, 1, 2), dt.date(2024, 1, 1))]
    default = [tuple(r) for r in years_to_month_ends(summaries).collect()]
    assert (dt.date(2023, 4, 1), dt.date(2024, 3, 31)) in default and len(default) == 5
    asked += default
    found = {(r.branch_id, r.period_start, r.period_end): r for r in period_statistics(
        summaries, spark.createDataFrame(asked, "period_start date, period_end date")).collect()}
    expected = 0
    for start, end in set(asked):
        for branch in ("B_1", "B_2"):
            own = {r[0]: r for r in rows if r[2] == branch and r[3] and start <= r[3] <= end}
            if not own:
                continue
            expected += 1
            r = found[branch, start, end]
            assert r.transactions == len(own)
            customers = len({t[1] for t in own.values()})
            assert abs(r.approx_customers - customers) <= 0.05 * customers
            amounts = sorted(t[4] for t in own.values() if t[4] is not None)
            for q, value in ((0.5, r.median_amount), (0.95, r.p95_amount)):
                if not amounts:
                    assert value is None
                    continue
                ranks = [i for i, a in enumerate(amounts, 1) if a == value]
                assert min(abs(i - math.ceil(q * len(amounts))) for i in ranks) <= 0.02 * len(amounts)
    assert expected == len(found)


def test_whole_months_are_one_piece(spark):
    periods = spark.createDataFrame([(dt.date(2023, 12, 30), dt.date(2024, 3, 1))], "period_start date, period_end date")
    found = sorted((r.level, str(r.day)) for r in pieces(periods).collect())
    assert found == [("day", "2023-12-30"), ("day", "2023-12-31"), ("day", "2024-03-01"), ("month", "2024-01-01"), ("month", "2024-02-01")]
