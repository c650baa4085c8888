"""Customer segments against every possible division of a few customers, and on odd figures."""

import numpy as np
import pytest

from branchwise.plans import segments
from branchwise.sources.layers import read_table

PROFILE = "customer_id string, accounts long, balance_total double, transactions long, amount_total double"


def cost(points, numbers):
    numbers = np.asarray(numbers)
    return sum(((points[numbers == n] - points[numbers == n].mean(axis=0)) ** 2).sum() for n in set(numbers.tolist()))


def divisions(n, parts):
    """Every way to divide n customers into at most ``parts`` groups."""
    def extend(numbers, used):
        if len(numbers) == n:
            yield numbers
            return
        for number in range(min(used + 1, parts)):
            yield from extend([*numbers, number], max(used, number + 1))

    yield from extend([], 0)


@pytest.mark.parametrize("seed", [1, 2])
def test_close_to_the_best_division(spark, seed):
    random = np.random.default_rng(seed)
    rows = [(f"C_{i}", int(random.integers(0, 4)), float(random.normal(500, 900)), int(random.integers(0, 50)),
             float(random.gamma(1, 2000))) for i in range(9)]
    logs = np.log1p(np.maximum(np.array([r[1:] for r in rows], float), 0))
    points = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    placed = {r.customer_id: r.segment for r in segments.segments(
        segments.scaled_figures(spark.createDataFrame(rows, PROFILE))).collect()}
    numbers = [placed[r[0]] for r in rows]
    assert set(numbers) == {1, 2, 3, 4, 5}
    assert cost(points, numbers) <= 1.05 * min(cost(points, d) for d in divisions(len(rows), 5))


def test_few_equal_and_missing_figures(spark, scratch):
    five = spark.createDataFrame([(f"C_{i}", 1, float(i % 5) * 100, None, -5.0) for i in range(15)], PROFILE)
    segments.store_segments(spark, five, scratch + "/five")
    placed = {r.customer_id: r.segment for r in read_table(spark, scratch + "/five", "customer_segments").collect()}
    assert [placed[f"C_{i}"] for i in range(15)] == [1, 2, 3, 4, 5] * 3
    described = read_table(spark, scratch + "/five", "segment_descriptions").orderBy("segment").collect()
    assert [(r.segment, r.customers, r.avg_balance_total) for r in described] == [(i + 1, 3, i * 100.0) for i in range(5)]

    same = spark.createDataFrame([("C_1", 1, 2.0, 3, 4.0), ("C_2", 1, 2.0, 3, 4.0)], PROFILE)
    assert len({r.segment for r in segments.segments(segments.scaled_figures(same)).collect()}) == 1
    assert segments.segments(segments.scaled_figures(same.limit(0))).count() == 0
