"""Generic operators checked against brute force on hand-built rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from branchwise.operators import global_positions, keep_first, null_safe_join, with_row_index


def shuffled_rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        branch = rnd.choice(["B_1", "B_1", "B_1", "B_2", "B_10", None])
        year = rnd.choice([2019, 2020, None])
        rows.append((branch, year, rnd.randint(0, 5), i))
    rnd.shuffle(rows)
    return rows


def test_global_positions_match_a_single_window(spark):
    df = spark.createDataFrame(shuffled_rows(), "b string, y int, v int, id int")
    order = [F.asc_nulls_last("b"), F.asc_nulls_last("y"), F.asc("v"), F.asc("id")]
    brute = {r.id: r.p for r in df.select("id", (F.row_number().over(Window.orderBy(*order)) - 1).alias("p")).collect()}
    for parts in (1, 3, 16):
        got = global_positions(df.repartition(parts), ["b", "y"], order[:2], order[2:])
        assert {r.id: r.pos for r in got.collect()} == brute


def test_row_index_is_dense_over_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 3).alias("x"))
    idx = [r.row_index for r in with_row_index(df).collect()]
    assert sorted(idx) == list(range(1000))


def test_keep_first_is_partition_independent(spark):
    rows = [("C_1", "A_2", "B_2"), ("C_1", "A_1", "B_9"), ("C_1", "A_1", "B_3"), ("C_2", "A_5", None),
            ("C_2", "A_4", "B_4")]
    df = spark.createDataFrame(rows, "c string, a string, b string")
    outs = []
    for parts in (1, 2, 5):
        got = keep_first(df.repartition(parts), ["c"], ["a"], ["b"])
        outs.append(sorted(tuple(r) for r in got.collect()))
    assert outs[0] == outs[1] == outs[2] == [("C_1", "B_3"), ("C_2", "B_4")]


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([("B_1", None, 1), ("B_1", 2020, 2)], "b string, y int, l int")
    right = spark.createDataFrame([("B_1", None, 10), ("B_1", 2021, 20)], "b string, y int, r int")
    got = {r.l: tuple(r) for r in null_safe_join(left, right, ["b", "y"], "left").collect()}
    assert got == {1: ("B_1", None, 1, 10), 2: ("B_1", 2020, 2, None)}
