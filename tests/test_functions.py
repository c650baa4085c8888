"""Column functions: short dates, strict casts, rounding, division, risk bands."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from branchwise.functions import parse_short_date, risk_class, round_half_even, safe_divide
from branchwise.functions.numbers import strict_double, strict_long


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_short_dates(spark):
    cases = {
        "01-02-24": dt.date(2024, 2, 1),
        "1-2-24": dt.date(2024, 2, 1),
        "31-12-68": dt.date(2068, 12, 31),
        "01-01-69": dt.date(1969, 1, 1),
        "29-02-96": dt.date(1996, 2, 29),
        "29-02-00": dt.date(2000, 2, 29),
        "6-6-95": dt.date(1995, 6, 6),
        "31-02-24": None,
        "01-02-2024": None,
        "2024-02-01": None,
        "06/06/24": None,
        "00-00-00": None,
        " 1-2-24": None,
        "n/a": None,
        "": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", parse_short_date("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_strict_double(spark):
    ok = one_column(spark, [" 12.50", "-3", ".5", "7.", None])
    got = [r.x for r in ok.select(strict_double("v", "t.v").alias("x")).collect()]
    assert got == [12.5, -3.0, 0.5, 7.0, None]
    for bad in ["1,000", "", "1e5", "NaN", "abc"]:
        with pytest.raises(Exception, match="not a decimal"):
            one_column(spark, [bad]).select(strict_double("v", "t.v")).collect()


def test_strict_long(spark):
    ok = one_column(spark, ["12", " 7 ", "+5", "-3"])
    assert [r.x for r in ok.select(strict_long("v", "t.v").alias("x")).collect()] == [12, 7, 5, -3]
    for bad in ["12.5", "12.0", None, "", "99999999999999999999"]:
        with pytest.raises(Exception, match="not a whole number"):
            one_column(spark, [bad]).select(strict_long("v", "t.v")).collect()


def test_round_half_even_and_safe_divide(spark):
    df = one_column(spark, [0.125, 0.375, 1.015, -0.125, None], "double")
    got = [r.x for r in df.select(round_half_even("v").alias("x")).collect()]
    assert got == [0.12, 0.38, 1.01, -0.12, None]
    div = spark.createDataFrame([(1.0, 0.0), (1.0, 4.0), (None, 1.0)], "a double, b double")
    assert [r.x for r in div.select(safe_divide("a", "b").alias("x")).collect()] == [None, 0.25, None]


def test_risk_bands(spark):
    df = one_column(spark, [150, 50, 49, 30, 29, 0, None], "bigint")
    got = [r.x for r in df.select(risk_class("v").alias("x")).collect()]
    assert got == ["High Risk", "High Risk", "Medium Risk", "Medium Risk", "Low Risk", "Low Risk", "Low Risk"]
    assert df.select(risk_class(F.col("v"))).count() == 7
