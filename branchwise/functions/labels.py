"""Threshold labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk classes by risk weight percent: the first band whose lower bound the
# weight reaches wins; below every bound (or null) is the default.
RISK_BANDS = ((50, "High Risk"), (30, "Medium Risk"))
RISK_DEFAULT = "Low Risk"


def threshold_bands(value: str | Column, bands, default: str) -> Column:
    """Label by the first ``value >= bound`` that holds; null fails every test."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in bands:
        expr = (F.when if expr is None else expr.when)(v >= bound, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def risk_class(weight: str | Column) -> Column:
    return threshold_bands(weight, RISK_BANDS, RISK_DEFAULT)
