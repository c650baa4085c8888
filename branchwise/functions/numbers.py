"""Strict number casts and arithmetic that never raises.

Silver typing is strict: a number column that holds anything but decimal
text fails the whole run (and an integer column also fails on null), so
bad data is never loaded silently. The checks are plain regular
expressions over trimmed text, shared with the pre-run audit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Whole-number text: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text: str | Column) -> Column:
    """True for non-null text that is a decimal once surrounding spaces are trimmed."""
    return F.trim(_col(text)).rlike(DECIMAL_PATTERN)


def is_whole_text(text: str | Column) -> Column:
    """True for non-null text that is a whole number fitting in 64 bits."""
    t = F.trim(_col(text))
    return t.rlike(WHOLE_PATTERN) & t.try_cast("bigint").isNotNull()


def strict_double(text: str | Column, name: str) -> Column:
    """Decimal text to double; null stays null; anything else raises at run time."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(is_decimal_text(t), F.trim(t).cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"not a decimal in {name}: "), t)).cast("double"))
    )


def strict_long(text: str | Column, name: str) -> Column:
    """Whole-number text to bigint; null or anything else raises at run time."""
    t = _col(text)
    return F.when(is_whole_text(t), F.trim(t).cast("bigint")).otherwise(
        F.raise_error(
            F.concat(F.lit(f"not a whole number in {name}: "), F.coalesce(t, F.lit("NULL")))
        ).cast("bigint")
    )


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b as double; null when b is 0 or either side is null (never inf or NaN)."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def round_half_even(x: str | Column, places: int = 2) -> Column:
    """Scale by 10**places, round half to even on the double, scale back.

    0.125 gives 0.12, 0.375 gives 0.38 and 1.015 (stored just below) 1.01.
    """
    scale = float(10**places)
    return F.rint(_col(x) * scale) / scale


def sum_or_zero(x: str | Column) -> Column:
    """Aggregate sum where nulls add 0 and an all-null group gives 0."""
    return F.coalesce(F.sum(_col(x)), F.lit(0).cast("double"))
