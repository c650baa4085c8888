"""Column expressions shared by every job (all JVM built-ins, no UDFs)."""

from branchwise.functions.dates import calendar_month, calendar_year, parse_short_date, short_date_is_valid
from branchwise.functions.labels import RISK_BANDS, risk_class
from branchwise.functions.numbers import (
    is_decimal_text,
    is_whole_text,
    round_half_even,
    safe_divide,
    strict_double,
    strict_long,
    sum_or_zero,
)

__all__ = [
    "RISK_BANDS",
    "calendar_month",
    "calendar_year",
    "is_decimal_text",
    "is_whole_text",
    "parse_short_date",
    "risk_class",
    "round_half_even",
    "safe_divide",
    "short_date_is_valid",
    "strict_double",
    "strict_long",
    "sum_or_zero",
]
