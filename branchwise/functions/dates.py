"""Parsing of the raw tables' short dates.

Raw dates are day-month-two-digit-year text such as ``06-06-24`` or
``6-6-24``. The rule: one or two digits for day and month, ``-`` between,
two digits of year; years 69-99 are 19xx and 00-68 are 20xx. Anything
else (other separators, four-digit years, impossible days such as
``31-02-21``, blank, ``n/a``, null) becomes null rather than failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a short date: 1-2 digit day, 1-2 digit month, 2 digit year.
SHORT_DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\z"
# Two-digit years from this value up belong to the 1900s.
CENTURY_PIVOT_YEAR = 69


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_date_is_valid(text: str | Column) -> Column:
    """True where the text has the short-date shape (day validity not checked)."""
    return _col(text).rlike(SHORT_DATE_PATTERN)


def parse_short_date(text: str | Column) -> Column:
    """Text ``d-m-yy`` to DateType; invalid text gives null, never an error.

    ``try_to_date`` with ``d-M-yy`` reads every two-digit year as 20xx and
    rejects impossible days; years from 2069 on are moved back a century.
    Moving by 1200 months keeps 29 February valid, as 2069-2099 and
    1969-1999 have the same leap years.
    """
    t = _col(text)
    parsed = F.when(short_date_is_valid(t), F.try_to_date(t, "d-M-yy"))
    return F.when(
        F.year(parsed) >= 2000 + CENTURY_PIVOT_YEAR, F.add_months(parsed, -1200)
    ).otherwise(parsed)


def calendar_year(d: str | Column) -> Column:
    return F.year(_col(d))


def calendar_month(d: str | Column) -> Column:
    return F.month(_col(d))
