"""Date handling for dates stored as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is accepted only as year-month-day: four-digit year, one- or two-digit month
# and day, nothing before or after (\z: no trailing line break either).
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c) -> Column:
    """The text as a date when it is a real calendar date written year-month-day, else null.

    '1990-2-3' is accepted; '03.02.1990', '1990/02/03', '1990-02-30', blanks and null are not.
    The shape check runs first so the strict parser never sees other layouts.
    """
    c = _col(c)
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def as_date(value) -> Column:
    """A date parameter as a literal column."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def week_monday(c) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")
