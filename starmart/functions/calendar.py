"""Calendar helpers for the date dimension and the monthly mart."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DATE = _dt.date(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Date as the integer yyyyMMdd (2022-03-07 gives 20220307); NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column | str) -> dict[str, Column]:
    """Day of month, month, calendar quarter and year of a date, as ints."""
    d = _col(d)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
    }


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month; NULL when year or month is NULL, never an error."""
    year, month = _col(year), _col(month)
    ok = year.isNotNull() & month.isNotNull() & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def period_delta(current: Column | str, previous: Column | str) -> Column:
    """Signed difference current - previous; NULL when either side is NULL."""
    return _col(current) - _col(previous)


def epoch_default(c: Column | str) -> Column:
    """Substitute 1970-01-01 for a missing date."""
    return F.coalesce(_col(c), F.lit(EPOCH_DATE))
