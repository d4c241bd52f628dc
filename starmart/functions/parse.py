"""Lenient text parsers for landing fields.

Every parser is a native Column expression, so it stays inside whole-stage
codegen, and never raises: text that does not fit gives NULL whatever the
session's ANSI setting is (validation happens with a regular expression
before any cast, and the casts themselves are ``try_cast``). Each value meets one
regular expression; the casts skip the spaces around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Optional sign, then digits with an optional fraction, or a bare fraction.
_INTEGER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# A decimal number with optional sign, fraction and exponent.
_DOUBLE_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Month/day/four-digit-year, nothing before or after.
_DATE_TEXT = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: ColumnOrName) -> Column:
    """Text to 32-bit int: trimmed, fraction dropped toward zero, else NULL.

    ``'12.7'`` gives 12, ``'.5'`` 0, ``'-3.9'`` -3, ``' 45'`` 45; values out
    of int range and anything that is not a plain decimal ('1e2', '$3',
    'two', '') give NULL.
    """
    c = _col(c)
    whole = F.substring_index(c, ".", 1).try_cast("int")
    return F.when(c.rlike(_INTEGER_TEXT), F.coalesce(whole, F.when(c.rlike(r"^\s*[+-]?\."), F.lit(0))))


def parse_double(c: ColumnOrName) -> Column:
    """Text to double: a trimmed decimal number (with optional exponent), else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DOUBLE_TEXT), c.try_cast("double"))


def parse_date(c: ColumnOrName) -> Column:
    """Month-first ``M/d/yyyy`` text to date; anything else, or an impossible day, gives NULL."""
    c = _col(c)
    # As year-month-day, which the cast reads and checks itself.
    day = F.concat(F.substring_index(c, "/", -1), F.lit("-"), F.translate(F.substring_index(c, "/", 2), "/", "-"))
    return F.when(c.rlike(_DATE_TEXT), day.try_cast("date"))
