"""Column-level building blocks: lenient parsers, keys, calendar helpers, filling."""

from starmart.functions.calendar import date_key, date_parts, epoch_default, month_start, period_delta
from starmart.functions.fill import fill_defaults
from starmart.functions.keys import null_safe_concat, surrogate_key
from starmart.functions.parse import parse_date, parse_double, parse_integer

__all__ = [
    "date_key", "date_parts", "epoch_default", "fill_defaults", "month_start",
    "null_safe_concat", "parse_date", "parse_double", "parse_integer", "period_delta",
    "surrogate_key",
]
