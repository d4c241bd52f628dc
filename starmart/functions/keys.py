"""Deterministic surrogate keys for entities that arrive without a trusted id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between identity values; it is not escaped inside values.
KEY_SEPARATOR = "||"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_safe_concat(*columns: Column | str) -> Column:
    """Join values as text with ``||``; NULL contributes an empty string.

    n values always give n - 1 separators, so the position of each value is
    kept even when some are missing.
    """
    return F.concat_ws(
        KEY_SEPARATOR, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns]
    )


def surrogate_key(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 of :func:`null_safe_concat` of the values; never NULL."""
    return F.sha2(null_safe_concat(*columns), 256)
