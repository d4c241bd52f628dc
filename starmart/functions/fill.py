"""Publish-time NULL filling with type defaults."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _default_for(field: T.StructField) -> Column | None:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, T.StringType):
        return F.coalesce(c, F.lit(""))
    if isinstance(t, (T.FloatType, T.DoubleType)):
        # NaN is published as 0 as well.
        return F.coalesce(F.nanvl(c, F.lit(0.0).cast(t)), F.lit(0.0).cast(t))
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return F.coalesce(c, F.lit(0).cast(t))
    if isinstance(t, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    if isinstance(t, T.DateType):
        return F.coalesce(c, F.lit(_dt.date(1970, 1, 1)))
    if isinstance(t, T.TimestampNTZType):
        return F.coalesce(c, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    if isinstance(t, T.TimestampType):
        return F.coalesce(c, F.timestamp_seconds(F.lit(0)))
    return None


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace NULL by its type's default: '' , 0 (NaN too), false, 1970-01-01, the epoch.

    One projection over the frame; columns of other types pass unchanged.
    """
    out = []
    for field in df.schema.fields:
        filled = _default_for(field)
        out.append(F.col(field.name) if filled is None else filled.alias(field.name))
    return df.select(*out)
