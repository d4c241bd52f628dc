"""Exact money arithmetic, global statistics and scalar attachment.

Totals are summed in decimal, so that they, and the ranks and ties built on
them, do not depend on partitioning or task order. Values too large for that
are summed as doubles beside it: a sum always covers every value its count does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(38, 4)
#: Amounts from here on are summed as doubles; below it no decimal sum can overflow.
AMOUNT_LIMIT = 1e20

# Attributes are weighted by counts of sales: 10 decimals, 12 digits before them and 14 for the count.
_ATTRIBUTE_TYPE = T.DecimalType(22, 10)
_WEIGHT_TYPE = T.DecimalType(14, 0)
_ATTRIBUTE_LIMIT = 1e12
# Narrow enough to leave a mean over 20 decimals.
_MEAN_SUM_TYPE = T.DecimalType(24, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double rounded to 4 decimals as an exact decimal; NULL for NULL and beyond the limit."""
    c = _col(c)
    return F.when(F.abs(c) < AMOUNT_LIMIT, F.round(c, 4)).try_cast(AMOUNT_TYPE)


def beyond(c: Column | str) -> Column:
    """The amounts that :func:`exact` leaves out, as they are."""
    c = _col(c)
    return F.when(F.abs(c) >= AMOUNT_LIMIT, c)


def total(exact_sum: Column | str, beyond_sum: Column | str) -> Column:
    """The double total of both parts of a sum; NULL when neither has a value."""
    exact_sum, beyond_sum = _col(exact_sum).cast("double"), _col(beyond_sum)
    return F.coalesce(exact_sum + beyond_sum, exact_sum, beyond_sum)


def sum_amounts(c: Column | str) -> Column:
    """Aggregate: the total of a column of amounts."""
    return total(F.sum(exact(c)), F.sum(beyond(c)))


def weighted_sums(value: str, weight: str, name: str) -> list[Column]:
    """Aggregates ``name``_sum, _rest and _n: a mean of ``value`` counted ``weight`` times, in parts.

    Values of up to 10 decimals enter the exact sum unrounded, all others the rest.
    """
    v, w = F.col(value), F.col(weight)
    fits = (F.abs(v) < _ATTRIBUTE_LIMIT) & (F.round(v, 10) == v)
    return [
        F.sum(F.when(fits, v).try_cast(_ATTRIBUTE_TYPE) * w.cast(_WEIGHT_TYPE)).alias(f"{name}_sum"),
        F.sum(F.when(~fits, v * w)).alias(f"{name}_rest"),
        F.sum(F.when(v.isNotNull(), w)).alias(f"{name}_n"),
    ]


def weighted_mean(name: str) -> Column:
    """The double mean of what :func:`weighted_sums` gathered; equal means are equal doubles."""
    exact_sum, rest, n = F.col(f"{name}_sum"), F.col(f"{name}_rest"), F.col(f"{name}_n")
    exact_mean = (exact_sum.try_cast(_MEAN_SUM_TYPE) / n.cast(_WEIGHT_TYPE)).cast("double")
    plain_mean = total(exact_sum, rest) / n.cast("double")
    return F.when(n > 0, F.coalesce(F.when(rest.isNull(), exact_mean), plain_mean))


def mean(total_amount: Column | str, count: Column | str) -> Column:
    """Double mean of a total over a count; NULL when the count is 0."""
    total_amount, count = _col(total_amount), _col(count)
    return F.when(count > 0, total_amount.cast("double") / count.cast("double"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation aggregate over pairs with both sides non-NULL.

    NULL (never an error, never NaN) for fewer than two pairs or a zero
    variance, whatever the ANSI setting.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def attach_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Repeat a one-row result on every row; the one row is broadcast, nothing is collected."""
    return df.crossJoin(F.broadcast(scalar))


def global_average_amount(fact: DataFrame) -> DataFrame:
    """Each sale next to the mean of all non-NULL amounts of the fact."""
    stat = fact.agg(F.avg("sale_total_price").alias("global_avg_amount"))
    return attach_scalar(fact.select("sale_key", "sale_total_price"), stat)
