"""Monthly demand per product group: the level of recent months times the season of all groups.

Single groups sell too little for a season of their own. So the season comes from all
sales together, and a group's level is the mean of its last twelve months, in which every
season occurs once. Both are plain sums, so the history of a group is never ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ("product_name", "product_category")
HELD_OUT = 3
LEVEL_MONTHS = 12


def _month(offset: Column | int) -> Column:
    return F.add_months("held_out", offset)


def _forecast(groups: DataFrame, units: DataFrame, first_offset: int) -> DataFrame:
    """Units of the ``HELD_OUT`` months from ``first_offset`` on, from all earlier months."""
    known = units.withColumn("ago", first_offset - F.months_between("month", "held_out").cast("int")).where("ago > 0")
    whole_years = known.withColumn("year", F.floor((F.col("ago") - 1) / 12))
    # The share of each calendar month in years counted back from the forecast; a year that began part-way does not count.
    months = whole_years.groupBy("year", "ago").agg(F.sum("units").alias("units"))
    years = months.groupBy("year").agg(F.sum("units").alias("of_year"), F.count("*").alias("months")).where("months = 12 AND of_year > 0")
    season = months.join(F.broadcast(years), "year").groupBy(((F.col("ago") - 1) % 12).alias("place")).agg(
        F.avg(12 * F.col("units") / F.col("of_year")).alias("season")
    )
    level = known.where(F.col("ago") <= LEVEL_MONTHS).groupBy(*GROUP).agg((F.sum("units") / LEVEL_MONTHS).alias("level"))
    # Places count back from the month before the forecast, so the k-th month ahead has the place 11 - k.
    ahead = groups.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(HELD_OUT - 1)))).withColumn("place", 11 - F.col("k"))
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"l.{c}")) for c in GROUP]
    return ahead.alias("g").join(level.alias("l"), same, "left").join(F.broadcast(season), "place", "left").select(
        *[F.col(f"g.{c}") for c in GROUP], _month(first_offset + F.col("k")).alias("month"),
        F.greatest(F.lit(0.0), F.coalesce("level", F.lit(0.0)) * F.coalesce("season", F.lit(1.0))).alias("forecast_units"),
    )


def demand_forecast(typed: DataFrame) -> DataFrame:
    """Units sold and forecast for the last three months with sales and the three after them.

    The last three are forecast from the sales before them. Groups are those sold
    before these months; months without sales have 0 units, months ahead NULL.
    """
    sales = typed.where("sale_date IS NOT NULL")
    units = sales.groupBy(*GROUP, F.trunc("sale_date", "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("sale_quantity").cast("bigint"), F.lit(0))).alias("units")
    )
    last = sales.agg(F.add_months(F.trunc(F.max("sale_date"), "month"), 1 - HELD_OUT).alias("held_out"))
    units = units.crossJoin(F.broadcast(last))
    groups = units.where("month < held_out").select(*GROUP, "held_out").distinct()
    forecasts = _forecast(groups, units, 0).withColumn("ahead", F.lit(False)).union(
        _forecast(groups, units, HELD_OUT).withColumn("ahead", F.lit(True))
    )
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"u.{c}")) for c in (*GROUP, "month")]
    return forecasts.alias("f").join(units.alias("u"), same, "left").select(
        *[F.col(f"f.{c}") for c in (*GROUP, "month")],
        F.when(~F.col("ahead"), F.coalesce("units", F.lit(0))).alias("units_sold"), "forecast_units",
    )
