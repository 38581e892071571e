"""Monthly amounts spread evenly over days and summed between two dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_between(rows: DataFrame, monthly: DataFrame, bounds: DataFrame, start: Column, end: Column, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``name``: what of the monthly amounts falls on the days from ``start`` up to, not including, ``end``.

    ``monthly`` holds one row of ``(*keys, month_start, total)`` per month with an
    amount, and counts for the rows with the same ``keys``. ``bounds`` is one row of the
    dates ``lo`` and ``hi`` between which there are amounts, both null where there are none.

    Each month keeps the total of all months before it, so that a sum is the difference
    of two lookups, however long the span. A row whose ``start`` or ``end`` is missing, or
    whose ``end`` isn't later, gets 0, and so does one with a null key.
    """
    span = bounds.select(F.trunc("lo", "month").alias("_first"), F.add_months(F.trunc("hi", "month"), 1).alias("_last"))
    owners = monthly.select(*keys).distinct().crossJoin(F.broadcast(span)) if keys else span
    months = owners.select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    earlier = Window.partitionBy(*keys).orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    running = months.join(monthly, [*keys, "month_start"], "left").fillna(0.0, ["total"]).withColumn(
        "before", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
    out = rows.crossJoin(F.broadcast(span))
    for side, day in (("_from", start), ("_to", end)):
        within = F.least(F.greatest(day, F.col("_first")), F.col("_last"))
        lookup = running.select(*[F.col(k).alias(f"{side}_{k}") for k in keys], F.col("month_start").alias(f"{side}_month"),
                                F.col("total").alias(f"{side}_total"), F.col("before").alias(f"{side}_before"))
        same = F.trunc(side, "month") == F.col(f"{side}_month")
        for k in keys:
            same &= F.col(k) == F.col(f"{side}_{k}")
        passed = (F.dayofmonth(side) - 1) / F.dayofmonth(F.last_day(side))
        out = out.withColumn(side, F.when(end > start, within)).join(lookup, same, "left").withColumn(
            f"{side}_sum", F.col(f"{side}_before") + F.col(f"{side}_total") * passed)
    return out.select(*rows.columns, F.coalesce(F.col("_to_sum") - F.col("_from_sum"), F.lit(0.0)).alias(name))
