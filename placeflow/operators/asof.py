"""As-of lookup of validity intervals.

Each point in time gets the interval of its key that is valid then and ranks highest.
Spark has no interval join, and a join on the key alone would pair every point with every
interval of its key.

Days are the leaves of a binary tree. An interval is cut into the few largest nodes that it
covers, two per level at most, and each node keeps the best interval that covers it: a grouped
maximum, combined before the shuffle. A point looks up its own node on each level and takes
the best of what it finds. So a point meets at most one interval per level, however
many its key has, and the intervals of one key are spread over many nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels of the tree: days from 1970, shifted to start at 0, up to a leaf number of 2**22 (11,483 years).
LEVELS = 22
_FIRST_DAY = -719_528


def _leaf(day: str | Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date")) - _FIRST_DAY


def _nodes(start: Column, end: Column) -> Column:
    """The largest tree nodes (level, number) that together make up the leaves ``start`` to ``end`` - 1."""
    def level(k: Column) -> Column:
        size = F.pow(F.lit(2), k)
        low, high = F.ceil(start / size).cast("long"), F.floor(end / size).cast("long")
        return F.array(F.when((low < high) & (low % 2 == 1), F.struct(k.alias("level"), low.alias("number"))),
                       F.when((low < high) & (high % 2 == 1), F.struct(k.alias("level"), (high - 1).alias("number"))))
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), level)))


def best_intervals(points: DataFrame, intervals: DataFrame, key: str, point: str, start: str, end: str, best: Column) -> DataFrame:
    """Distinct ``key`` and ``point`` (a date) with ``best`` of the intervals that hold then; points without one are left out.

    Intervals hold from ``start`` to ``end``, both included, without end if that is null. ``best`` is a
    struct of interval columns; the largest wins.
    """
    open_end = F.coalesce(_leaf(end), F.lit(2**LEVELS - 1))
    held = intervals.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
        F.col(key).alias("_key"), best.alias("_best"), F.explode(_nodes(_leaf(start), open_end + 1)).alias("_node"))
    held = held.groupBy("_key", "_node.level", "_node.number").agg(F.max("_best").alias("_best"))
    wanted = points.select(F.col(key).alias("_key"), F.col(point).alias("_point")).where("_key IS NOT NULL AND _point IS NOT NULL").distinct()
    above = F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda k: F.struct(k.alias("level"), F.floor(_leaf("_point") / F.pow(F.lit(2), k)).cast("long").alias("number")))
    looked_up = wanted.select("_key", "_point", F.explode(above).alias("_node")).select("_key", "_point", "_node.*").join(held, ["_key", "level", "number"])
    return looked_up.groupBy(F.col("_key").alias(key), F.col("_point").alias(point)).agg(F.max("_best").alias("best"))


def interval_asof(facts: DataFrame, intervals: DataFrame, *, key: str, point: str,
                  start: str, end: str, interval_id: str, rank: Sequence[str]) -> DataFrame:
    """``facts`` plus ``interval_id`` of the best valid interval (null when none).

    ``rank`` lists interval columns compared in order, largest wins; the
    interval id is the final tie-break.
    """
    found = best_intervals(facts, intervals, key, point, start, end, F.struct(*rank, interval_id))
    return facts.join(found.select(key, point, F.col(f"best.{interval_id}").alias(interval_id)), [key, point], "left")


def timeline(intervals: DataFrame, *, key: str, start: str, end: str, interval_id: str, rank: Sequence[str]) -> DataFrame:
    """``key``, from_date, to_date (null without end) and ``interval_id``: overlapping intervals cut into spans that don't overlap.

    Which interval holds can only change where one starts or has ended. The days on which it does
    change are the first and last days of its spans, which alternate.
    """
    after_end = F.date_add(end, 1)
    edges = intervals.select(key, F.col(start).alias("day")).union(intervals.select(key, after_end)).where("day IS NOT NULL").distinct()
    days = edges.select(key, "day", F.explode(F.array(F.col("day"), F.date_sub("day", 1))).alias("point"))
    found = best_intervals(days, intervals, key, "point", start, end, F.struct(*rank, interval_id)).select(
        key, "point", F.col(f"best.{interval_id}").alias("_id"))
    by_day = edges.join(found.withColumnRenamed("point", "day").withColumnRenamed("_id", "_now"), [key, "day"], "left").join(
        found.select(key, F.date_add("point", 1).alias("day"), F.col("_id").alias("_before")), [key, "day"], "left").where(~F.col("_now").eqNullSafe(F.col("_before")))
    changes = by_day.select(key, "day", F.explode(F.array(
        F.struct(F.col("_now").alias("id"), F.lit(True).alias("starts")), F.struct(F.col("_before").alias("id"), F.lit(False).alias("starts")))).alias("c")).select(
        key, "day", "c.*").where("id IS NOT NULL")
    next_day = F.lead("day").over(Window.partitionBy(key, "id").orderBy("day"))
    return changes.withColumn("to_date", F.date_sub(next_day, 1)).where("starts").select(key, F.col("day").alias("from_date"), "to_date", F.col("id").alias(interval_id))
