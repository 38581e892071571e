"""Distributed global ranking.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into
one task. ``global_rank`` numbers rows 1..n over the whole DataFrame without
that: rows are range-partitioned on the order, numbered within each range
partition, and shifted by the row counts of the preceding partitions (a table
with one row per partition). The partitioned rows are kept in the checkpoint
folder: range boundaries come from a sample, so rows that were partitioned
twice, once to count and once to number them, could fall into other partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.session import shared_dir


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the 1-based position under ``order`` (which must end in a unique key)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    keyed = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = keyed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    numbered = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    return numbered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_pid", "_off", "_rn")
