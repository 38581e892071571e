"""Tables with one row per key, kept up to date from files that land and are replaced.

Of all rows with one key the last one counts: the latest landing's, and in it the later
row. A file that lands again takes its earlier rows back, so a key may fall to an older row of another
file, or go.

Rows are stored by buckets of their key's hash. An update finds the buckets in which rows came or
went, decides their keys anew and writes these buckets alone; a version then lists where
every bucket lies (see ``published``). Landings are noted as merged after that, so a
run that broke off is simply repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.sources.published import publish, published
from placeflow.sources.tables import read_if_there

BUCKETS = 16
ORDER = ["landed_at", "landing_id", "row_no"]


def _merged(log: DataFrame | None) -> DataFrame | None:
    """The landings whose rows are in the table, with their buckets."""
    if log is None:
        return None
    last = log.groupBy("landing_id").agg(F.max_by(F.struct("present", "buckets"), "at").alias("last"))
    return last.select("landing_id", "last.*").where("present").drop("present")


def update(landings: DataFrame, rows: Callable[[DataFrame], DataFrame], key: str, store: str, buckets: int = BUCKETS) -> DataFrame:
    """The table in ``store`` after bringing it up to ``landings`` (landing_id), all whose rows count now.

    ``rows`` gives the typed rows of some landings, with ``key`` and the columns ORDER. The
    number of buckets should put a few gigabytes into each, and stays as it was at the first update.
    """
    spark = landings.sparkSession
    merged = _merged(read_if_there(spark, f"{store}/merged"))
    new = landings.select("landing_id") if merged is None else landings.select("landing_id").join(merged, "landing_id", "left_anti")
    gone = None if merged is None else merged.join(landings, "landing_id", "left_anti")
    run = uuid.uuid4().hex
    typed = rows(new).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    stored = typed.schema
    typed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{store}/rows/run={run}")
    came = spark.read.schema(stored).parquet(f"{store}/rows/run={run}").groupBy("landing_id").agg(F.collect_set("bucket").alias("buckets"))
    changes = new.join(came, "landing_id", "left").select("landing_id", F.lit(True).alias("present"), F.coalesce("buckets", F.array().cast("array<int>")).alias("buckets"))
    if gone is not None:
        changes = changes.union(gone.select("landing_id", F.lit(False), "buckets"))
    changes = changes.withColumn("at", F.current_timestamp())
    changes.write.parquet(f"{store}/changes/run={run}")
    changes = spark.read.schema(changes.schema).parquet(f"{store}/changes/run={run}")
    touched = [r[0] for r in changes.select(F.explode("buckets")).distinct().collect()]  # at most ``buckets`` numbers
    folders = published(spark, store)
    if touched:
        held = spark.read.schema(stored).parquet(f"{store}/rows").where(F.col("bucket").isin(touched)).join(landings.select("landing_id"), "landing_id", "left_semi")
        fields = [c for c in stored.names if c not in ("bucket", key)]
        last = held.groupBy("bucket", key).agg(F.max_by(F.struct(*fields), F.struct(*ORDER)).alias("last")).select("bucket", key, "last.*")
        last.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{store}/table/run={run}")
        left = {r[0] for r in spark.read.schema(stored).parquet(f"{store}/table/run={run}").select("bucket").distinct().collect()}
        folders = {b: f for b, f in folders.items() if int(b) not in touched} | {str(b): f"{store}/table/run={run}/bucket={b}" for b in left}
        publish(spark, store, folders)
    changes.write.mode("append").parquet(f"{store}/merged")
    columns = [f for f in stored if f.name != "bucket"]
    return spark.read.schema(type(stored)(columns)).parquet(*folders.values()) if folders else spark.createDataFrame([], type(stored)(columns))
