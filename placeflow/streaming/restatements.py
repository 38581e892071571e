"""Monthly cost totals that follow every landing of a cost file, and what each landing changed.

Cost files arrive as a stream. A batch is reduced to the totals of its landings per
month and cost type, which are all that is stored; the lines are read once. A landing
takes the place of the file's landing before it, so it changes a month by its own total less
that one's. Changes follow from the order of landing times, not of arrival.

A batch that is run again after a failure overwrites its own totals, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, month_label
from placeflow.plans.costs import costs_by_month, flag_cost_lines, is_deferred
from placeflow.session import store_dir
from placeflow.sources.schemas import declared_schema

LANDING = ["source_file", "imported_at"]
GROUP = ["month", "cost_type", "deferred"]
_TOTALS = "source_file string, imported_at timestamp_ntz, month string, cost_type string, deferred boolean, amount decimal(38,2)"


def _store_totals(lines: DataFrame, batch: int, store: str) -> None:
    """Totals of each landing in the batch; a landing without kept lines has one row without cost type."""
    kept = F.when(F.col("kept"), F.struct(month_label("booked_on").alias("month"), "cost_type", is_deferred().alias("deferred")))
    groups = flag_cost_lines(lines).withColumn("group", kept).groupBy(*LANDING, "group").agg(F.sum(F.when(F.col("kept"), F.col("amount"))).alias("amount"))
    groups.select(*LANDING, "group.*", F.col("amount").cast("decimal(38,2)").alias("amount")).write.mode("overwrite").parquet(f"{store}/totals/batch={batch}")


def follow_landings(spark: SparkSession, files: str, store: str, max_files_per_trigger: int | None = None) -> None:
    """Add the cost files that are new among ``files`` (a folder or pattern) to the totals in ``store``, then stop."""
    stream = spark.readStream.schema(declared_schema("cost_lines"))
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    (stream.parquet(files).writeStream.foreachBatch(lambda lines, batch: _store_totals(lines, batch, store))
     .option("checkpointLocation", f"{store}/_checkpoint").trigger(availableNow=True).start().awaitTermination())


def _changes(spark: SparkSession, store: str) -> DataFrame:
    """amount_before and amount_after of each landing, per month, cost type and whether deferred."""
    totals = spark.read.schema(_TOTALS).parquet(f"{store}/totals").groupBy(*LANDING, *GROUP).agg(F.sum("amount").alias("amount"))
    next_at = F.lead("imported_at").over(Window.partitionBy("source_file").orderBy("imported_at"))
    landings = totals.select(*LANDING).distinct().withColumn("next_at", next_at)
    booked = totals.where("cost_type IS NOT NULL")
    none = F.lit(0).cast("decimal(38,2)")
    after = booked.select(*LANDING, *GROUP, none.alias("before"), F.col("amount").alias("after"))
    replaced = booked.join(landings.where("next_at IS NOT NULL"), LANDING)
    before = replaced.select("source_file", F.col("next_at").alias("imported_at"), *GROUP, F.col("amount").alias("before"), none.alias("after"))
    return after.union(before).groupBy(*LANDING, *GROUP).agg(F.sum("before").alias("amount_before"), F.sum("after").alias("amount_after"))


def cost_restatements(spark: SparkSession, store: str) -> DataFrame:
    """What each landing changed in the cost of a month and type."""
    out = _changes(spark, store).groupBy(*LANDING, "month", "cost_type").agg(F.sum("amount_before").alias("amount_before"), F.sum("amount_after").alias("amount_after"))
    return conform(out.withColumn("change", F.col("amount_after") - F.col("amount_before")),
                   "source_file string, imported_at timestamp, month string, cost_type string, amount_before decimal(38,2), "
                   "amount_after decimal(38,2), change decimal(38,2)")


def monthly_costs(spark: SparkSession, store: str) -> DataFrame:
    """Cost per month after all landings: the sum of their changes."""
    return costs_by_month(_changes(spark, store).withColumn("amount", F.col("amount_after") - F.col("amount_before")))


def cost_restatements_job(spark: SparkSession, path: str) -> DataFrame:
    """Follow the landings of the cost lines in ``path`` and return what each of them changed."""
    store = store_dir(spark, "restatements", path)
    # A pattern, since a stream can't be pointed at a single file.
    follow_landings(spark, f"{path.rstrip('/')}/cost_lines.parque[t]", store)
    return cost_restatements(spark, store)
