"""How the quality of org charts developed, month by month.

A month's snapshot counts the nodes of all current charts that were added by its end. So an
organization's state only changes in months in which it got a chart: charts are parsed
once, summed per organization and month, and added up over the months. No snapshot is computed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, display_name, month_label
from placeflow.plans.orgchart import LOW_QUALITY, PERSON, current_charts, current_nodes, parsed_charts
from placeflow.session import store_dir
from placeflow.sources.tables import Tables, job, read_if_there

LAST_MONTH = "2026-06"
COUNTS = ["total_nodes", "person_nodes", "low_quality_nodes", "desc_nodes"]
STATE = [*COUNTS, "quality_score"]
TITLES = 5


def _month(text: Column | str) -> Column:
    return F.to_date(F.concat(F.col(text) if isinstance(text, str) else text, F.lit("-01")))


def quality_changes(t: Tables, last_month: str = LAST_MONTH) -> DataFrame:
    """organization_id, month, STATE and added_by_id for each month up to ``last_month`` in which an organization got nodes."""
    added = t.org_charts.select("mapping_id", month_label("date_added").alias("month")).where(F.col("month") <= last_month)
    category = F.col("category")
    by_month = current_nodes(t).join(added, "mapping_id").groupBy("organization_id", "month").agg(
        F.count(F.lit(1)).alias("total_nodes"), F.count_if(category.isin(*PERSON)).alias("person_nodes"),
        F.count_if(category.isin(*LOW_QUALITY)).alias("low_quality_nodes"), F.count_if(category == "descriptive").alias("desc_nodes"),
        F.max(F.struct("mapping_id", "added_by_id")).alias("newest"))
    so_far = Window.partitionBy("organization_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    summed = by_month.select("organization_id", "month", *[F.sum(c).over(so_far).alias(c) for c in COUNTS], F.max("newest").over(so_far)["added_by_id"].alias("added_by_id"))
    score = F.greatest(F.lit(0), 100 - 5 * F.col("low_quality_nodes") - 2 * F.col("desc_nodes")).cast("int")
    return summed.withColumn("quality_score", score)


def chart_history(t: Tables, store: str, last_month: str = LAST_MONTH) -> DataFrame:
    """The runs of months in which each organization's chart quality stayed the same.

    ``store`` keeps the changes of each month and is only ever added to: months that it holds
    stay as they were, whatever became of their charts since.
    """
    spark = t.spark
    now = quality_changes(t, last_month).select("organization_id", "month", *STATE)
    runs = read_if_there(spark, f"{store}/runs")
    held_to = runs.agg(F.max("last_month")).first()[0] if runs is not None else None
    if held_to is None or held_to < last_month:
        if held_to is not None:
            first = month_label(F.add_months(_month(F.lit(held_to)), 1))
            # The state in the first new month, and the changes after it.
            latest = F.max_by(F.struct(*STATE), "month").alias("state")
            now = now.groupBy("organization_id", F.greatest(F.col("month"), first).alias("month")).agg(latest).select("organization_id", "month", "state.*")
            held = spark.read.parquet(f"{store}/changes").groupBy("organization_id").agg(F.max_by(F.struct(*STATE), "month").alias("held"))
            both = now.withColumn("first", first).join(held, "organization_id", "left")
            now = both.where((F.col("month") > F.col("first")) | ~F.struct(*STATE).eqNullSafe(F.col("held"))).select("organization_id", "month", *STATE)
            gone = held.where("held.total_nodes IS NOT NULL").join(both.where("month = first"), "organization_id", "left_anti")
            now = now.unionByName(gone.select("organization_id", first.alias("month"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in both.select(*STATE).schema]))
        now.write.parquet(f"{store}/changes/run={uuid.uuid4().hex}")
        spark.createDataFrame([(last_month,)], "last_month string").coalesce(1).write.mode("append").parquet(f"{store}/runs")
    end = F.lit(max(last_month, held_to or ""))
    changed = F.lead("month").over(Window.partitionBy("organization_id").orderBy("month"))
    spans = spark.read.parquet(f"{store}/changes").withColumn("to_month", F.coalesce(month_label(F.add_months(_month(changed), -1)), end)).where("total_nodes IS NOT NULL")
    return conform(spans.withColumnRenamed("month", "from_month"), "organization_id bigint, from_month string, to_month string, total_nodes bigint, "
                   "person_nodes bigint, low_quality_nodes bigint, desc_nodes bigint, quality_score int")


def chart_author_months(t: Tables, last_month: str = LAST_MONTH) -> DataFrame:
    """Per author and month: charts held, their quality, and how many are new or declined."""
    changes = quality_changes(t, last_month)
    in_order = Window.partitionBy("organization_id").orderBy("month")
    nodes, score = (F.col(c) - F.lag(c).over(in_order) for c in ("total_nodes", "quality_score"))
    first = changes.agg(F.min("month").alias("first"))
    spans = changes.crossJoin(F.broadcast(first)).select(
        "month", "added_by_id", "quality_score", (nodes.isNull() & (F.col("month") > F.col("first"))).alias("new"),
        (F.coalesce(F.abs(nodes) <= 5, F.lit(False)) & (score < -5)).alias("declined"),
        F.coalesce(F.add_months(_month(F.lead("month").over(in_order)), -1), _month(F.lit(last_month))).alias("last"))
    months = spans.select("*", F.explode(F.sequence(_month("month"), F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("day")).where("added_by_id IS NOT NULL")
    changed = month_label("day") == F.col("month")
    per = months.groupBy(month_label("day").alias("month"), "added_by_id").agg(
        F.count(F.lit(1)).alias("charts"), F.avg("quality_score").alias("avg_score"), F.min("quality_score").alias("min_score"),
        F.count_if(F.col("quality_score") < 60).alias("low_quality_charts"), F.count_if(changed & F.col("new")).alias("new_charts"),
        F.count_if(changed & F.col("declined")).alias("declined_charts"))
    names = t.recruiters.select(F.col("user_id").alias("added_by_id"), display_name().alias("creator"))
    return conform(per.join(names, "added_by_id", "left"), "month string, added_by_id bigint, creator string, charts bigint, avg_score double, min_score int, "
                   "low_quality_charts bigint, new_charts bigint, declined_charts bigint")


def chart_common_titles(t: Tables, most: int = TITLES) -> DataFrame:
    """The commonest titles of each chart and of each client, with the exact number of nodes that have them."""
    charts = parsed_charts(current_charts(t.org_charts)).where("p.parsed").select("mapping_id", "client_id", F.explode("p.nodes.note").alias("title"))
    by_chart = charts.where("title <> ''").groupBy("mapping_id", "client_id", "title").agg(F.count(F.lit(1)).alias("nodes"))
    subjects = F.array(F.struct(F.lit("chart").alias("scope"), F.col("mapping_id").alias("subject_id")), F.struct(F.lit("client").alias("scope"), F.col("client_id").alias("subject_id")))
    counted = by_chart.select("title", "nodes", F.explode(subjects).alias("s")).select("s.*", "title", "nodes").where("subject_id IS NOT NULL").groupBy(
        "scope", "subject_id", "title").agg(F.sum("nodes").alias("nodes"))
    # Each task keeps its best titles of a subject before they meet.
    rank = F.row_number().over(Window.partitionBy("scope", "subject_id").orderBy(F.desc("nodes"), "title"))
    return conform(counted.withColumn("rank", rank).where(F.col("rank") <= most), "scope string, subject_id bigint, rank int, title string, nodes bigint")


def chart_history_job(spark: SparkSession, path: str) -> DataFrame:
    """Add what is new in ``path`` to the history under the shared folder and return it."""
    return chart_history(Tables.at(spark, path), store_dir(spark, "chart_history", path))


chart_author_months_job = job(chart_author_months)
chart_common_titles_job = job(chart_common_titles)
