"""Org-chart quality: flattened nodes, classification, scores, snapshots and shapes.

Charts are parsed once (see ``operators.trees``); nodes are exploded and
classified with one ``CASE WHEN`` expression. Organisation scores, author
rankings and the firm summary are aggregates over the node table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, display_name, lit_date
from placeflow.functions.rules import node_category
from placeflow.operators.trees import measure_chart, parse_chart
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job, read_if_there

NODE_COLUMNS = ("mapping_id bigint, node_no int, organization_id bigint, depth int, text string, note string, "
                "category string")
PERSON = ("person_mixed", "person_english")
LOW_QUALITY = ("template", "symbols")
QUALITY_COLUMNS = ("organization_id bigint, org_name string, client_id bigint, client_name string, "
                   "added_by_id bigint, total_nodes bigint, person_nodes bigint, low_quality_nodes bigint, "
                   "desc_nodes bigint, quality_score int, needs_fix boolean")


def parsed_charts(charts: DataFrame) -> DataFrame:
    """Charts with their parse result in column ``p`` (bad JSON: ``p.parsed`` false)."""
    return charts.withColumn("p", parse_chart(F.col("content")))


def measured_charts(charts: DataFrame) -> DataFrame:
    """Charts that parse, with their shape in column ``p``."""
    return charts.withColumn("p", measure_chart(F.col("content"))).filter(F.col("p.parsed"))


def current_charts(charts: DataFrame) -> DataFrame:
    return charts.filter((F.col("is_current") == 1) & (F.col("is_deleted") == 0))


def chart_nodes(charts: DataFrame) -> DataFrame:
    """Non-blank nodes of the given charts in pre-order, with chart columns and category."""
    p = parsed_charts(charts).filter(F.col("p.parsed"))
    n = p.select("mapping_id", "organization_id", "org_name", "client_id", "client_name", "added_by_id",
                 F.explode("p.nodes").alias("n")).select("*", "n.*").drop("n")
    return n.withColumn("category", node_category("text"))


def current_nodes(t: Tables) -> DataFrame:
    """Classified nodes of the current charts, parsed once per run."""
    return t.derived(("current_nodes",), lambda: chart_nodes(current_charts(t.org_charts)), checkpoint=True)


def org_chart_nodes(t: Tables) -> DataFrame:
    """Current charts flattened to classified pre-order nodes with depth."""
    return conform(current_nodes(t), NODE_COLUMNS)


def org_chart_english_rules(t: Tables) -> DataFrame:
    """Every node of the current charts with its category, without its text."""
    return conform(current_nodes(t), "mapping_id bigint, node_no int, category string")


def quality_from_nodes(nodes: DataFrame) -> DataFrame:
    """Per organisation: node counts, quality score and whether it needs fixing."""
    cat = F.col("category")
    per = nodes.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("total_nodes"), F.count_if(cat.isin(*PERSON)).alias("person_nodes"),
        F.count_if(cat.isin(*LOW_QUALITY)).alias("low_quality_nodes"),
        F.count_if(cat == "descriptive").alias("desc_nodes"),
        F.max_by(F.struct("org_name", "client_id", "client_name", "added_by_id"), "mapping_id").alias("m"))
    score = F.greatest(F.lit(0), 100 - 5 * F.col("low_quality_nodes") - 2 * F.col("desc_nodes"))
    out = per.select("organization_id", "m.*", "total_nodes", "person_nodes", "low_quality_nodes", "desc_nodes",
                     score.alias("quality_score")).withColumn("needs_fix", F.col("quality_score") < 60)
    return conform(out, QUALITY_COLUMNS)


def org_chart_quality(t: Tables) -> DataFrame:
    """Per organisation: node counts, person, low-quality and descriptive nodes, score and needs-fix flag."""
    return quality_from_nodes(current_nodes(t))


def org_chart_summary(t: Tables) -> DataFrame:
    """Firm summary: category shares of nodes and totals, with the mean quality score on every row."""
    nodes = current_nodes(t)
    q = quality_from_nodes(nodes)
    cats = nodes.groupBy(F.lit("category").alias("measure"), F.col("category").alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    n_all = nodes.agg(F.count(F.lit(1)).alias("all_nodes"))
    qs = q.agg(F.count(F.lit(1)).alias("orgs"), F.sum("total_nodes").alias("nodes"),
               F.sum("person_nodes").alias("person_nodes"), F.sum("low_quality_nodes").alias("low_quality_nodes"),
               F.sum("desc_nodes").alias("desc_nodes"), F.count_if("needs_fix").alias("need_fix"),
               F.avg("quality_score").alias("avg_score"))
    totals = qs.crossJoin(n_all).select(F.explode(F.array(
        F.struct(F.lit("organizations").alias("value"), F.col("orgs").alias("count"),
                 F.lit(None).cast("double").alias("share_pct")),
        *[F.struct(F.lit(c).alias("value"), F.coalesce(F.col(c), F.lit(0)).alias("count"),
                   (F.coalesce(F.col(c), F.lit(0)) / F.col("all_nodes") * 100).alias("share_pct"))
          for c in ("nodes", "person_nodes", "low_quality_nodes", "desc_nodes")],
        F.struct(F.lit("need_fix").alias("value"), F.col("need_fix").alias("count"),
                 (F.col("need_fix") / F.col("orgs") * 100).alias("share_pct")))).alias("r")).select(
        F.lit("total").alias("measure"), "r.*")
    cat_rows = cats.crossJoin(n_all).select("measure", "value", "count",
                                            (F.col("count") / F.col("all_nodes") * 100).alias("share_pct"))
    out = cat_rows.unionByName(totals).crossJoin(qs.select("avg_score"))
    return conform(out, "measure string, value string, count bigint, share_pct double, avg_score double")


def chart_creator_ranking(t: Tables, quality: DataFrame | None = None) -> DataFrame:
    """Per chart author: charts, mean and lowest score, charts needing fixes, ranked by mean score."""
    q = quality if quality is not None else org_chart_quality(t)
    per = q.groupBy("added_by_id").agg(
        F.count(F.lit(1)).alias("charts"), F.avg("quality_score").alias("avg_score"),
        F.min("quality_score").alias("min_score"), F.count_if("needs_fix").alias("low_quality_charts"))
    names = t.recruiters.select(F.col("user_id").alias("r_id"), display_name().alias("creator"))
    w = Window.orderBy(F.col("added_by_id").isNull(), F.col("avg_score").desc(), F.col("added_by_id").asc())
    out = per.join(names, F.col("added_by_id") == F.col("r_id"), "left").withColumn("rank", F.row_number().over(w))
    return conform(out, "added_by_id bigint, creator string, charts bigint, avg_score double, min_score int, "
                        "low_quality_charts bigint, rank int")


def _month_start(month: str) -> dt.date:
    y, m = (int(x) for x in month.split("-"))
    return dt.date(y, m, 1)


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def _prev_month(d: dt.date) -> dt.date:
    return dt.date(d.year - (d.month == 1), (d.month - 2) % 12 + 1, 1)


def quality_snapshot(t: Tables, month: str) -> DataFrame:
    """Chart quality as of the end of ``month`` (charts added before the next month's first day)."""
    end = _next_month(_month_start(month))
    charts = current_charts(t.org_charts).filter(F.col("date_added") < lit_date(end).cast("timestamp_ntz"))
    return quality_from_nodes(chart_nodes(charts)).withColumn("month", F.lit(month))


MONTHLY_COLUMNS = ("organization_id bigint, org_name string, total_nodes bigint, quality_score int, "
                   "node_delta bigint, score_delta int, change string")


def compare_snapshots(cur: DataFrame, prev: DataFrame) -> DataFrame:
    """Change label per organisation between a month's snapshot and the previous month's."""
    c = cur.select("organization_id", F.col("org_name").alias("c_name"), F.col("total_nodes").alias("c_nodes"),
                   F.col("quality_score").alias("c_score"), F.lit(True).alias("in_cur"))
    p = prev.select("organization_id", F.col("org_name").alias("p_name"), F.col("total_nodes").alias("p_nodes"),
                    F.col("quality_score").alias("p_score"), F.lit(True).alias("in_prev"))
    prev_empty = prev.agg((F.count(F.lit(1)) == 0).alias("prev_empty"))
    j = c.join(p, "organization_id", "full_outer").crossJoin(F.broadcast(prev_empty))
    nd = F.col("c_nodes") - F.col("p_nodes")
    sd = F.col("c_score") - F.col("p_score")
    change = (F.when(F.col("prev_empty"), "baseline").when(F.col("in_prev").isNull(), "new")
              .when(F.col("in_cur").isNull(), "deleted").when(nd > 5, "nodes_up").when(nd < -5, "nodes_down")
              .when(sd > 5, "score_up").when(sd < -5, "score_down").otherwise("stable"))
    out = j.select("organization_id", F.coalesce("c_name", "p_name").alias("org_name"),
                   F.col("c_nodes").alias("total_nodes"), F.col("c_score").alias("quality_score"),
                   nd.alias("node_delta"), sd.alias("score_delta"), change.alias("change"))
    return conform(out, MONTHLY_COLUMNS)


def org_chart_monthly_report(t: Tables, month: str | None = None, history: str | None = None) -> DataFrame:
    """A month's chart quality snapshot compared with the previous calendar month's.

    With ``history`` (a folder), the month's snapshot replaces the partition
    ``month=YYYY-MM`` there, even if it is empty. The previous month is read from
    its own partition if it was stored, and is never rewritten.
    """
    m = month or DEFAULT.as_of.strftime("%Y-%m")
    pm = _prev_month(_month_start(m)).strftime("%Y-%m")
    cur, prev = quality_snapshot(t, m), quality_snapshot(t, pm)
    if history is not None:
        cur.drop("month").write.mode("overwrite").parquet(f"{history}/month={m}")
        cur = t.spark.read.parquet(f"{history}/month={m}")
        prev = read_if_there(t.spark, f"{history}/month={pm}") or prev
    return compare_snapshots(cur, prev)


def org_chart_monthly_report_job(spark, path: str) -> DataFrame:
    """Write this month's quality snapshot to the shared history and compare it with last month's."""
    from placeflow.session import store_dir
    return org_chart_monthly_report(Tables.at(spark, path), history=store_dir(spark, "chart_quality", path))


org_chart_monthly_report_job.report = org_chart_monthly_report


def chart_shape(t: Tables) -> DataFrame:
    """Per chart version that parses: all nodes, maximum depth from one, root count and first root texts."""
    p = measured_charts(t.org_charts)
    out = p.select("mapping_id", "organization_id", "p.node_count", "p.max_depth", "p.root_count", "p.first_roots")
    return conform(out, "mapping_id bigint, organization_id bigint, node_count int, max_depth int, root_count int, "
                        "first_roots array<string>")


def chart_shape_rollup(t: Tables) -> DataFrame:
    """Chart counts, node totals, mean depth and last update per client and per author."""
    p = measured_charts(t.org_charts).select(
        "client_id", "added_by_id", "last_update", "p.node_count", "p.max_depth")
    st = p.select("*", F.explode(F.array(
        F.struct(F.lit("client").alias("dimension"), F.col("client_id").alias("key_id")),
        F.struct(F.lit("author").alias("dimension"), F.col("added_by_id").alias("key_id")))).alias("d")).select(
        "node_count", "max_depth", "last_update", "d.dimension", "d.key_id")
    out = st.groupBy("dimension", "key_id").agg(
        F.count(F.lit(1)).alias("charts"), F.sum("node_count").alias("nodes"), F.avg("max_depth").alias("avg_depth"),
        F.max("last_update").alias("last_update"))
    return conform(out, "dimension string, key_id bigint, charts bigint, nodes bigint, avg_depth double, "
                        "last_update timestamp")


org_chart_nodes_job = job(org_chart_nodes)
org_chart_english_rules_job = job(org_chart_english_rules)
org_chart_quality_job = job(org_chart_quality)
org_chart_summary_job = job(org_chart_summary)
chart_creator_ranking_job = job(chart_creator_ranking)
chart_shape_job = job(chart_shape)
chart_shape_rollup_job = job(chart_shape_rollup)
