"""Detail listings: single deals, cost lines, costing rules and chart nodes, as people work through them.

Listings that grow with the data are numbered by ``global_rank``; their totals
are one-row aggregates repeated on every row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, lit_date, strip
from placeflow.operators.ranking import global_rank
from placeflow.plans.contribution import payment_status, positions
from placeflow.plans.costs import cost_ledger
from placeflow.plans.deals import deal_frame, latest_row_per_job
from placeflow.plans.orgchart import LOW_QUALITY, current_nodes, quality_from_nodes
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job

# What to change in a chart, by the node categories that call for it.
ADVICE = (
    ("replace_template", ("template",)),
    ("complete_symbols", ("symbols",)),
    ("split_description", ("descriptive",)),
    ("expand_abbreviation", ("abbreviation",)),
    ("add_person", ("english_title", "job_description")),
    ("move_team_size", ("team_size",)),
)


def among(column: str, values: Sequence) -> F.Column:
    """``column`` is one of ``values``; with no values every row passes."""
    return F.col(column).isin(list(values)) if values else F.lit(True)


def deal_detail_listing(t: Tables, users: Sequence[int] = (), clients: Sequence[int] = (),
                        statuses: Sequence[str] = (), year: int = 2026) -> DataFrame:
    """Deals, newest first, with payment status and the cash of earlier years apart from this year's."""
    deals = deal_frame(t)
    received = F.coalesce(F.col("payment_received"), F.lit(0))
    per_job = t.invoices.filter(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.sum(F.coalesce(F.col("invoice_amount"), F.lit(0))).alias("invoiced"), F.sum(received).alias("received"),
        F.sum(F.when(F.col("payment_received_date") < lit_date(dt.date(year, 1, 1)), received).otherwise(0)).alias("prior"))
    credited = latest_row_per_job(deals, "deal_id", "deal_date").select(F.col("latest_deal_id").alias("credited_id"))
    prior = F.when(F.col("credited_id").isNotNull(), F.coalesce(F.col("prior"), F.lit(0))).otherwise(0)
    rows = deals.join(per_job, "job_id", "left").join(credited, F.col("deal_id") == F.col("credited_id"), "left").select(
        "deal_id", "deal_date", "user_id", "client_id", "fee_amount", "collected",
        payment_status("received", "invoiced").alias("payment_status"), prior.alias("collected_prior"))
    rows = rows.filter(among("user_id", users) & among("client_id", clients) & among("payment_status", statuses))
    ranked = global_rank(rows, [F.col("deal_date").desc_nulls_last(), F.col("deal_id").asc()])
    totals = ranked.agg(F.sum("fee_amount").alias("total_fee"), F.sum("collected").alias("total_collected"))
    out = ranked.crossJoin(F.broadcast(totals)).withColumn("collected_current", F.col("collected") - F.col("collected_prior"))
    return conform(out, "deal_id bigint, rank bigint, deal_date date, user_id bigint, client_id bigint, "
                        "fee_amount decimal(38,2), payment_status string, collected decimal(38,2), "
                        "collected_prior decimal(38,2), collected_current decimal(38,2), total_fee decimal(38,2), "
                        "total_collected decimal(38,2)")


def expense_detail_listing(t: Tables, cost_types: Sequence[str] = (), departments: Sequence[str] = ()) -> DataFrame:
    """Cost lines, newest first; lines without a department stand under ``unclassified``."""
    department = F.coalesce(strip("department"), F.lit(""))
    lines = cost_ledger(t).withColumn(
        "department", F.when(department == "", "unclassified").otherwise(department)).select(
        "source_file", "row_no", "booked_on", "cost_type", "department", "amount", F.col("description").alias("note"))
    lines = lines.filter(among("cost_type", cost_types) & among("department", departments))
    ranked = global_rank(lines, [F.col("booked_on").desc_nulls_last(), F.col("source_file").asc(), F.col("row_no").asc()])
    totals = ranked.agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("total_lines"))
    return conform(ranked.crossJoin(F.broadcast(totals)),
                   "source_file string, row_no int, rank bigint, booked_on date, cost_type string, department string, "
                   "amount decimal(18,2), note string, total_amount decimal(38,2), total_lines bigint")


def position_cost_comparison(t: Tables, as_of: dt.date = DEFAULT.as_of, day_rate: float = 500.0) -> DataFrame:
    """Direct cost and contribution of each position by hand-kept costs, recruiter time, fee share and days.

    No costs are kept by hand in the tables, so that rule gives 0.
    """
    costs = {
        "manual": F.lit(0.0),
        "salary": F.col("time_cost"),
        "fee": F.col("fee_amount").cast("double") * DEFAULT.fee_cost_share,
        "per_day": F.col("cycle_days") * F.lit(day_rate),
    }
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), cost.alias("direct_cost")) for rule, cost in costs.items()])
    out = positions(t, as_of).select("deal_id", "collected", F.explode(rules).alias("r")).select("deal_id", "collected", "r.*")
    return conform(out.withColumn("mc", F.col("collected").cast("double") - F.col("direct_cost")),
                   "deal_id bigint, rule string, direct_cost double, mc double")


def low_quality_chart_nodes(t: Tables) -> DataFrame:
    """All nodes of the organisations whose charts need fixing, with advice on what to change."""
    nodes = current_nodes(t)
    found = nodes.groupBy("organization_id").agg(F.collect_set("category").alias("found"))
    advice = F.array_compact(F.array(*[
        F.when(F.arrays_overlap("found", F.array(*[F.lit(c) for c in categories])), F.lit(text)) for text, categories in ADVICE]))
    to_fix = quality_from_nodes(nodes).filter("needs_fix").select("organization_id", "added_by_id", "quality_score").join(
        found, "organization_id").withColumn("advice", advice).drop("found")
    faulty = F.col("category").isin(*LOW_QUALITY, "descriptive")
    return conform(nodes.drop("added_by_id").join(to_fix, "organization_id").withColumn("faulty", faulty),
                   "mapping_id bigint, node_no int, organization_id bigint, added_by_id bigint, quality_score int, "
                   "advice array<string>, depth int, text string, category string, faulty boolean")


deal_detail_listing_job = job(deal_detail_listing)
expense_detail_listing_job = job(expense_detail_listing)
position_cost_comparison_job = job(position_cost_comparison)
low_quality_chart_nodes_job = job(low_quality_chart_nodes)
