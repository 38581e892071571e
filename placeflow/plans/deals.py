"""Deals and the basic revenue, cost and profit reports.

A deal is one active signed offer. Its fee comes from the offer, its rate from
the job, and the cash collected on a job is credited once, to the job's latest
deal. Every basic report is a single aggregation over the deal ledger, so each
one is one shuffle on its grouping key after a map-side partial aggregate.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.columns import (
    conform, display_name, in_range, is_active_status, lit_date, month_label, pct, percent_rate,
    safe_ratio, strip,
)
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job

DEAL_COLUMNS = (
    "deal_id bigint, deal_date date, user_id bigint, job_id bigint, client_id bigint, "
    "annual_salary decimal(18,2), fee_amount decimal(38,2), fee_rate double, "
    "collected decimal(38,2), payment_date date"
)


def offer_fee(revenue="revenue", salary="annual_salary"):
    """Offer fee: the revenue when positive, else 20% of salary, else 0."""
    r, s = F.col(revenue), F.col(salary)
    return F.when(r > 0, r).otherwise(F.coalesce(s * F.lit(0.20).cast("decimal(3,2)"), F.lit(0))).cast(
        "decimal(38,2)")


def job_cash(t: Tables) -> DataFrame:
    """Cash received per job over all of its invoices."""
    inv = t.invoices.filter(F.col("job_id").isNotNull())
    return inv.groupBy("job_id").agg(
        F.sum(F.coalesce(F.col("payment_received"), F.lit(0))).alias("job_collected"),
        F.max("payment_received_date").alias("job_payment_date"),
    )


def latest_row_per_job(df: DataFrame, id_col: str, date_col: str) -> DataFrame:
    """``(job_id, id)`` of each job's latest row: latest date (nulls last), then smallest id.

    Runs as a grouped aggregate, so a job with very many rows is combined
    map-side rather than sorted in one task.
    """
    key = F.struct(F.col(date_col).isNotNull().alias("dated"), F.col(date_col).alias("d"),
                   (-F.col(id_col)).alias("neg_id"))
    return (df.filter(F.col("job_id").isNotNull())
            .groupBy("job_id").agg(F.max(key).alias("k"))
            .select("job_id", (-F.col("k.neg_id")).alias(f"latest_{id_col}")))


def deal_frame(t: Tables) -> DataFrame:
    """The deal ledger with working columns: submission, its onboard date and the job's creation date."""
    return t.derived(("deal_frame",), lambda: _build_deal_frame(t))


def _build_deal_frame(t: Tables) -> DataFrame:
    offers = t.activities_of("offersign").select(
        F.col("activity_id").alias("deal_id"),
        F.to_date("event_time").alias("deal_date"),
        "user_id", "submission_id", "annual_salary", "revenue",
    )
    subs = t.submissions.select("submission_id", F.col("job_id").alias("sub_job_id"), "onboard_date")
    jobs = t.job_orders.select(F.col("job_id").alias("j_job_id"), F.col("client_id").alias("j_client_id"),
                               F.col("fee_rate").alias("j_fee_rate"), F.col("date_added").alias("job_added"))
    deals = (offers.join(subs, "submission_id", "left")
             .withColumn("job_id", F.col("sub_job_id"))
             .join(jobs, F.col("job_id") == F.col("j_job_id"), "left"))
    latest = latest_row_per_job(deals.select("deal_id", "deal_date", "job_id"), "deal_id", "deal_date")
    credit = latest.join(job_cash(t), "job_id", "left").select(
        F.col("latest_deal_id").alias("c_deal_id"), "job_collected", "job_payment_date")
    out = deals.join(credit, F.col("deal_id") == F.col("c_deal_id"), "left").select(
        "deal_id", "deal_date", "user_id", "job_id",
        F.col("j_client_id").alias("client_id"),
        "annual_salary",
        offer_fee().alias("fee_amount"),
        percent_rate("j_fee_rate").alias("fee_rate"),
        F.when(F.col("c_deal_id").isNotNull(), F.coalesce(F.col("job_collected"), F.lit(0)))
        .otherwise(F.lit(0)).cast("decimal(38,2)").alias("collected"),
        F.col("job_payment_date").alias("payment_date"),
        "submission_id", "onboard_date", F.to_date("job_added").alias("job_created"),
    )
    return out


def deal_ledger(t: Tables) -> DataFrame:
    """One deal per distinct active offer with fee, rate, collected cash and payment date."""
    return conform(deal_frame(t), DEAL_COLUMNS)


def deal_gross_profit(t: Tables, commission_rate: Decimal = Decimal("0.30")) -> DataFrame:
    """Each deal's fee, the recruiter's commission on it and what is left."""
    fee = F.col("fee_amount").cast("decimal(34,2)")
    out = deal_ledger(t).withColumn("commission", (fee * F.lit(commission_rate)).cast("decimal(38,4)"))
    return conform(out.withColumn("gross_profit", fee - F.col("commission")),
                   "deal_id bigint, deal_date date, client_id bigint, user_id bigint, fee_amount decimal(38,2), "
                   "commission decimal(38,4), gross_profit decimal(38,4)")


def _deals(t: Tables, deals: DataFrame | None) -> DataFrame:
    return deals if deals is not None else deal_ledger(t)


def revenue_summary(t: Tables, start: dt.date | None = None, end: dt.date | None = None,
                    deals: DataFrame | None = None) -> DataFrame:
    """One row: deal count, fees, collected cash, collection rate, mean deal and mean salary."""
    d = _deals(t, deals).filter(in_range("deal_date", start, end))
    agg = d.agg(
        F.count(F.lit(1)).alias("total_deals"),
        F.coalesce(F.sum("fee_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_fee"),
        F.coalesce(F.sum("collected"), F.lit(0)).cast("decimal(38,2)").alias("total_collected"),
        F.coalesce(F.avg(F.when(F.col("annual_salary") > 0, F.col("annual_salary").cast("double"))),
                   F.lit(0.0)).alias("avg_annual_salary"),
    )
    out = agg.select(
        "total_deals", "total_fee", "total_collected",
        pct("total_collected", "total_fee").alias("collection_rate"),
        safe_ratio("total_fee", "total_deals").alias("avg_deal_size"),
        "avg_annual_salary",
    )
    return conform(out, "total_deals bigint, total_fee decimal(38,2), total_collected decimal(38,2), "
                        "collection_rate double, avg_deal_size double, avg_annual_salary double")


def monthly_revenue(t: Tables, deals: DataFrame | None = None) -> DataFrame:
    """Deals, fees and collected cash per calendar month of the deal date."""
    d = _deals(t, deals).filter(F.col("deal_date").isNotNull())
    out = d.groupBy(month_label("deal_date").alias("month")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("fee_amount").alias("total_fee"),
        F.sum("collected").alias("total_collected"),
    )
    return conform(out, "month string, deals bigint, total_fee decimal(38,2), total_collected decimal(38,2)")


def revenue_by_consultant(t: Tables, deals: DataFrame | None = None) -> DataFrame:
    """Fees billed and cash collected per recruiter, ranked by fees."""
    d = _deals(t, deals)
    per_user = d.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("fee_amount").alias("total_fee"),
        F.sum("collected").alias("total_collected"),
    )
    names = t.recruiters.select(F.col("user_id").alias("r_user_id"), display_name().alias("r_name"))
    out = per_user.join(names, per_user.user_id == names.r_user_id, "left")
    # One row per recruiter: the ranking window sees a dimension-sized table.
    w = Window.orderBy(F.col("total_fee").desc(), F.col("user_id").asc_nulls_last())
    out = out.select(
        "user_id",
        F.when(F.col("r_name").isNull() | (F.col("r_name") == ""), F.lit("unknown"))
        .otherwise(F.col("r_name")).alias("consultant"),
        "deals", "total_fee",
        safe_ratio("total_fee", "deals").alias("avg_fee"),
        "total_collected",
        F.row_number().over(w).alias("fee_rank"),
    )
    return conform(out, "user_id bigint, consultant string, deals bigint, total_fee decimal(38,2), "
                        "avg_fee double, total_collected decimal(38,2), fee_rank int")


def revenue_by_client(t: Tables, deals: DataFrame | None = None) -> DataFrame:
    """Fees, deal count and mean positive salary per client account."""
    d = _deals(t, deals)
    per_client = d.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("fee_amount").alias("total_fee"),
        F.avg(F.when(F.col("annual_salary") > 0, F.col("annual_salary").cast("double"))).alias("avg_annual_salary"),
    )
    names = t.companies.select(F.col("client_id").alias("c_id"), F.col("name").alias("client_name"))
    out = per_client.join(names, per_client.client_id == names.c_id, "left")
    return conform(out, "client_id bigint, client_name string, deals bigint, total_fee decimal(38,2), "
                        "avg_annual_salary double")


def kpi_dashboard(t: Tables, deals: DataFrame | None = None) -> DataFrame:
    """One row: deal count, mean fee rate, mean days to collect, repeat-client share, top recruiter."""
    d = _deals(t, deals)
    days = F.datediff("payment_date", "deal_date")
    base = d.agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.coalesce(F.avg("fee_rate"), F.lit(20.0)).alias("avg_fee_rate"),
        F.coalesce(F.avg(F.when(days >= 0, days.cast("double"))), F.lit(0.0)).alias("avg_collection_days"),
    )
    clients = d.groupBy("client_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.col("n") >= 2).alias("repeat"))
    top = d.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum("fee_amount").alias("fee")).agg(
        F.max_by(F.col("user_id"), F.struct(F.col("fee"), -F.col("user_id"))).alias("top_user_id"))
    out = base.crossJoin(clients).crossJoin(top).select(
        "deal_count", "avg_fee_rate", "avg_collection_days",
        pct("repeat", "clients").alias("client_retention"), "top_user_id")
    return conform(out, "deal_count bigint, avg_fee_rate double, avg_collection_days double, "
                        "client_retention double, top_user_id bigint")


def consultant_performance(t: Tables, target: float = 50000.0, months: int = 3,
                           deals: DataFrame | None = None) -> DataFrame:
    """Per recruiter over three months: fees, KPI completion, cost and contributed profit."""
    d = _deals(t, deals).filter(F.col("user_id").isNotNull())
    fees = d.groupBy("user_id").agg(F.sum("fee_amount").alias("fee"))
    rec = t.recruiters.select(F.col("user_id").alias("r_user_id"), "base_salary")
    j = fees.join(rec, fees.user_id == rec.r_user_id, "full_outer")
    total_fee = F.coalesce(F.col("fee"), F.lit(0)).cast("decimal(38,2)")
    base = F.coalesce(F.col("base_salary"), F.lit(0)).cast("decimal(18,2)")
    cost = base.cast("double") * months + total_fee.cast("double") * 0.30
    out = j.select(
        F.coalesce("user_id", "r_user_id").alias("user_id"),
        total_fee.alias("total_fee"), base.alias("base"),
        (total_fee.cast("double") / (target * months) * 100).alias("kpi_completion"),
        cost.alias("cost"),
        (total_fee.cast("double") - cost).alias("profit"),
    )
    return conform(out, "user_id bigint, total_fee decimal(38,2), base decimal(18,2), kpi_completion double, "
                        "cost double, profit double")


def deal_row_scope(t: Tables, viewer_id: int | None = 1, role: str = "consultant",
                   deals: DataFrame | None = None) -> DataFrame:
    """Deal rows a viewer may see: admins and managers see all, others only their own."""
    d = _deals(t, deals)
    if role not in ("admin", "manager"):
        d = d.filter(F.col("user_id") == F.lit(viewer_id))
    return conform(d, "deal_id bigint, user_id bigint, fee_amount decimal(38,2)")


# --- Costs and profit ---------------------------------------------------------


def _months(start: dt.date, end: dt.date) -> float:
    return max(1.0, (end - start).days / 30)


def active_base_total(t: Tables) -> DataFrame:
    """One row: summed base pay of active recruiters (nulls as 0)."""
    return t.recruiters.filter(is_active_status()).agg(
        F.coalesce(F.sum("base_salary"), F.lit(0)).alias("active_base"))


def profit_analysis(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end,
                    deals: DataFrame | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """One row: collected cash less operating and personnel cost, with margin."""
    from placeflow.plans.costs import cost_ledger
    d = _deals(t, deals).filter(in_range("deal_date", start, end))
    lines = (ledger if ledger is not None else cost_ledger(t)).filter(
        in_range("booked_on", start, end) & F.col("cost_type").isin("reimbursement", "fixed"))
    months = _months(start, end)
    dsum = d.agg(F.coalesce(F.sum("collected"), F.lit(0)).alias("collected"),
                 F.coalesce(F.sum("fee_amount"), F.lit(0)).alias("fees"))
    lsum = lines.agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("operating_cost"))
    j = dsum.crossJoin(lsum).crossJoin(active_base_total(t))
    personnel = F.col("active_base").cast("double") * months + F.col("fees").cast("double") * 0.30
    total = F.col("operating_cost").cast("double") + personnel
    profit = F.col("collected").cast("double") - total
    out = j.select(
        "collected", "operating_cost", personnel.alias("personnel_cost"), total.alias("total_cost"),
        profit.alias("profit"),
        F.when(F.col("collected") == 0, F.lit(0.0)).otherwise(profit / F.col("collected").cast("double") * 100)
        .alias("margin_pct"),
    )
    return conform(out, "collected decimal(38,2), operating_cost decimal(38,2), personnel_cost double, "
                        "total_cost double, profit double, margin_pct double")


def internal_cost_summary(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end) -> DataFrame:
    """Internal cost of each active recruiter: base x 3 x 1.2 per month over the period."""
    months = _months(start, end)
    base = F.coalesce(F.col("base_salary"), F.lit(0)).cast("decimal(18,2)")
    monthly = base.cast("double") * 3 * 1.2
    out = t.recruiters.filter(is_active_status()).select(
        "user_id", F.col("team_name").alias("team"), base.alias("base"),
        F.lit(months).alias("months"), monthly.alias("monthly_cost"),
        (monthly * months).alias("total_cost"))
    return conform(out, "user_id bigint, team string, base decimal(18,2), months double, monthly_cost double, "
                        "total_cost double")


def monthly_profit(t: Tables, deals: DataFrame | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """Per month: collected cash by deal month less all ledger costs by booking month."""
    from placeflow.plans.costs import cost_ledger
    d = _deals(t, deals).filter(F.col("deal_date").isNotNull()).groupBy(
        month_label("deal_date").alias("month")).agg(F.sum("collected").alias("collected"))
    lines = (ledger if ledger is not None else cost_ledger(t)).filter(F.col("booked_on").isNotNull())
    c = lines.groupBy(month_label("booked_on").alias("month")).agg(F.sum("amount").alias("expense"))
    j = d.join(c, "month", "full_outer")
    collected = F.coalesce(F.col("collected"), F.lit(0)).cast("decimal(38,2)")
    expense = F.coalesce(F.col("expense"), F.lit(0)).cast("decimal(38,2)")
    out = j.select("month", collected.alias("collected"), expense.alias("expense"),
                   (collected - expense).alias("profit"))
    return conform(out, "month string, collected decimal(38,2), expense decimal(38,2), profit decimal(38,2)")


def expense_breakdown(t: Tables, start: dt.date | None = None, end: dt.date | None = None,
                      ledger: DataFrame | None = None) -> DataFrame:
    """Cost totals by cost type, department and month, with shares of the total."""
    from placeflow.plans.costs import cost_ledger
    lines = (ledger if ledger is not None else cost_ledger(t)).filter(in_range("booked_on", start, end))
    dept = strip("department")
    dims = lines.select(
        "amount", "booked_on",
        F.col("cost_type").alias("v_cost_type"),
        F.when(dept.isNull() | (dept == ""), F.lit("unclassified")).otherwise(dept).alias("v_department"),
        month_label("booked_on").alias("v_month"),
    )
    # One pass over the lines: stack the three dimensions, then aggregate once.
    stacked = dims.select(
        "amount",
        F.explode(F.array(
            F.struct(F.lit("cost_type").alias("dimension"), F.col("v_cost_type").alias("value")),
            F.struct(F.lit("department").alias("dimension"), F.col("v_department").alias("value")),
            F.struct(F.lit("month").alias("dimension"), F.col("v_month").alias("value")),
        )).alias("dv"),
    ).select("amount", "dv.dimension", "dv.value").filter(
        (F.col("dimension") != "month") | F.col("value").isNotNull())
    per = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("lines"),
                                                    F.sum("amount").alias("amount"))
    total = lines.agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("grand"))
    out = per.crossJoin(total).withColumn("share_pct", pct("amount", "grand"))
    return conform(out, "dimension string, value string, lines bigint, amount decimal(38,2), share_pct double")


# Jobs over a folder of tables, with default parameters.
deal_ledger_job = job(deal_ledger)
deal_gross_profit_job = job(deal_gross_profit)
revenue_summary_job = job(revenue_summary)
monthly_revenue_job = job(monthly_revenue)
revenue_by_consultant_job = job(revenue_by_consultant)
revenue_by_client_job = job(revenue_by_client)
kpi_dashboard_job = job(kpi_dashboard)
consultant_performance_job = job(consultant_performance)
deal_row_scope_job = job(deal_row_scope)
profit_analysis_job = job(profit_analysis)
internal_cost_summary_job = job(internal_cost_summary)
monthly_profit_job = job(monthly_profit)
expense_breakdown_job = job(expense_breakdown)
