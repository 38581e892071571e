"""Recruiter profit and loss, its drill-down and roll-up, and actual-cost allocation.

The P&L joins one pre-aggregated row per recruiter from each fact (credited
collections, open invoice credit, unpaid deals, weighted forecasts, payroll
months) onto the roster, so every join is one-to-one on ``user_id``.

Cost allocation spreads ledger lines over positions. Lines linked to a
position (by job reference or client name) count in full; a recruiter's own
unlinked salary and reimbursement lines and the firm's unlinked fixed costs
are summed per month and prorated to positions by the days each position was
open in that month (fixed costs also divided by that month's headcount).
Running totals per month turn each share into the difference of two lookups, so
a position costs the same however many months it was open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, display_name, in_range, is_active_status, lit_date, month_label, strip
from placeflow.functions.rules import team_category
from placeflow.operators.running import sum_between
from placeflow.plans.ats import collection_by_consultant, invoice_splits, open_assignments, staff_roster
from placeflow.plans.contribution import active_months, payment_cycle, positions
from placeflow.plans.costs import cost_ledger
from placeflow.plans.deals import deal_ledger
from placeflow.plans.forecasts import forecast_values
from placeflow.plans.people import consultant_name_resolution
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job

PNL_SALARY_DEFAULT = 15000.0
PENDING_EXCLUDED_STATUS = ("Received", "Reject")
PNL_COLUMNS = (
    "user_id bigint, consultant string, team string, team_category string, status string, monthly_salary double, "
    "months double, cost double, collected double, profit double, margin_pct double, pending_offers double, "
    "reserve_months double, forecast_horizon double, forecast_total double, future_6m_cost double, "
    "coverage double, risk string"
)


def _year_start(as_of: dt.date) -> dt.date:
    return dt.date(as_of.year, 1, 1)


def _unpaid_deals(t: Tables) -> DataFrame:
    return deal_ledger(t).filter((F.col("fee_amount") > 0) & F.col("deal_date").isNotNull()
                                 & (F.col("collected") == 0))


def _payroll_months(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    names = consultant_name_resolution(t).filter(F.col("user_id").isNotNull()).select(
        F.col("name").alias("n_name"), F.col("user_id").alias("pm_user_id"))
    pay = cost_ledger(t).filter((F.col("cost_type") == "salary") & in_range("booked_on", start, end))
    return pay.join(names, F.col("consultant") == F.col("n_name")).groupBy("pm_user_id").agg(
        F.count_distinct(month_label("booked_on")).alias("payroll_months"))


def _open_splits(t: Tables, start: dt.date) -> DataFrame:
    """Invoice credit that is still to be collected."""
    status = F.col("invoice_status")
    return open_assignments(t, start, DEFAULT.recent).filter(status.isNull() | ~status.isin(*PENDING_EXCLUDED_STATUS))


def _forecast_due(t: Tables, as_of: dt.date) -> DataFrame:
    """Weighted forecasts with their expected payment date (close date + offer-to-payment offset)."""
    offset = payment_cycle(t, as_of)["expected_offset_days"]
    return forecast_values(t.forecasts).filter(F.col("close_date").isNotNull()).withColumn(
        "pay_date", F.date_add("close_date", F.lit(offset)))


def consultant_pnl(t: Tables, as_of: dt.date = DEFAULT.as_of, forecast_days: int = 90,
                   excluded_words: tuple[str, ...] = DEFAULT.excluded_words) -> DataFrame:
    """Per recruiter: collected cash, cost to date, pending credit, forecast, reserve, coverage and risk.

    Cost is monthly salary (15,000 when missing) x 3 x months worked this year,
    where months follow the assumed-cost rules (bounded by payroll months when
    there is no leave date). Pending credit is the open invoice split credit;
    recruiters without any open split fall back to their unpaid deals' fees.
    Reserve is pending / monthly cost; coverage is (pending + forecast due in
    the horizon) / six months of cost. Risk applies to active staff only:
    ``red`` for a loss with under three months of reserve, ``amber`` for any
    other loss or coverage under 0.5, else ``green``.
    """
    return t.derived(("pnl", as_of, forecast_days, tuple(excluded_words)),
                     lambda: _consultant_pnl(t, as_of, forecast_days, excluded_words))


def _consultant_pnl(t: Tables, as_of: dt.date, forecast_days: int, excluded_words: tuple[str, ...]) -> DataFrame:
    start = _year_start(as_of)
    roster = staff_roster(t, excluded_words).select("user_id")
    rec = t.recruiters
    am = active_months(rec, start, as_of).select(
        F.col("user_id").alias("a_user_id"), "active_months", "leave_date", "base_salary", "team_name",
        is_active_status().alias("is_active"), display_name().alias("consultant"))
    coll = collection_by_consultant(t, start).select(F.col("user_id").alias("c_user_id"),
                                                     F.col("total_received").alias("collected"))
    oa = _open_splits(t, start).groupBy(F.col("user_id").alias("o_user_id")).agg(F.sum("assigned_amount").alias("assigned_pending"))
    unpaid = _unpaid_deals(t).groupBy(F.col("user_id").alias("u_user_id")).agg(
        F.sum("fee_amount").cast("double").alias("deal_pending"))
    fc = _forecast_due(t, as_of)
    in_h = (F.col("pay_date") >= lit_date(as_of)) & (F.col("pay_date") <= F.date_add(lit_date(as_of), forecast_days))
    fcu = fc.groupBy(F.col("added_by_id").alias("f_user_id")).agg(
        F.sum("weighted").alias("forecast_total"), F.sum(F.when(in_h, F.col("weighted"))).alias("forecast_horizon"))
    pm = _payroll_months(t, start, as_of)
    j = (roster.join(am, F.col("user_id") == F.col("a_user_id"))
         .join(coll, F.col("user_id") == F.col("c_user_id"), "left")
         .join(oa, F.col("user_id") == F.col("o_user_id"), "left")
         .join(unpaid, F.col("user_id") == F.col("u_user_id"), "left")
         .join(fcu, F.col("user_id") == F.col("f_user_id"), "left")
         .join(pm, F.col("user_id") == F.col("pm_user_id"), "left"))
    salary = F.coalesce(F.col("base_salary").cast("double"), F.lit(PNL_SALARY_DEFAULT))
    payroll = F.coalesce(F.col("payroll_months"), F.lit(0))
    months = (F.when(F.col("leave_date").isNotNull(), F.col("active_months"))
              .when(payroll > 0, F.least(F.col("active_months"), payroll.cast("double")))
              .when(F.col("is_active"), F.col("active_months")).otherwise(F.lit(0.0)))
    pending = F.when(F.col("o_user_id").isNotNull(), F.coalesce(F.col("assigned_pending"), F.lit(0.0))).otherwise(
        F.coalesce(F.col("deal_pending"), F.lit(0.0)))
    team = strip("team_name")
    j = j.select(
        "user_id", "consultant",
        F.when(team.isNull() | (team == ""), F.lit("unassigned")).otherwise(team).alias("team"),
        team_category("team_name").alias("team_category"),
        F.when(F.col("is_active"), "active").otherwise("left").alias("status"),
        salary.alias("monthly_salary"), months.alias("months"),
        F.coalesce(F.col("collected"), F.lit(0.0)).alias("collected"), pending.alias("pending_offers"),
        F.coalesce(F.col("forecast_horizon"), F.lit(0.0)).alias("forecast_horizon"),
        F.coalesce(F.col("forecast_total"), F.lit(0.0)).alias("forecast_total"))
    j = j.withColumn("cost", F.col("monthly_salary") * DEFAULT.cost_multiplier * F.col("months"))
    j = j.withColumn("profit", F.col("collected") - F.col("cost"))
    j = j.withColumn("margin_pct", F.when((F.col("profit") >= 0) & (F.col("collected") > 0),
                                          F.col("profit") / F.col("collected") * 100))
    monthly = F.col("monthly_salary") * DEFAULT.cost_multiplier
    j = j.withColumn("reserve_months", F.bround(F.col("pending_offers") / monthly, 1)).withColumn(
        "future_6m_cost", monthly * 6).withColumn(
        "coverage", (F.col("pending_offers") + F.col("forecast_horizon")) / F.col("future_6m_cost"))
    risk = (F.when(F.col("status") != "active", F.lit(None))
            .when((F.col("profit") < 0) & (F.col("pending_offers") / monthly < 3), "red")
            .when(F.col("profit") < 0, "amber").when(F.col("coverage") < 0.5, "amber").otherwise("green"))
    return conform(j.withColumn("risk", risk), PNL_COLUMNS)


def consultant_pnl_details(t: Tables, as_of: dt.date = DEFAULT.as_of, forecast_days: int = 90,
                           excluded_words: tuple[str, ...] = DEFAULT.excluded_words) -> DataFrame:
    """For every roster recruiter: payments received this year, pending credit and forecasts due in the horizon.

    Uses the P&L's rules: pending credit is open invoice split credit, or the
    unpaid deals of recruiters without open splits (expected at deal date plus
    the offer-to-payment offset).
    """
    start = _year_start(as_of)
    today = lit_date(as_of)
    horizon_end = F.date_add(today, forecast_days)
    roster = staff_roster(t, excluded_words).select(F.col("user_id").alias("r_user_id"))
    paid = invoice_splits(t.invoices.filter((F.col("status") == "Received")
                                            & in_range("payment_received_date", start, as_of))).select(
        F.col("split_user_id").alias("user_id"), F.lit("payment").alias("kind"), F.col("invoice_id").alias("ref_id"),
        "split_no", F.col("payment_received_date").alias("event_date"), F.col("split_revenue").alias("amount"))
    oa = _open_splits(t, start)
    inv_dates = t.invoices.select(F.col("invoice_id").alias("i_id"), F.coalesce(
        "estimate_payment_date", F.date_add("sent_date", DEFAULT.default_terms_days),
        F.date_add(F.to_date("date_added"), 35)).alias("expected"))
    pend = oa.join(
        inv_dates, F.col("invoice_id") == F.col("i_id")).select(
        "user_id", F.lit("pending").alias("kind"), F.col("invoice_id").alias("ref_id"), "split_no",
        F.col("expected").alias("event_date"), F.col("assigned_amount").alias("amount"))
    has_oa = oa.select(F.col("user_id").alias("h_user_id")).distinct()
    offset = payment_cycle(t, as_of)["expected_offset_days"]
    deals = _unpaid_deals(t).join(has_oa, F.col("user_id") == F.col("h_user_id"), "left_anti").select(
        "user_id", F.lit("pending_deal").alias("kind"), F.col("deal_id").alias("ref_id"),
        F.lit(1).alias("split_no"), F.date_add("deal_date", F.lit(offset)).alias("event_date"),
        F.col("fee_amount").cast("double").alias("amount"))
    fc = _forecast_due(t, as_of).filter((F.col("pay_date") >= today) & (F.col("pay_date") <= horizon_end)).select(
        F.col("added_by_id").alias("user_id"), F.lit("forecast").alias("kind"), F.col("forecast_id").alias("ref_id"),
        F.lit(1).alias("split_no"), F.col("pay_date").alias("event_date"), F.col("weighted").alias("amount"))
    ev = paid.unionByName(pend.unionByName(deals).filter(F.col("event_date") <= horizon_end)).unionByName(fc)
    out = ev.join(roster, F.col("user_id") == F.col("r_user_id")).withColumn(
        "days_to_go", F.datediff("event_date", today))
    return conform(out, "user_id bigint, kind string, ref_id bigint, split_no int, event_date date, amount double, "
                        "days_to_go int")


def pnl_rollup(t: Tables, as_of: dt.date = DEFAULT.as_of, pnl: DataFrame | None = None) -> DataFrame:
    """One row: P&L totals, mean reserve and low-coverage count among active staff, people per risk label."""
    p = pnl if pnl is not None else consultant_pnl(t, as_of)
    active = F.col("status") == "active"
    out = p.agg(
        F.count(F.lit(1)).alias("consultants"), F.count_if(active).alias("active_consultants"),
        F.sum("collected").alias("total_collected"), F.sum("cost").alias("total_cost"),
        F.sum("profit").alias("total_profit"), F.sum("pending_offers").alias("total_pending"),
        F.sum("forecast_horizon").alias("total_forecast"),
        F.coalesce(F.avg(F.when(active, F.col("reserve_months"))), F.lit(0.0)).alias("avg_reserve_months"),
        F.count_if(active & (F.col("coverage") < 0.5)).alias("low_coverage"),
        *[F.count_if(F.col("risk") == r).alias(f"risk_{r}") for r in ("red", "amber", "green")])
    return conform(out, "consultants bigint, active_consultants bigint, total_collected double, total_cost double, "
                        "total_profit double, total_pending double, total_forecast double, "
                        "avg_reserve_months double, low_coverage bigint, risk_red bigint, risk_amber bigint, "
                        "risk_green bigint")


def consultant_real_profit(t: Tables, start: dt.date = DEFAULT.start) -> DataFrame:
    """Per recruiter: cash credited since ``start`` less own salary and reimbursement lines, with margin."""
    coll = collection_by_consultant(t, start).select(F.col("user_id").alias("c_user_id"),
                                                     F.col("total_received").alias("collected"))
    names = consultant_name_resolution(t).filter(F.col("user_id").isNotNull()).select(
        F.col("name").alias("n_name"), F.col("user_id").alias("n_user_id"))
    lines = cost_ledger(t).filter((F.col("booked_on") >= lit_date(start))
                                  & F.col("cost_type").isin("salary", "reimbursement"))
    zero = F.lit(0).cast("decimal(18,2)")
    own = lines.join(names, F.col("consultant") == F.col("n_name")).groupBy("n_user_id").agg(
        F.sum(F.when(F.col("cost_type") == "salary", F.col("amount")).otherwise(zero)).alias("salary_cost"),
        F.sum(F.when(F.col("cost_type") == "reimbursement", F.col("amount")).otherwise(zero)).alias(
            "reimbursement_cost"))
    j = coll.join(own, F.col("c_user_id") == F.col("n_user_id"), "full_outer").select(
        F.coalesce("c_user_id", "n_user_id").alias("user_id"), F.coalesce("collected", F.lit(0.0)).alias("collected"),
        F.coalesce("salary_cost", zero).cast("decimal(38,2)").alias("salary_cost"),
        F.coalesce("reimbursement_cost", zero).cast("decimal(38,2)").alias("reimbursement_cost"))
    j = j.filter((F.col("collected") > 0) | ((F.col("salary_cost") + F.col("reimbursement_cost")) > 0))
    profit = F.col("collected") - F.col("salary_cost").cast("double") - F.col("reimbursement_cost").cast("double")
    out = j.withColumn("profit", profit).withColumn(
        "margin_pct", F.when((F.col("collected") == 0) | (F.col("profit") < 0), F.lit(None)).otherwise(
            F.col("profit") / F.col("collected") * 100))
    return conform(out, "user_id bigint, collected double, salary_cost decimal(38,2), "
                        "reimbursement_cost decimal(38,2), profit double, margin_pct double")


ALLOCATION_COLUMNS = ("deal_id bigint, user_id bigint, job_id bigint, client_id bigint, collected double, "
                      "linked_cost double, own_cost double, fixed_cost double, total_cost double, real_mc double")


def monthly_headcount(recruiters: DataFrame, bounds: DataFrame) -> DataFrame:
    """``(month_start, headcount)``: recruiters employed on any day of each month within ``bounds``.

    ``bounds`` is one row of ``lo`` and ``hi`` dates; missing join or leave
    dates are open towards them.
    """
    r = recruiters.select("join_date", "leave_date").crossJoin(F.broadcast(bounds)).select(
        F.greatest(F.coalesce("join_date", "lo"), F.col("lo")).alias("_j"),
        F.least(F.coalesce("leave_date", "hi"), F.col("hi")).alias("_l"))
    r = r.filter(F.col("_j") <= F.col("_l")).withColumn("_m", F.explode(F.sequence(
        F.trunc("_j", "month"), F.trunc("_l", "month"), F.expr("INTERVAL 1 MONTH"))))
    return r.groupBy(F.col("_m").alias("month_start")).agg(F.count(F.lit(1)).alias("headcount"))


def position_real_cost_allocation(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Actual ledger cost per position: linked lines in full, own and fixed costs prorated by open days."""
    p = positions(t, as_of).select(
        "deal_id", "user_id", "job_id", "client_id", F.col("collected").cast("double").alias("collected"),
        F.col("created_date").alias("p_start"),
        F.when((F.col("fee_amount") > 0) & F.col("deal_date").isNotNull(), F.col("deal_date"))
        .otherwise(lit_date(as_of)).alias("p_end"))
    led = cost_ledger(t).filter(F.col("booked_on").isNotNull()).withColumn(
        "ref_job", F.expr("try_cast(trim(position_ref) AS BIGINT)")).withColumn(
        "ref_client", F.lower(strip("client_name")))
    linked_flag = F.col("ref_job").isNotNull() | (F.coalesce(F.col("ref_client"), F.lit("")) != "")
    linked = led.filter(linked_flag)
    comp = t.companies.select(F.col("client_id").alias("k_client_id"), F.lower(strip("name")).alias("k_name"))
    pos_keys = p.select("deal_id", "job_id", "client_id").join(
        comp, F.col("client_id") == F.col("k_client_id"), "left")
    # Lines are summed per job and per client before they meet positions; a line that
    # names both the job and the client of a position is in both sums and counts once.
    by_job = linked.groupBy("ref_job").agg(F.sum("amount").alias("job_sum"))
    by_client = linked.filter("ref_client <> ''").groupBy("ref_client").agg(F.sum("amount").alias("client_sum"))
    by_both = linked.filter("ref_client <> ''").groupBy(F.col("ref_job").alias("b_job"), F.col("ref_client").alias("b_client")).agg(
        F.sum("amount").alias("both_sum"))
    zero = F.lit(0)
    linked_cost = (pos_keys.join(by_job, F.col("job_id") == F.col("ref_job"), "left")
                   .join(by_client, F.col("k_name") == F.col("ref_client"), "left")
                   .join(by_both, (F.col("job_id") == F.col("b_job")) & (F.col("k_name") == F.col("b_client")), "left")
                   .select(F.col("deal_id").alias("l_deal_id"), (
                       F.coalesce("job_sum", zero) + F.coalesce("client_sum", zero) - F.coalesce("both_sum", zero))
                       .cast("double").alias("linked_cost")))
    unlinked = led.filter(~linked_flag).withColumn("month_start", F.trunc("booked_on", "month"))
    names = consultant_name_resolution(t).filter(F.col("user_id").isNotNull()).select(
        F.col("name").alias("n_name"), F.col("user_id"))
    own = unlinked.filter(F.col("cost_type").isin("salary", "reimbursement")).join(
        names, F.col("consultant") == F.col("n_name")).groupBy("user_id", "month_start").agg(
        F.sum("amount").cast("double").alias("total"))
    fixed = unlinked.filter(F.col("cost_type") == "fixed").groupBy(F.col("month_start").alias("f_month")).agg(
        F.sum("amount").cast("double").alias("fixed_total"))
    bounds = led.agg(F.min("booked_on").alias("lo"), F.max("booked_on").alias("hi"))
    heads = monthly_headcount(t.recruiters, bounds)
    fixed = fixed.join(heads, F.col("f_month") == F.col("month_start"), "left").select(
        F.col("f_month").alias("month_start"), (F.col("fixed_total") / F.greatest(F.coalesce("headcount", F.lit(1)), F.lit(1))).alias("total"))
    start, end = F.col("p_start"), F.col("p_end")
    p = sum_between(p, own, bounds, start, end, "own_cost", ["user_id"])
    p = sum_between(p, fixed, bounds, start, end, "fixed_cost")
    out = p.join(linked_cost, F.col("deal_id") == F.col("l_deal_id"), "left").fillna(0.0, ["linked_cost"])
    out = out.withColumn("total_cost", F.col("linked_cost") + F.col("own_cost") + F.col("fixed_cost")).withColumn(
        "real_mc", F.col("collected") - F.col("total_cost"))
    return conform(out, ALLOCATION_COLUMNS)


consultant_pnl_job = job(consultant_pnl)
consultant_pnl_details_job = job(consultant_pnl_details)
pnl_rollup_job = job(pnl_rollup)
consultant_real_profit_job = job(consultant_real_profit)
position_real_cost_allocation_job = job(position_real_cost_allocation)
