"""Fact listings over the applicant tracking tables.

Offers, onboardings, invoices, invoice credit splits, forecast assignments and
the stacked business-event table. Each listing filters its driving fact first
(so the date predicate reaches the Parquet scan) and then attaches dimensions
with left equi-joins; dimensions are small enough for adaptive execution to
broadcast them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.columns import (
    blank_to_null, conform, day_range, display_name, display_name_parts, in_range, is_active_status, lit_date,
    strip,
)
from placeflow.functions.rules import forecast_stage_rate, team_category
from placeflow.operators.asof import interval_asof, timeline
from placeflow.session import store_dir
from placeflow.settings import DEFAULT
from placeflow.sources.published import write_together
from placeflow.sources.tables import Tables, job


def _recruiter_names(t: Tables, id_name: str = "r_user_id", name: str = "consultant") -> DataFrame:
    return t.recruiters.select(F.col("user_id").alias(id_name), display_name().alias(name))


def offer_facts(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end) -> DataFrame:
    """Active offers signed in the period with submission, job, client, candidate and recruiter."""
    offers = t.activities_where((F.col("kind") == "offersign") & (F.col("active") == 1) & day_range("event_time", start, end))
    subs = t.submissions.select("submission_id", F.col("job_id").alias("s_job_id"),
                                F.col("candidate_id").alias("s_candidate_id"))
    jobs = t.job_orders.select(F.col("job_id").alias("j_job_id"), "job_title", F.col("client_id").alias("j_client_id"))
    comp = t.companies.select(F.col("client_id").alias("c_client_id"), F.col("name").alias("client_name"))
    cand = t.candidates.select(F.col("candidate_id").alias("cd_id"),
                               display_name().alias("candidate_name"))
    out = (offers.join(subs, "submission_id", "left")
           .join(jobs, F.col("s_job_id") == F.col("j_job_id"), "left")
           .join(comp, F.col("j_client_id") == F.col("c_client_id"), "left")
           .join(cand, F.col("s_candidate_id") == F.col("cd_id"), "left")
           .join(_recruiter_names(t), F.col("user_id") == F.col("r_user_id"), "left"))
    out = out.select(
        F.col("activity_id").alias("offer_id"), "submission_id", F.col("s_job_id").alias("job_id"), "job_title",
        F.col("j_client_id").alias("client_id"), "client_name", F.col("s_candidate_id").alias("candidate_id"),
        F.coalesce("candidate_name", F.lit("")).alias("candidate_name"), "user_id",
        F.coalesce("consultant", F.lit("")).alias("consultant"),
        F.col("event_time").alias("offer_date"), "annual_salary", "revenue", F.col("status").alias("offer_status"))
    return conform(out, "offer_id bigint, submission_id bigint, job_id bigint, job_title string, client_id bigint, "
                        "client_name string, candidate_id bigint, candidate_name string, user_id bigint, "
                        "consultant string, offer_date timestamp, annual_salary decimal(18,2), "
                        "revenue decimal(18,2), offer_status string")


def pending_amount(amount="invoice_amount", received="payment_received"):
    return (F.coalesce(F.col(amount), F.lit(0)) - F.coalesce(F.col(received), F.lit(0))).cast("decimal(19,2)")


def invoice_facts(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end) -> DataFrame:
    """Invoices raised in the period with job title, client name and owning recruiter."""
    inv = t.invoices.filter(day_range("date_added", start, end))
    jobs = t.job_orders.select(F.col("job_id").alias("j_job_id"), "job_title")
    comp = t.companies.select(F.col("client_id").alias("c_client_id"), F.col("name").alias("client_name"))
    out = (inv.join(jobs, F.col("job_id") == F.col("j_job_id"), "left")
           .join(comp, F.col("client_id") == F.col("c_client_id"), "left")
           .join(_recruiter_names(t), F.col("user_id") == F.col("r_user_id"), "left"))
    out = out.withColumn("pending", pending_amount())
    return conform(out, "invoice_id bigint, job_id bigint, job_title string, client_id bigint, client_name string, "
                        "user_id bigint, consultant string, status string, invoice_amount decimal(18,2), "
                        "payment_received decimal(18,2), pending decimal(19,2), date_added timestamp, "
                        "sent_date date, payment_received_date date")


def invoice_splits(invoices: DataFrame) -> DataFrame:
    """One row per credit split element with its 1-based position ``split_no``."""
    return invoices.select(
        "*", F.posexplode("splits").alias("_pos", "_split")
    ).select(
        "*", (F.col("_pos") + 1).alias("split_no"),
        F.col("_split.user_id").alias("split_user_id"), F.col("_split.revenue").alias("split_revenue"),
        F.col("_split.tax_included_revenue").alias("split_tax_included_revenue"),
        F.col("_split.role").alias("split_role"),
    ).drop("_pos", "_split")


def invoice_split_facts(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end) -> DataFrame:
    """Each recruiter's credited share of the invoices raised in the period."""
    inv = t.invoices.filter(day_range("date_added", start, end))
    sp = invoice_splits(inv).join(_recruiter_names(t), F.col("split_user_id") == F.col("r_user_id"))
    out = sp.select("invoice_id", "split_no", F.col("split_user_id").alias("user_id"), "consultant",
                    F.col("split_role").alias("role"), F.col("split_revenue").alias("revenue"),
                    F.col("split_tax_included_revenue").alias("tax_included_revenue"), "status", "job_id")
    return conform(out, "invoice_id bigint, split_no int, user_id bigint, consultant string, role string, "
                        "revenue double, tax_included_revenue double, status string, job_id bigint")


def open_assignments(t: Tables, start: dt.date = DEFAULT.start, recent: dt.date = DEFAULT.recent) -> DataFrame:
    """Split credit on invoices collected since ``start``, or unpaid and raised or sent since ``recent``."""
    received = (F.col("status") == "Received") & (F.col("payment_received_date") >= lit_date(start))
    not_received = F.col("status").isNull() | (F.col("status") != "Received")
    unpaid = not_received & ((F.col("sent_date") >= lit_date(recent)) | day_range("date_added", recent, None))
    inv = t.invoices.filter(F.coalesce(received, F.lit(False)) | F.coalesce(unpaid, F.lit(False))).withColumn(
        "received", F.coalesce(received, F.lit(False)))
    rec = t.recruiters.select(F.col("user_id").alias("r_user_id"))
    sp = invoice_splits(inv).join(rec, F.col("split_user_id") == F.col("r_user_id"))
    out = sp.select("invoice_id", "split_no", F.col("split_user_id").alias("user_id"),
                    F.col("split_revenue").alias("assigned_amount"), F.col("split_role").alias("role"),
                    F.col("status").alias("invoice_status"), "job_id", "received")
    return conform(out, "invoice_id bigint, split_no int, user_id bigint, assigned_amount double, role string, "
                        "invoice_status string, job_id bigint, received boolean")


def latest_active_offer_per_submission(t: Tables) -> DataFrame:
    """``(submission_id, offer_id, offer_salary, offer_revenue)`` of each submission's latest active offer."""
    offers = t.activities_of("offersign")
    key = F.struct(F.col("event_time").isNotNull(), F.col("event_time"), F.col("activity_id"))
    best = offers.groupBy("submission_id").agg(
        F.max_by(F.struct("activity_id", "annual_salary", "revenue"), key).alias("o"))
    return best.select(F.col("submission_id").alias("o_submission_id"), F.col("o.activity_id").alias("offer_id"),
                       F.col("o.annual_salary").alias("offer_salary"), F.col("o.revenue").alias("offer_revenue"))


def onboard_facts(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end) -> DataFrame:
    """Onboardings in the period with submission, job, client, candidate and the active offer."""
    ob = t.activities_where((F.col("kind") == "onboard") & (F.col("active") == 1) & day_range("event_time", start, end))
    subs = t.submissions.select("submission_id", F.col("job_id").alias("s_job_id"),
                                F.col("candidate_id").alias("s_candidate_id"))
    jobs = t.job_orders.select(F.col("job_id").alias("j_job_id"), F.col("client_id").alias("j_client_id"))
    out = (ob.drop("job_id", "client_id")
           .join(subs, "submission_id", "left")
           .join(jobs, F.col("s_job_id") == F.col("j_job_id"), "left")
           .join(latest_active_offer_per_submission(t), F.col("submission_id") == F.col("o_submission_id"), "left"))
    out = out.select(F.col("activity_id").alias("onboard_id"), "submission_id", F.col("event_time").alias("onboard_date"),
                     "probation_date", "contract_type", "user_id", F.col("s_job_id").alias("job_id"),
                     F.col("j_client_id").alias("client_id"), F.col("s_candidate_id").alias("candidate_id"),
                     "offer_id", "offer_salary", "offer_revenue")
    return conform(out, "onboard_id bigint, submission_id bigint, onboard_date timestamp, probation_date date, "
                        "contract_type string, user_id bigint, job_id bigint, client_id bigint, candidate_id bigint, "
                        "offer_id bigint, offer_salary decimal(18,2), offer_revenue decimal(18,2)")


def forecast_assignment_facts(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end,
                              active_only: bool = True) -> DataFrame:
    """One row per assignment of forecasts closing in the period, with the stage's probability."""
    fc = t.forecasts.filter(in_range("close_date", start, end))
    if active_only:
        live = t.job_orders.filter(F.col("job_status") == "Live").select(F.col("job_id").alias("l_job_id"))
        fc = fc.filter(blank_to_null("last_stage").isNotNull()).join(
            live, F.col("job_id") == F.col("l_job_id"), "left_semi")
    ex = fc.select("forecast_id", "job_id", "forecast_fee", "last_stage", "close_date",
                   F.posexplode("assignments").alias("_pos", "_a"))
    out = ex.select(
        "forecast_id", (F.col("_pos") + 1).alias("assignment_no"), "job_id",
        F.col("_a.user_id").alias("user_id"), F.col("_a.role").alias("role"), F.col("_a.ratio").alias("ratio"),
        F.col("_a.amount_after_tax").alias("amount_after_tax"), "forecast_fee",
        F.col("last_stage").alias("stage"), forecast_stage_rate("last_stage").alias("success_rate"), "close_date")
    return conform(out, "forecast_id bigint, assignment_no int, job_id bigint, user_id bigint, role string, "
                        "ratio double, amount_after_tax double, forecast_fee decimal(18,2), stage string, "
                        "success_rate int, close_date date")


def activity_events(t: Tables, start: dt.date | None = DEFAULT.start, end: dt.date | None = DEFAULT.end) -> DataFrame:
    """The stacked event table with the interview ``round`` kept as a working column."""
    return t.derived(("events", start, end), lambda: _activity_events(t, start, end))


def _activity_events(t: Tables, start: dt.date | None, end: dt.date | None) -> DataFrame:
    subs = t.submissions.select(F.col("submission_id").alias("s_submission_id"),
                                F.col("user_id").alias("s_user_id"), F.col("job_id").alias("s_job_id"))
    # CVs are dated by when they were logged, other steps by when they happened;
    # the per-kind ranges are plain comparisons, so they reach the Parquet scan.
    dated = (((F.col("kind") == "cvsent") & day_range("date_added", start, end))
             | (F.col("kind").isin("clientinterview", "offersign") & day_range("event_time", start, end)))
    acts = t.activities_where((F.col("active") == 1) & F.col("kind").isin("cvsent", "clientinterview", "offersign")
                              & dated)
    event_date = F.when(F.col("kind") == "cvsent", F.to_date("date_added")).otherwise(F.to_date("event_time"))
    acts = acts.withColumn("event_date", event_date).filter(in_range("event_date", start, end))
    acts = acts.join(subs, F.col("submission_id") == F.col("s_submission_id"), "left")
    a = acts.select(
        F.when(F.col("kind") == "cvsent", "cvsent").when(F.col("kind") == "clientinterview", "interview")
        .otherwise("offer").alias("kind"),
        F.col("activity_id").alias("event_id"),
        F.when(F.col("kind") == "clientinterview", F.col("s_user_id")).otherwise(F.col("user_id")).alias("user_id"),
        "event_date", F.coalesce("job_id", "s_job_id").alias("job_id"), "submission_id", "round")
    ob = t.submissions.filter(in_range("onboard_date", start, end)).select(
        F.lit("onboard").alias("kind"), F.col("submission_id").alias("event_id"), "user_id",
        F.col("onboard_date").alias("event_date"), "job_id", "submission_id", F.lit(None).cast("int").alias("round"))
    jb = t.job_orders.filter((F.coalesce(F.col("is_deleted"), F.lit(0)) != 1) & day_range("date_added", start, end)).withColumn(
        "event_date", F.to_date("date_added")).select(
        F.lit("job").alias("kind"), F.col("job_id").alias("event_id"), F.col("added_by_id").alias("user_id"),
        "event_date", "job_id", F.lit(None).cast("bigint").alias("submission_id"),
        F.lit(None).cast("int").alias("round"))
    return a.unionByName(ob).unionByName(jb)


def activity_facts(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end) -> DataFrame:
    """Every business event of the period with the recruiter it counts for.

    Kinds: ``cvsent``, ``interview`` (credited to the submission's owner),
    ``offer``, ``onboard`` (from submissions) and ``job`` (new job orders).
    """
    return conform(activity_events(t, start, end), "kind string, event_id bigint, user_id bigint, event_date date, job_id bigint, "
                        "submission_id bigint")


def valid_contracts(t: Tables) -> DataFrame:
    """Contracts that are neither deleted nor invalid."""
    return t.contracts.filter((F.coalesce(F.col("is_deleted"), F.lit(0)) == 0) & (F.coalesce(F.col("invalid"), F.lit(0)) != 1))


def with_terms(t: Tables, rows: DataFrame) -> DataFrame:
    """``rows`` with the payment terms of their contract, in days; without a contract or a number the usual terms."""
    terms = t.contracts.select(F.col("contract_id").alias("k_id"), parse_terms_days("payment_terms").alias("days"))
    return rows.join(terms, F.col("contract_id") == F.col("k_id"), "left").withColumn(
        "terms_days", F.coalesce("days", F.lit(DEFAULT.default_terms_days)))


def contract_terms_asof(t: Tables) -> DataFrame:
    """Payment terms in days for each sent invoice from the client's contract valid on the sending date."""
    inv = t.invoices.filter((F.col("status") == "Sent") & F.col("sent_date").isNotNull()).select(
        "invoice_id", "client_id", "sent_date")
    won = interval_asof(inv, valid_contracts(t), key="client_id", point="sent_date",
                        start="start_date", end="expire_date", interval_id="contract_id", rank=["start_date"])
    return conform(with_terms(t, won), "invoice_id bigint, client_id bigint, sent_date date, contract_id bigint, terms_days int")


def client_terms_timeline(t: Tables) -> DataFrame:
    """Which contract and payment terms hold for a client, span by span without overlaps."""
    spans = timeline(valid_contracts(t).where("start_date IS NOT NULL"), key="client_id", start="start_date", end="expire_date",
                     interval_id="contract_id", rank=["start_date"])
    return conform(with_terms(t, spans), "client_id bigint, from_date date, to_date date, contract_id bigint, terms_days int")


def client_terms_timeline_job(spark, path: str) -> DataFrame:
    """Write the timeline of the contracts in ``path`` under the shared folder and return it."""
    folders = write_together(spark, store_dir(spark, "terms", path), uuid.uuid4().hex, {"timeline": lambda: client_terms_timeline(Tables.at(spark, path))})
    return spark.read.parquet(folders["timeline"])


def parse_terms_days(c: str) -> F.Column:
    """Payment terms text as whole days: trimmed, read as a decimal, truncated; null if not a number."""
    return F.expr(f"try_cast(try_cast(regexp_replace({c}, '(?U)^\\\\s+|\\\\s+$', '') AS DECIMAL(38,6)) AS INT)")


def invoice_status_by_job(t: Tables, year: int = 2026) -> DataFrame:
    """Per job: invoiced, received overall and within the year, and the last payment date."""
    inv = t.invoices.filter(F.col("job_id").isNotNull())
    in_year = F.year("payment_received_date") == year
    out = inv.groupBy("job_id").agg(
        F.sum("invoice_amount").alias("total_invoiced"),
        F.sum("payment_received").alias("total_received"),
        F.coalesce(F.sum(F.when(in_year, F.col("payment_received"))), F.lit(0)).alias("received_year"),
        F.max("payment_received_date").alias("payment_date"))
    return conform(out, "job_id bigint, total_invoiced decimal(28,2), total_received decimal(28,2), "
                        "received_year decimal(28,2), payment_date date")


def collection_by_consultant(t: Tables, start: dt.date = DEFAULT.start) -> DataFrame:
    """Per recruiter: distinct invoices received since ``start`` and the recruiter's split revenue."""
    inv = t.invoices.filter((F.col("status") == "Received") & (F.col("payment_received_date") >= lit_date(start)))
    sp = invoice_splits(inv.select("invoice_id", "splits")).filter(F.col("split_user_id").isNotNull())
    per = sp.groupBy("split_user_id").agg(F.count_distinct("invoice_id").alias("invoice_count"),
                                          F.sum("split_revenue").alias("total_received"))
    out = per.join(_recruiter_names(t), F.col("split_user_id") == F.col("r_user_id")).withColumnRenamed(
        "split_user_id", "user_id")
    return conform(out, "user_id bigint, consultant string, invoice_count bigint, total_received double")


def relevant_users(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Recruiters that matter for reporting: active, or with activity in the last 365 days."""
    since_day = as_of - dt.timedelta(days=365)
    acts = t.activities
    cv = acts.filter((F.col("kind") == "cvsent") & day_range("date_added", since_day, None)).select("user_id")
    jobs = t.job_orders.filter(day_range("date_added", since_day, None)).select(F.col("added_by_id").alias("user_id"))
    offers = acts.filter((F.col("kind") == "offersign") & day_range("event_time", since_day, None)).select("user_id")
    inv = invoice_splits(t.invoices.filter(day_range("date_added", since_day, None)).select("invoice_id", "splits")).select(
        F.col("split_user_id").alias("user_id"))
    subs = t.submissions.select(F.col("submission_id").alias("s_id"), F.col("user_id").alias("owner"))
    iv = acts.filter((F.col("kind") == "clientinterview") & day_range("event_time", since_day, None)).select(
        "submission_id").join(subs, F.col("submission_id") == F.col("s_id")).select(F.col("owner").alias("user_id"))
    keys = cv.unionByName(jobs).unionByName(offers).unionByName(inv).unionByName(iv).filter(
        F.col("user_id").isNotNull()).distinct().withColumnRenamed("user_id", "k_user_id")
    rec = t.recruiters
    out = rec.join(keys, rec.user_id == keys.k_user_id, "left").filter(
        is_active_status() | F.col("k_user_id").isNotNull())
    return conform(out, "user_id bigint, english_name string, chinese_name string, team_id bigint, status string, "
                        "join_date date, leave_date date")


def staff_roster(t: Tables, excluded_words: tuple[str, ...] = DEFAULT.excluded_words) -> DataFrame:
    """Active staff plus anyone with collections or invoice credit, less excluded accounts."""
    owners = t.invoices.select(F.col("user_id").alias("k"))
    split_users = invoice_splits(t.invoices.select("invoice_id", "splits")).select(F.col("split_user_id").alias("k"))
    keys = owners.unionByName(split_users).filter(F.col("k").isNotNull()).distinct()
    rec = t.recruiters.withColumn("display_name", display_name_parts()).withColumn("active", is_active_status())
    credited = rec.join(keys, rec.user_id == keys.k, "left_semi").select("user_id")
    flagged = rec.join(credited.withColumnRenamed("user_id", "c_id"), rec.user_id == F.col("c_id"), "left")
    out = flagged.filter(F.col("active") | F.col("c_id").isNotNull())
    for w in excluded_words:
        out = out.filter(~F.coalesce(F.col("display_name").contains(w), F.lit(False)))
    out = out.withColumn("in_roster_because", F.when(F.col("active"), "active").otherwise("invoice"))
    return conform(out, "user_id bigint, display_name string, in_roster_because string")


def team_lookup(t: Tables) -> DataFrame:
    """Each recruiter's team name (trimmed, ``unassigned`` when missing) and team category."""
    team = strip("team_name")
    out = t.recruiters.select(
        "user_id", "team_id",
        F.when(team.isNull() | (team == ""), F.lit("unassigned")).otherwise(team).alias("team"),
        team_category("team_name").alias("team_category"))
    return conform(out, "user_id bigint, team_id bigint, team string, team_category string")


offer_facts_job = job(offer_facts)
invoice_facts_job = job(invoice_facts)
invoice_split_facts_job = job(invoice_split_facts)
open_assignments_job = job(open_assignments)
onboard_facts_job = job(onboard_facts)
forecast_assignment_facts_job = job(forecast_assignment_facts)
activity_facts_job = job(activity_facts)
contract_terms_asof_job = job(contract_terms_asof)
invoice_status_by_job_job = job(invoice_status_by_job)
collection_by_consultant_job = job(collection_by_consultant)
relevant_users_job = job(relevant_users)
staff_roster_job = job(staff_roster)
team_lookup_job = job(team_lookup)
