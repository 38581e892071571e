"""Receivables: client payment history, overdue balances and invoices past their expected date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, display_name, half_even, lit_date
from placeflow.plans.ats import contract_terms_asof, invoice_splits, pending_amount
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job

INVOICE_ADDED_TERMS = 35


def client_payment_stats(t: Tables) -> DataFrame:
    """Per client: received invoices, mean days to pay, mean terms and late-payment count and rate."""
    inv = t.invoices.filter((F.col("status") == "Received") & F.col("sent_date").isNotNull()
                            & F.col("payment_received_date").isNotNull() & F.col("job_id").isNotNull())
    jobs = t.job_orders.select(F.col("job_id").alias("j_id"), F.col("client_id").alias("j_client_id"))
    j = inv.join(jobs, F.col("job_id") == F.col("j_id"))
    days = F.datediff("payment_received_date", "sent_date")
    per = j.groupBy(F.col("j_client_id").alias("client_id")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.avg(days).alias("avg_days"),
        F.avg("payment_days").alias("avg_terms"),
        F.count_if(days > F.coalesce(F.col("payment_days"), F.lit(DEFAULT.default_terms_days))).alias("overdue_count"))
    comp = t.companies.select(F.col("client_id").alias("c_id"), F.col("name").alias("client_name"))
    out = per.join(comp, F.col("client_id") == F.col("c_id"), "left").select(
        "client_id", "client_name", "invoice_count",
        half_even("avg_days", 0).alias("avg_actual_days"),
        F.coalesce(half_even("avg_terms", 0), F.lit(0.0)).alias("avg_contract_terms"),
        "overdue_count",
        half_even(F.col("overdue_count") / F.col("invoice_count") * 100, 1).alias("overdue_rate"))
    return conform(out, "client_id bigint, client_name string, invoice_count bigint, avg_actual_days int, "
                        "avg_contract_terms int, overdue_count bigint, overdue_rate double")


OVERDUE_COLUMNS = ("invoice_id bigint, status string, client_id bigint, pending_amount decimal(19,2), "
                   "contract_terms int, due_date date, overdue_days int, consultants string, "
                   "hist_avg_days int, hist_overdue_rate double")


def overdue_invoices(t: Tables, cutoff: dt.date = DEFAULT.cutoff) -> DataFrame:
    """Unpaid balances past their due date at ``cutoff``, with terms, owners and client history."""
    return t.derived(("overdue", cutoff), lambda: _overdue_invoices(t, cutoff))


def _overdue_invoices(t: Tables, cutoff: dt.date) -> DataFrame:
    inv = t.invoices.filter(F.col("status").isin("Sent", "Invoice Added")).withColumn(
        "pending_amount", pending_amount()).filter(F.col("pending_amount") > 0)
    terms = contract_terms_asof(t).select(F.col("invoice_id").alias("k_id"), "terms_days")
    j = inv.join(terms, F.col("invoice_id") == F.col("k_id"), "left")
    added = F.col("status") == "Invoice Added"
    contract_terms = F.when(added, F.lit(INVOICE_ADDED_TERMS)).otherwise(F.col("terms_days"))
    due = F.when(added, F.date_add(F.to_date("date_added"), INVOICE_ADDED_TERMS)).otherwise(
        F.date_add(F.col("sent_date"), F.coalesce(F.col("terms_days"), F.lit(DEFAULT.default_terms_days))))
    j = j.withColumn("contract_terms", contract_terms).withColumn("due_date", due).withColumn(
        "overdue_days", F.datediff(lit_date(cutoff), F.col("due_date"))).filter(F.col("overdue_days") > 0)
    names = t.recruiters.select(F.col("user_id").alias("r_id"), display_name().alias("r_name"))
    owners = invoice_splits(j.select("invoice_id", "splits")).join(
        names, F.col("split_user_id") == F.col("r_id")).groupBy(F.col("invoice_id").alias("o_id")).agg(
        F.array_join(F.array_sort(F.collect_set("r_name")), ", ").alias("consultants"))
    hist = client_payment_stats(t).select(F.col("client_id").alias("h_id"),
                                          F.col("avg_actual_days").alias("hist_avg_days"),
                                          F.col("overdue_rate").alias("hist_overdue_rate"))
    out = (j.join(owners, F.col("invoice_id") == F.col("o_id"), "left")
           .join(hist, F.col("client_id") == F.col("h_id"), "left")
           .withColumn("consultants", F.coalesce("consultants", F.lit(""))))
    return conform(out, OVERDUE_COLUMNS)


def past_expected_invoices(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Open invoices whose expected payment date has passed, with days past and balance."""
    open_status = F.col("status").isNull() | ~F.col("status").isin("Received", "Cancelled")
    inv = t.invoices.filter(open_status & (F.col("estimate_payment_date") < lit_date(as_of))).withColumn(
        "pending", pending_amount()).filter(F.col("pending") > 0).withColumn(
        "days_past", F.datediff(lit_date(as_of), F.col("estimate_payment_date")))
    return conform(inv, "invoice_id bigint, status string, estimate_payment_date date, days_past int, "
                        "pending decimal(19,2)")


AGE_BANDS = (("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("over_90", 91, None))


def collection_alerts(t: Tables, cutoff: dt.date = DEFAULT.cutoff) -> DataFrame:
    """Overdue invoice count, total and worst age per age band, plus an ``all`` row; every band present."""
    od = overdue_invoices(t, cutoff)
    band = F.lit(None).cast("string")
    for name, lo, hi in reversed(AGE_BANDS):
        cond = F.col("overdue_days") >= lo if hi is None else F.col("overdue_days").between(lo, hi)
        band = F.when(cond, F.lit(name)).otherwise(band)
    per = od.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("pending_amount").alias("pending"),
        F.max("overdue_days").alias("worst_days"))
    total = od.agg(F.count(F.lit(1)).alias("invoices"), F.sum("pending_amount").alias("pending"),
                   F.max("overdue_days").alias("worst_days")).select(F.lit("all").alias("band"), "*")
    spark = t.spark
    bands = spark.createDataFrame([(b[0], i) for i, b in enumerate(AGE_BANDS)] + [("all", len(AGE_BANDS))],
                                  "b string, ord int")
    out = bands.join(per.unionByName(total), F.col("b") == F.col("band"), "left").select(
        F.col("b").alias("band"), F.coalesce("invoices", F.lit(0)).alias("invoices"),
        F.coalesce("pending", F.lit(0)).alias("pending"), "worst_days")
    return conform(out, "band string, invoices bigint, pending decimal(38,2), worst_days int")


client_payment_stats_job = job(client_payment_stats)
overdue_invoices_job = job(overdue_invoices)
past_expected_invoices_job = job(past_expected_invoices)
collection_alerts_job = job(collection_alerts)
