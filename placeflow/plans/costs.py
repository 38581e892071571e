"""Actual-cost reports over the landed cost files.

The cost ledger keeps, for every source file, only the rows of its latest
landing, derives one amount per row (the amount, else the payroll
components), types each row as salary, reimbursement or fixed cost, and drops
empty amounts and unlabelled subtotal rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, in_range, is_active_status, lit_date, month_label, pct, strip
from placeflow.functions.rules import cost_type
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job

PAYROLL_COMPONENTS = ("base_salary", "social_insurance", "housing_fund", "bonus", "allowance")
SUBTOTAL_THRESHOLD = 100000

LEDGER_COLUMNS = (
    "source_file string, row_no int, imported_at timestamp, booked_on date, cost_type string, "
    "category string, consultant string, position_ref string, client_name string, amount decimal(18,2)"
)


def latest_landings(lines: DataFrame) -> DataFrame:
    """Rows of each source file's latest landing (largest ``imported_at``).

    The per-file maximum is a small grouped aggregate joined back on the file
    name; adaptive execution broadcasts it when its measured size allows.
    """
    latest = lines.groupBy("source_file").agg(F.max("imported_at").alias("latest_at"))
    return (lines.join(latest, "source_file")
            .filter(F.col("imported_at") == F.col("latest_at")).drop("latest_at"))


def type_cost_lines(lines: DataFrame) -> DataFrame:
    """Derive amount and cost type and drop non-positive and subtotal rows."""
    return flag_cost_lines(lines).filter(F.col("kept")).drop("kept")


def flag_cost_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive amount and cost type; ``kept`` is false for non-positive amounts and unlabelled subtotals.

    Columns named in ``keep`` are carried along.
    """
    parts = None
    for c in PAYROLL_COMPONENTS:
        term = F.coalesce(F.col(c), F.lit(0))
        parts = term if parts is None else parts + term
    amount = F.coalesce(F.col("amount"), parts).cast("decimal(18,2)")
    blank_category = F.coalesce(strip("category"), F.lit("")) == ""
    typed = lines.select(
        "source_file", "row_no", "imported_at", "booked_on",
        cost_type("category").alias("cost_type"),
        "category", "sub_category", strip("consultant").alias("consultant"), "department",
        "position_ref", "client_name", "description", amount.alias("amount"), *keep,
    )
    kept = (F.col("amount").isNotNull() & (F.col("amount") > 0)
            & ~(blank_category & (F.col("amount") > SUBTOTAL_THRESHOLD)))
    return typed.withColumn("kept", F.coalesce(kept, F.lit(False)))


def cost_ledger(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """The typed cost ledger with its working columns (department, description)."""
    return type_cost_lines(latest_landings(t.cost_lines if lines is None else lines))


def cost_ledger_batch(t: Tables) -> DataFrame:
    """The cost ledger in its declared shape, computed in one batch pass."""
    return conform(cost_ledger(t), LEDGER_COLUMNS)


def is_deferred() -> Column:
    """Whether a cost line's category or description speaks of a deferred bonus."""
    texts = [F.lower(F.coalesce(F.col(c), F.lit(""))) for c in ("category", "description")]
    return texts[0].rlike("递延|deferred") | texts[1].rlike("递延|deferred")


def costs_by_month(amounts: DataFrame) -> DataFrame:
    """Per month: cost by type and deferred bonuses, from ``amounts`` (month, cost_type, deferred, amount)."""
    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount")).otherwise(0))

    kinds = {f"{kind}_cost": total(F.col("cost_type") == kind) for kind in ("salary", "reimbursement", "fixed")}
    return amounts.where("month IS NOT NULL").groupBy("month").agg(
        *[c.alias(name) for name, c in kinds.items()], total(F.col("deferred")).alias("deferred_bonus"))


def monthly_real_summary(t: Tables, ledger: DataFrame | None = None, costs: DataFrame | None = None) -> DataFrame:
    """Per month: cash received against ledger cost by type, with and without deferred bonuses.

    ``costs`` replaces the ledger where monthly costs are kept up to date (see ``streaming.restatements``).
    """
    if costs is None:
        lines = ledger if ledger is not None else cost_ledger(t)
        costs = costs_by_month(lines.select(month_label("booked_on").alias("month"), "cost_type", is_deferred().alias("deferred"), "amount"))
    cash = t.invoices.filter(F.col("payment_received_date").isNotNull()).groupBy(
        month_label("payment_received_date").alias("month")).agg(
        F.sum(F.coalesce(F.col("payment_received"), F.lit(0))).alias("cash_in"))
    j = cash.join(costs, "month", "full_outer")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)")

    total = z("salary_cost") + z("reimbursement_cost") + z("fixed_cost")
    profit = z("cash_in") - total
    out = j.select("month", z("cash_in").alias("cash_in"), z("salary_cost").alias("salary_cost"),
                   z("reimbursement_cost").alias("reimbursement_cost"), z("fixed_cost").alias("fixed_cost"),
                   z("deferred_bonus").alias("deferred_bonus"), total.alias("total_cost"),
                   profit.alias("profit"), (profit + z("deferred_bonus")).alias("profit_before_deferred"))
    return conform(out, "month string, cash_in decimal(38,2), salary_cost decimal(38,2), "
                        "reimbursement_cost decimal(38,2), fixed_cost decimal(38,2), deferred_bonus decimal(38,2), "
                        "total_cost decimal(38,2), profit decimal(38,2), profit_before_deferred decimal(38,2)")


def real_cost_summary(t: Tables, start: dt.date = DEFAULT.start, end: dt.date = DEFAULT.end,
                      ledger: DataFrame | None = None) -> DataFrame:
    """One row: ledger cost by type against cash collected in the period, with margin."""
    lines = (ledger if ledger is not None else cost_ledger(t)).filter(in_range("booked_on", start, end))
    zero = F.lit(0).cast("decimal(18,2)")
    costs = lines.agg(*[
        F.coalesce(F.sum(F.when(F.col("cost_type") == k, F.col("amount"))), zero).cast("decimal(38,2)")
        .alias(f"{k}_cost") for k in ("salary", "reimbursement", "fixed")])
    cash = t.invoices.filter(in_range("payment_received_date", start, end)).agg(
        F.coalesce(F.sum(F.coalesce(F.col("payment_received"), F.lit(0))), F.lit(0)).cast("decimal(38,2)")
        .alias("collected"))
    j = cash.crossJoin(costs)
    total = (F.col("salary_cost") + F.col("reimbursement_cost") + F.col("fixed_cost")).cast("decimal(38,2)")
    profit = (F.col("collected") - total).cast("decimal(38,2)")
    out = j.select("collected", "salary_cost", "reimbursement_cost", "fixed_cost", total.alias("total_cost"),
                   profit.alias("operating_profit"), pct(profit, "collected").alias("margin_pct"))
    return conform(out, "collected decimal(38,2), salary_cost decimal(38,2), reimbursement_cost decimal(38,2), "
                        "fixed_cost decimal(38,2), total_cost decimal(38,2), operating_profit decimal(38,2), "
                        "margin_pct double")


def assumed_monthly_cost(t: Tables, missing_salary: float = 15000.0, multiplier: float = 3.0) -> DataFrame:
    """One row: active recruiters' base pay (15,000 when missing) times the multiplier."""
    return t.recruiters.filter(is_active_status()).agg(
        F.coalesce(F.sum(F.coalesce(F.col("base_salary").cast("double"), F.lit(missing_salary)) * multiplier),
                   F.lit(0.0)).alias("assumed"))


def monthly_cost_estimate(t: Tables, as_of: dt.date = DEFAULT.as_of, use_ledger: bool = True,
                          ledger: DataFrame | None = None) -> DataFrame:
    """One row: the firm's monthly cost from the last four ledger months, or from salaries."""
    if use_ledger:
        lines = ledger if ledger is not None else cost_ledger(t)
        first = F.add_months(F.trunc(lit_date(as_of), "month"), -3)
        nxt = F.add_months(F.trunc(lit_date(as_of), "month"), 1)
        est = lines.filter((F.col("booked_on") >= first) & (F.col("booked_on") < nxt)).agg(
            (F.coalesce(F.sum("amount"), F.lit(0)).cast("double") / 4).alias("estimate"))
        method = "ledger"
    else:
        est = assumed_monthly_cost(t).select(F.col("assumed").alias("estimate"))
        method = "salary"
    out = est.select(F.lit(method).alias("method"),
                     F.when(F.col("estimate") <= 0, F.lit(1.0)).otherwise(F.col("estimate")).alias("estimate"))
    return conform(out, "method string, estimate double")


def monthly_cost(t: Tables, as_of: dt.date = DEFAULT.as_of) -> float:
    """The ledger-based monthly cost estimate, computed once per run."""
    return float(t.scalar(("monthly_cost", as_of), lambda: monthly_cost_estimate(t, as_of))["estimate"])


def actual_vs_assumed_cost(t: Tables, ledger: DataFrame | None = None) -> DataFrame:
    """One row: actual monthly spend against three times active salaries, banded."""
    lines = (ledger if ledger is not None else cost_ledger(t)).filter(F.col("booked_on").isNotNull())
    m = month_label("booked_on")
    is_salary = F.col("cost_type") == "salary"
    act = lines.agg(
        F.coalesce(F.sum(F.when(is_salary, F.col("amount"))), F.lit(0)).cast("double").alias("salary_amount"),
        F.coalesce(F.sum(F.when(~is_salary, F.col("amount"))), F.lit(0)).cast("double").alias("other_amount"),
        F.greatest(F.count_distinct(F.when(is_salary, m)), F.lit(1)).alias("salary_months"),
        F.greatest(F.count_distinct(F.when(~is_salary, m)), F.lit(1)).alias("expense_months"),
    )
    j = act.crossJoin(assumed_monthly_cost(t))
    avg_salary = F.col("salary_amount") / F.col("salary_months")
    avg_expense = F.col("other_amount") / F.col("expense_months")
    out = j.select("assumed", "salary_months", "expense_months", avg_salary.alias("avg_salary"),
                   avg_expense.alias("avg_expense"), (avg_salary + avg_expense).alias("avg_total"))
    out = out.withColumn("coverage_pct", pct("avg_total", "assumed")).withColumn(
        "band", F.when(F.col("coverage_pct") < 220, "below").when(F.col("coverage_pct") <= 280, "matched")
        .otherwise("above"))
    return conform(out, "assumed double, salary_months int, expense_months int, avg_salary double, "
                        "avg_expense double, avg_total double, coverage_pct double, band string")


cost_ledger_batch_job = job(cost_ledger_batch)
monthly_real_summary_job = job(monthly_real_summary)
real_cost_summary_job = job(real_cost_summary)
monthly_cost_estimate_job = job(monthly_cost_estimate)
actual_vs_assumed_cost_job = job(actual_vs_assumed_cost)
