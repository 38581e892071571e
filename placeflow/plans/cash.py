"""Cash-flow projection: expected events, daily calendar, roll-ups, safety and scenarios.

Expected cash events are derived from deals, forecasts and the monthly cost
estimate. The calendar first aggregates events per day (a partial aggregate,
at most one row per horizon day), then joins a dense day spine and takes
running sums over those few rows; the spine and the running window are
bounded by the horizon, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, lit_date, month_label
from placeflow.plans.contribution import historical_payment_cycle, payment_cycle, positions
from placeflow.plans.costs import monthly_cost, monthly_cost_estimate
from placeflow.plans.deals import deal_ledger
from placeflow.plans.forecasts import forecast_values
from placeflow.operators.containment import contained
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job

EVENT_COLUMNS = ("source string, source_id bigint, event_date date, direction string, amount double, "
                 "probability double")


def _scalars(t: Tables, as_of: dt.date) -> DataFrame:
    """One row: the offer-to-payment offset, the payment cycle and the monthly cost estimate, as literals."""
    cycle = payment_cycle(t, as_of)
    return t.spark.range(1).select(F.lit(cycle["expected_offset_days"]).alias("offset"),
                                   F.lit(cycle["cycle_days"]).alias("cycle_days"),
                                   F.lit(monthly_cost(t, as_of)).alias("monthly_cost"))


def cashflow_events(t: Tables, as_of: dt.date = DEFAULT.as_of, horizon: int = DEFAULT.horizon_days) -> DataFrame:
    """Dated expected cash events over the horizon: receipts, unpaid offers, forecasts and daily cost."""
    return t.derived(("cash_events", as_of, horizon), lambda: _cash_events(t, as_of, horizon))


def _cash_events(t: Tables, as_of: dt.date, horizon: int) -> DataFrame:
    first, last = lit_date(as_of), F.date_add(lit_date(as_of), horizon - 1)
    sc = F.broadcast(_scalars(t, as_of))
    d = deal_ledger(t)
    pay = d.filter(F.col("collected") > 0).select(
        F.lit("payment").alias("source"), F.col("deal_id").alias("source_id"), F.col("payment_date").alias("event_date"),
        F.col("collected").cast("double").alias("amount"), F.lit(100.0).alias("probability"))
    offers = d.filter((F.col("collected") == 0) & (F.col("fee_amount") > 0)).crossJoin(sc).select(
        F.lit("offer").alias("source"), F.col("deal_id").alias("source_id"),
        F.date_add(F.col("deal_date"), F.col("offset")).alias("event_date"),
        F.col("fee_amount").cast("double").alias("amount"), F.lit(80.0).alias("probability"))
    fc = forecast_values(t.forecasts).filter(F.col("close_date").isNotNull()).crossJoin(sc).select(
        F.lit("forecast").alias("source"), F.col("forecast_id").alias("source_id"),
        F.date_add(F.col("close_date"), F.col("offset")).alias("event_date"),
        F.col("fee").alias("amount"), F.col("probability"))
    inflows = pay.unionByName(offers).unionByName(fc).filter(
        (F.col("event_date") >= first) & (F.col("event_date") <= last)).withColumn("direction", F.lit("inflow"))
    cost = sc.select(
        F.lit("cost").alias("source"), F.lit(None).cast("bigint").alias("source_id"),
        F.explode(F.sequence(first, last)).alias("event_date"), F.lit("outflow").alias("direction"),
        (F.col("monthly_cost") / 30).alias("amount"), F.lit(100.0).alias("probability"))
    return conform(inflows.unionByName(cost), EVENT_COLUMNS)


def _signed(amount="amount") -> F.Column:
    return F.when(F.col("direction") == "outflow", -F.col(amount)).otherwise(F.col(amount))


def cashflow_calendar_daily(t: Tables, as_of: dt.date = DEFAULT.as_of,
                            opening_balance: float = DEFAULT.opening_balance,
                            horizon: int = DEFAULT.horizon_days, events: DataFrame | None = None) -> DataFrame:
    """Dense daily calendar with confirmed and expected net flow and running balances."""
    if events is None:
        return t.derived(("calendar", as_of, opening_balance, horizon),
                         lambda: cashflow_calendar_daily(t, as_of, opening_balance, horizon,
                                                         cashflow_events(t, as_of, horizon)))
    ev = events
    per_day = ev.groupBy(F.col("event_date").alias("day")).agg(
        F.sum(F.when(F.col("probability") >= 100, _signed())).alias("c"),
        F.sum(_signed() * F.col("probability") / 100).alias("e"))
    spine = t.spark.range(1).select(F.explode(F.sequence(
        lit_date(as_of), F.date_add(lit_date(as_of), horizon - 1))).alias("day"))
    j = spine.join(per_day, "day", "left").select(
        "day", F.coalesce("c", F.lit(0.0)).alias("confirmed_net"), F.coalesce("e", F.lit(0.0)).alias("expected_net"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = j.select("*", (F.lit(opening_balance) + F.sum("confirmed_net").over(w)).alias("confirmed_balance"),
                   (F.lit(opening_balance) + F.sum("expected_net").over(w)).alias("expected_balance"))
    out = out.withColumn("warning", F.col("expected_balance") < 0)
    return conform(out, "day date, confirmed_net double, expected_net double, confirmed_balance double, "
                        "expected_balance double, warning boolean")


def cashflow_calendar_buckets(t: Tables, as_of: dt.date = DEFAULT.as_of,
                              opening_balance: float = DEFAULT.opening_balance) -> DataFrame:
    """The daily calendar rolled up by calendar month and by 15-day bucket."""
    cal = cashflow_calendar_daily(t, as_of, opening_balance)
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), month_label("day").alias("bucket")),
        F.struct(F.lit("half_month").alias("grain"),
                 F.floor(F.datediff("day", lit_date(as_of)) / 15).cast("bigint").cast("string").alias("bucket")))
    st = cal.select("*", F.explode(grains).alias("g")).select("*", "g.grain", "g.bucket").drop("g")
    out = st.groupBy("grain", "bucket").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("confirmed_net").alias("confirmed_net"), F.sum("expected_net").alias("expected_net"),
        F.max_by("expected_balance", "day").alias("expected_balance"))
    return conform(out, "grain string, bucket string, first_day date, last_day date, confirmed_net double, "
                        "expected_net double, expected_balance double")


def cashflow_summary(t: Tables, start: dt.date | None = None, end: dt.date | None = None,
                     as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Expected inflow, outflow and net over a date range, in total and by event source."""
    ev = cashflow_events(t, as_of)
    if start is not None:
        ev = ev.filter(F.col("event_date") >= lit_date(start))
    if end is not None:
        ev = ev.filter(F.col("event_date") <= lit_date(end))
    exp = F.col("amount") * F.col("probability") / 100
    out = ev.rollup("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.when(F.col("direction") == "inflow", exp)), F.lit(0.0)).alias("inflow"),
        F.coalesce(F.sum(F.when(F.col("direction") == "outflow", exp)), F.lit(0.0)).alias("outflow"),
        F.grouping("source").alias("is_total"))
    out = out.withColumn("source", F.when(F.col("is_total") == 1, F.lit("all")).otherwise(F.col("source"))).withColumn(
        "net", F.col("inflow") - F.col("outflow"))
    return conform(out, "source string, events bigint, inflow double, outflow double, net double")


SAFETY_COLUMNS = ("opening_balance double, monthly_cost double, collected_this_year double, receipts_90d double, "
                  "receipts_91_180d double, overdue double, forecast_90d double, forecast_180d double, "
                  "balance_90d double, balance_180d double, status_90d string, status_180d string, "
                  "runway_months double, payment_cycle_days int")


def cash_safety(t: Tables, as_of: dt.date = DEFAULT.as_of, opening_balance: float = DEFAULT.opening_balance) -> DataFrame:
    """Cash position at 90 and 180 days; see ``_cash_safety``."""
    return t.derived(("cash_safety", as_of, opening_balance), lambda: _cash_safety(t, as_of, opening_balance))


def _cash_safety(t: Tables, as_of: dt.date, opening_balance: float) -> DataFrame:
    """Cash position at 90 and 180 days: receipts due, weighted forecast, overdue cash, cost and status.

    Receipts are deals with a future payment date (their collected cash) and
    unpaid deals dated offer + offset (their fee). Overdue cash is the unpaid
    balance of overdue invoices, or when there is none the fee of unpaid deals
    whose estimated payment date has passed; it counts at 180 days only.
    Status is ``safe`` at five months of cost or more, ``below_reserve`` at or
    above zero, else ``danger``.
    """
    from placeflow.plans.ats import invoice_splits
    from placeflow.plans.receivables import overdue_invoices
    today = lit_date(as_of)
    sc = F.broadcast(_scalars(t, as_of))
    d = deal_ledger(t).crossJoin(sc)
    future_paid = F.col("payment_date").isNotNull() & (F.col("payment_date") >= today)
    est = F.date_add(F.col("deal_date"), F.col("offset"))
    unpaid = F.col("payment_date").isNull() & (F.col("fee_amount") > 0) & F.col("deal_date").isNotNull()
    due = F.when(future_paid, F.datediff("payment_date", today)).when(unpaid, F.datediff(est, today))
    amount = F.when(future_paid, F.col("collected")).when(unpaid, F.col("fee_amount")).cast("double")
    year_start = lit_date(dt.date(as_of.year, 1, 1))
    rec = d.agg(
        F.coalesce(F.sum(F.when((due >= 0) & (due <= 90), amount)), F.lit(0.0)).alias("receipts_90d"),
        F.coalesce(F.sum(F.when((due > 90) & (due <= 180), amount)), F.lit(0.0)).alias("receipts_91_180d"),
        F.coalesce(F.sum(F.when(unpaid & (due < 0), amount)), F.lit(0.0)).alias("estimated_overdue"),
        F.coalesce(F.sum(F.when((F.col("payment_date") >= year_start) & (F.col("payment_date") <= today),
                                F.col("collected"))), F.lit(0)).cast("double").alias("deal_collected"))
    splits = invoice_splits(t.invoices.filter(
        (F.col("status") == "Received") & (F.col("payment_received_date") >= year_start)
        & (F.col("payment_received_date") <= today)).select("invoice_id", "splits")).agg(
        F.coalesce(F.sum("split_revenue"), F.lit(0.0)).alias("split_collected"))
    od = overdue_invoices(t, as_of).agg(F.coalesce(F.sum("pending_amount"), F.lit(0)).cast("double").alias("inv_overdue"))
    fv = forecast_values(t.forecasts).filter(F.col("close_date").isNotNull()).crossJoin(sc)
    fdue = F.datediff(F.date_add(F.col("close_date"), F.col("offset")), today)
    fc = fv.agg(F.coalesce(F.sum(F.when((fdue >= 0) & (fdue <= 90), F.col("weighted"))), F.lit(0.0)).alias("forecast_90d"),
                F.coalesce(F.sum(F.when((fdue >= 0) & (fdue <= 180), F.col("weighted"))), F.lit(0.0))
                .alias("forecast_180d"))
    # Cost and cycle are the firm's, whether it has deals or not.
    firm = sc.select("monthly_cost", F.col("cycle_days").alias("payment_cycle_days"))
    j = rec.crossJoin(splits).crossJoin(od).crossJoin(fc).crossJoin(firm)
    opening = F.lit(float(opening_balance))
    overdue = F.when(F.col("inv_overdue") > 0, F.col("inv_overdue")).otherwise(F.col("estimated_overdue"))
    b90 = opening + F.col("receipts_90d") + F.col("forecast_90d") - 3 * F.col("monthly_cost")
    b180 = (opening + F.col("receipts_90d") + F.col("receipts_91_180d") + F.col("forecast_180d") + overdue
            - 6 * F.col("monthly_cost"))

    def status(b):
        return F.when(b >= 5 * F.col("monthly_cost"), "safe").when(b >= 0, "below_reserve").otherwise("danger")

    out = j.select(
        opening.alias("opening_balance"), "monthly_cost",
        F.greatest("deal_collected", "split_collected").alias("collected_this_year"),
        "receipts_90d", "receipts_91_180d", overdue.alias("overdue"), "forecast_90d", "forecast_180d",
        b90.alias("balance_90d"), b180.alias("balance_180d"), status(b90).alias("status_90d"),
        status(b180).alias("status_180d"), (opening / F.col("monthly_cost")).alias("runway_months"),
        "payment_cycle_days")
    return conform(out, SAFETY_COLUMNS)


def cash_turnover(t: Tables, as_of: dt.date = DEFAULT.as_of, opening_balance: float = DEFAULT.opening_balance,
                  horizon: int = DEFAULT.horizon_days) -> DataFrame:
    """One row: mean collection days, signing-to-cash gap, days to the first negative balance, weekly burn."""
    p = positions(t, as_of)
    a = p.agg(F.coalesce(F.avg("to_payment_days"), F.lit(0.0)).alias("avg_collection_days"),
              F.coalesce(F.avg(F.datediff("payment_date", "deal_date")), F.lit(0.0)).alias("cash_gap_days"))
    cal = cashflow_calendar_daily(t, as_of, opening_balance, horizon)
    neg = cal.agg(F.min(F.when(F.col("expected_balance") < 0, F.col("day"))).alias("first_negative"))
    j = a.crossJoin(neg).withColumn("monthly_cost", F.lit(monthly_cost(t, as_of)))
    runway = F.when(F.col("first_negative").isNull(), F.lit(horizon)).otherwise(
        F.greatest(F.lit(0), F.datediff("first_negative", lit_date(as_of))))
    out = j.select("avg_collection_days", "cash_gap_days", "first_negative", F.least(runway, F.lit(horizon))
                   .alias("runway_days"), (F.col("monthly_cost") / 4).alias("weekly_burn"))
    return conform(out, "avg_collection_days double, cash_gap_days double, first_negative date, runway_days int, "
                        "weekly_burn double")


def headcount_scenarios(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """What-if: 180-day expected balance after hiring or losing people at a salary from a given day."""
    base = cashflow_calendar_daily(t, as_of, 0.0).agg(F.max_by("expected_balance", "day").alias("base_balance"))
    grid = t.spark.createDataFrame(
        [(c, s, e) for c in (-2, -1, 1, 2, 3) for s in (15000, 20000, 30000) for e in (0, 30, 60)],
        "change int, salary int, effective_day int")
    remaining = F.greatest(F.lit(0), 180 - F.col("effective_day"))
    extra = F.col("change") * F.col("salary") * 3.0 * remaining / 30
    out = grid.crossJoin(base).select("change", "salary", "effective_day", "base_balance", extra.alias("extra_cost"),
                                      (F.col("base_balance") - extra).alias("balance"))
    return conform(out, "change int, salary int, effective_day int, base_balance double, extra_cost double, "
                        "balance double")


def payment_cycle_scenarios(t: Tables, as_of: dt.date = DEFAULT.as_of,
                            new_days: tuple[int, ...] = (30, 60, 90, 120)) -> DataFrame:
    """What-if: unpaid offers of clients matching each keyword and a caution when terms lengthen a lot.

    Keywords are the distinct trimmed company names. Matching is containment,
    ignoring case; it runs on distinct client names, so no keyword is compared
    with every deal.
    """
    from placeflow.functions.columns import strip
    comp = t.companies
    keywords = comp.select(strip("name").alias("keyword")).filter(
        F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct().withColumn("kw", F.lower("keyword"))
    d = deal_ledger(t).filter((F.col("collected") == 0) & (F.col("fee_amount") > 0))
    per_client = d.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), F.sum("fee_amount").alias("v"))
    names = comp.select(F.col("client_id").alias("c_id"), F.lower("name").alias("lname"))
    per_name = per_client.join(names, F.col("client_id") == F.col("c_id")).groupBy("lname").agg(
        F.sum("n").alias("n"), F.sum("v").alias("v"))
    hits = keywords.join(contained(per_name, "lname", keywords, "kw"), "kw").join(per_name, "lname").groupBy("keyword").agg(
        F.sum("n").alias("offers"), F.sum("v").alias("value"))
    days = t.spark.createDataFrame([(n,) for n in new_days], "new_days int").withColumn(
        "cycle_days", F.lit(payment_cycle(t, as_of)["cycle_days"]))
    out = keywords.join(hits, "keyword", "left").crossJoin(days).select(
        "keyword", "new_days", F.coalesce("offers", F.lit(0)).alias("offers"),
        F.coalesce("value", F.lit(0)).alias("value"), (F.col("new_days") - F.col("cycle_days")).alias("extra_days"))
    out = out.withColumn("caution", F.col("extra_days") > 30)
    return conform(out, "keyword string, new_days int, offers bigint, value decimal(38,2), extra_days int, "
                        "caution boolean")


def collection_acceleration_scenarios(t: Tables, as_of: dt.date = DEFAULT.as_of,
                                      opening_balance: float = DEFAULT.opening_balance) -> DataFrame:
    """What-if: cash gained by collecting a share of overdue receivables within some days.

    Overdue receivables are the unpaid balances of overdue invoices at
    ``as_of``. Collected within 90 days, the gain is added to the 90-day
    balance only (the 180-day balance already counts all overdue cash). What
    takes longer comes too late for either.
    """
    safety = cash_safety(t, as_of, opening_balance).select("balance_90d", "balance_180d", "overdue")
    grid = t.spark.createDataFrame([(r, d) for r in (0.25, 0.5, 0.75, 1.0) for d in (30, 60, 90, 120)],
                                   "rate double, days_ahead int")
    gain = F.col("overdue") * F.col("rate")
    out = grid.crossJoin(safety).select(
        "rate", "days_ahead", "overdue", gain.alias("accelerated"),
        (F.col("balance_90d") + F.when(F.col("days_ahead") <= 90, gain).otherwise(F.lit(0.0))).alias("balance_90d"),
        "balance_180d")
    return conform(out, "rate double, days_ahead int, overdue double, accelerated double, balance_90d double, "
                        "balance_180d double")


cashflow_events_job = job(cashflow_events)
cashflow_calendar_daily_job = job(cashflow_calendar_daily)
cashflow_calendar_buckets_job = job(cashflow_calendar_buckets)
cashflow_summary_job = job(cashflow_summary)
cash_safety_job = job(cash_safety)
cash_turnover_job = job(cash_turnover)
headcount_scenarios_job = job(headcount_scenarios)
payment_cycle_scenarios_job = job(payment_cycle_scenarios)
collection_acceleration_scenarios_job = job(collection_acceleration_scenarios)
