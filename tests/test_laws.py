"""Invariants the reports promise, checked on the landed tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from placeflow.plans import cash, deals, receivables
from placeflow.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables.at(spark, str(data_root / "sf0.01"))


def _close(a, b):
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)


def test_monthly_revenue_adds_up_to_dated_deals(t):
    months = deals.monthly_revenue(t).agg(F.sum("deals"), F.sum("total_fee"), F.sum("total_collected")).first()
    dated = deals.deal_ledger(t).filter(F.col("deal_date").isNotNull()).agg(
        F.count(F.lit(1)), F.sum("fee_amount"), F.sum("collected")).first()
    assert months[0] == dated[0] and _close(months[1], dated[1]) and _close(months[2], dated[2])


def test_expense_dimensions_add_up_to_the_total(t):
    rows = deals.expense_breakdown(t).collect()
    total = sum(float(r["amount"]) for r in rows if r["dimension"] == "cost_type")
    dept = sum(float(r["amount"]) for r in rows if r["dimension"] == "department")
    shares = sum(r["share_pct"] for r in rows if r["dimension"] == "cost_type")
    assert _close(total, dept) and _close(shares, 100.0)


def test_cash_calendar_balance_is_opening_plus_flows(t):
    cal = cash.cashflow_calendar_daily(t, opening_balance=1000.0).orderBy("day").collect()
    assert len(cal) == 180
    assert _close(cal[-1]["expected_balance"], 1000.0 + sum(r["expected_net"] for r in cal))
    buckets = cash.cashflow_calendar_buckets(t, opening_balance=1000.0).collect()
    for grain in ("month", "half_month"):
        assert _close(sum(r["expected_net"] for r in buckets if r["grain"] == grain), sum(r["expected_net"] for r in cal))


def test_cash_summary_all_row_is_the_sum_of_sources(t):
    rows = {r["source"]: r for r in cash.cashflow_summary(t).collect()}
    others = [r for s, r in rows.items() if s != "all"]
    assert rows["all"]["events"] == sum(r["events"] for r in others)
    assert _close(rows["all"]["net"], sum(r["net"] for r in others))


def test_age_bands_add_up_to_all(t):
    rows = {r["band"]: r for r in receivables.collection_alerts(t).collect()}
    assert set(rows) == {"1-30", "31-60", "61-90", "over_90", "all"}
    bands = [r for b, r in rows.items() if b != "all"]
    assert rows["all"]["invoices"] == sum(r["invoices"] for r in bands)
    assert _close(rows["all"]["pending"], sum(float(r["pending"]) for r in bands))
