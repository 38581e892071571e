"""What faster collection brings, over one overdue invoice made up for the test."""

from __future__ import annotations

from frames import D, T, tables

from placeflow.plans.cash import collection_acceleration_scenarios


def test_cash_counts_only_if_it_comes_within_90_days(spark):
    t = tables(spark, invoices=[{"invoice_id": 1, "client_id": 1, "status": "Sent", "date_added": T(2026, 1, 1), "sent_date": D(2026, 1, 1), "invoice_amount": 1000}])
    got = {(r.rate, r.days_ahead): r for r in collection_acceleration_scenarios(t).collect()}
    assert len(got) == 16 and all(r.accelerated == r.overdue * r.rate > 0 for r in got.values())
    late = got[1.0, 120].balance_90d
    assert got[0.5, 120].balance_90d == late and got[0.5, 90].balance_90d == late + got[0.5, 90].accelerated
