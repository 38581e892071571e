"""Pending credit in the profit and loss of recruiters, worked out by hand over tables made up for the test."""

from __future__ import annotations

import datetime as dt

from frames import D, T, tables

from placeflow.plans import pnl


def test_recruiters_without_open_splits_fall_back_to_unpaid_deals(spark):
    people = [{"user_id": i, "english_name": f"P{i}", "status": "Active", "base_salary": 10000, "join_date": D(2020, 1, 1)} for i in (1, 2)]
    offers = [{"activity_id": i, "kind": "offersign", "active": 1, "submission_id": i, "user_id": i, "event_time": T(2026, 5, 1), "date_added": T(2026, 5, 1), "revenue": 700}
              for i in (1, 2)]

    def invoice(i, user, status, **more):
        return {"invoice_id": i, "status": status, "date_added": T(2026, 3, 1), "sent_date": D(2026, 3, 1), "invoice_amount": 100,
                "splits": [(user, 100.0, 100.0, "owner")], **more}

    t = tables(spark, recruiters=people, activities=offers, submissions=[{"submission_id": i, "job_id": i, "user_id": i, "date_added": T(2026, 4, 1)} for i in (1, 2)],
               invoices=[invoice(1, 1, "Received", payment_received=100, payment_received_date=D(2026, 4, 1)), invoice(2, 2, "Sent")])
    got = {r.user_id: (r.collected, r.pending_offers) for r in pnl.consultant_pnl(t, dt.date(2026, 7, 1)).collect()}
    assert got == {1: (100.0, 700.0), 2: (0.0, 100.0)}
    details = {(r.user_id, r.kind, r.ref_id, r.amount) for r in pnl.consultant_pnl_details(t, dt.date(2026, 7, 1)).collect()}
    assert details == {(1, "payment", 1, 100.0), (1, "pending_deal", 1, 700.0), (2, "pending", 2, 100.0)}
    total = pnl.pnl_rollup(t, dt.date(2026, 7, 1)).first()
    assert (total.consultants, total.total_collected, total.total_pending) == (2, 100.0, 800.0)
