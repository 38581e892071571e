"""The bundle of finance reports, over small tables made up for the test."""

from __future__ import annotations

from decimal import Decimal

from frames import D, T, tables

from placeflow.plans import bundle, deals


def some_tables(spark, deals_signed):
    return tables(spark, activities=[{"activity_id": i, "kind": "offersign", "active": 1, "submission_id": i, "event_time": T(2026, 1, i), "revenue": 100 * i,
                                      "date_added": T(2026, 1, i)} for i in range(1, deals_signed + 1)],
                  cost_lines=[{"source_file": "a", "row_no": 1, "imported_at": T(2026, 1, 1), "booked_on": D(2026, 1, 1), "amount": 5, "category": "rent"}])


def test_a_bundle_describes_one_state_and_replaces_the_last(spark, tmp_path):
    store = str(tmp_path)
    for signed in (3, 2):
        rows = {r.report: r.rows for r in bundle.report_bundle(some_tables(spark, signed), store).collect()}
        assert len(rows) == 10 and rows["deal_detail_listing"] == signed and rows["expense_detail_listing"] == 1 and rows["forecast_summary"] == 0
        summary = bundle.read_report(spark, store, "revenue_summary").first()
        listed = bundle.read_report(spark, store, "deal_detail_listing")
        assert summary.total_fee == listed.agg({"fee_amount": "sum"}).first()[0] == 100 * sum(range(signed + 1))
    assert "weighted" in bundle.read_report(spark, store, "forecast_detail_listing").columns


def test_gross_profit_is_the_fee_less_commission(spark):
    got = deals.deal_gross_profit(some_tables(spark, 2)).orderBy("deal_id").collect()
    assert [(r.fee_amount, r.commission, r.gross_profit) for r in got] == [(100, Decimal("30.0000"), 70), (200, 60, 140)]
