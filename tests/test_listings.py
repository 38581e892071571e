"""Detail listings over small tables, with rows worked out by hand."""

from __future__ import annotations

import json
from decimal import Decimal

from frames import D, T, tables

from placeflow.plans import listings


def deals(spark):
    offer = {"kind": "offersign", "active": 1, "date_added": T(2026, 1, 1)}
    return tables(
        spark,
        activities=[offer | {"activity_id": 1, "submission_id": 1, "user_id": 7, "event_time": T(2026, 3, 1), "revenue": 1000},
                    offer | {"activity_id": 2, "submission_id": 1, "user_id": 8, "event_time": T(2026, 2, 1), "revenue": 500},
                    offer | {"activity_id": 3, "submission_id": 9, "user_id": None, "revenue": 50}],
        submissions=[{"submission_id": 1, "job_id": 5}],
        job_orders=[{"job_id": 5, "client_id": 4, "date_added": T(2026, 1, 30)}],
        invoices=[{"invoice_id": 1, "job_id": 5, "invoice_amount": 600, "payment_received": 600, "payment_received_date": D(2025, 12, 31)},
                  {"invoice_id": 2, "job_id": 5, "invoice_amount": 600, "payment_received": 300, "payment_received_date": D(2026, 1, 1)}],
        recruiters=[{"user_id": 7, "base_salary": 12000}])


def test_deals_newest_first_with_earlier_cash_apart(spark):
    rows = listings.deal_detail_listing(deals(spark)).orderBy("rank").collect()
    assert [(r.deal_id, r["rank"], r.payment_status, r.collected_prior, r.collected_current) for r in rows] == [
        (1, 1, "part_paid", 600, 300), (2, 2, "part_paid", 0, 0), (3, 3, "unpaid", 0, 0)]
    assert {(r.total_fee, r.total_collected) for r in rows} == {(1550, 900)}
    few = listings.deal_detail_listing(deals(spark), users=[8], statuses=["part_paid"]).collect()
    assert [(r.deal_id, r["rank"], r.total_fee) for r in few] == [(2, 1, 500)]


def test_cost_lines_newest_first(spark):
    line = {"source_file": "a", "imported_at": T(2026, 1, 1), "category": "房租"}
    t = tables(spark, cost_lines=[line | {"row_no": 1, "amount": 5, "department": " Ops "}, line | {"row_no": 2, "amount": 7, "booked_on": D(2026, 1, 2)},
                                  line | {"row_no": 3, "amount": 9, "booked_on": D(2026, 1, 2), "department": " "}, line | {"row_no": 4, "amount": 0}])
    rows = listings.expense_detail_listing(t).orderBy("rank").collect()
    assert [(r.row_no, r.department) for r in rows] == [(2, "unclassified"), (3, "unclassified"), (1, "Ops")]
    assert {(r.total_amount, r.total_lines) for r in rows} == {(Decimal(21), 3)}
    assert [r.row_no for r in listings.expense_detail_listing(t, departments=["Ops"]).collect()] == [1]
    assert listings.expense_detail_listing(tables(spark)).collect() == []


def test_every_costing_rule_for_each_position(spark):
    rows = {(r.deal_id, r.rule): (r.direct_cost, r.mc) for r in listings.position_cost_comparison(deals(spark)).collect()}
    assert len(rows) == 12
    # 30 days from the job's opening to the offer: 12,000 x 3 x 30 / 30 / 6 positions.
    assert rows[1, "manual"] == (0, 900) and rows[1, "fee"] == (300, 600)
    assert rows[1, "salary"] == (6000, -5100) and rows[1, "per_day"] == (15000, -14100)


def test_charts_that_need_fixing_come_with_advice(spark):
    def chart(i, texts):
        content = json.dumps({"roots": [{"text": x, "note": "", "children": []} for x in texts]})
        return {"mapping_id": i, "organization_id": i, "added_by_id": 3, "is_current": 1, "is_deleted": 0, "content": content}

    t = tables(spark, org_charts=[chart(1, ["???"] * 9 + ["Tony Zhang"]), chart(2, ["Tony Zhang"])])
    rows = listings.low_quality_chart_nodes(t).orderBy("node_no").collect()
    assert [r.organization_id for r in rows] == [1] * 10
    assert {tuple(r.advice) for r in rows} == {("complete_symbols",)} and {r.quality_score for r in rows} == {55}
    assert [r.faulty for r in rows] == [True] * 9 + [False]
