"""Business rules on small hand-built rows, with hand-computed answers."""

from __future__ import annotations

import datetime as dt
import json

from frames import D, T, tables
from pyspark.sql import functions as F

from placeflow.functions import okr_text
from placeflow.functions.rules import node_category
from placeflow.plans import ats, contribution, deals, okr, orgchart, people, receivables


def test_node_categories(spark):
    texts = {"Subtopic": "template", "123": "symbols", "RSM": "abbreviation", "市场部": "department",
             "300+员工": "team_size", "Tony 张三": "person_mixed", "x": "empty", "Daisy Zhu": "person_english",
             "Regional Sales Director": "english_title", "这是一段很长的职位描述文字没有人名只有说明": "job_description",
             "role of five plain words": "english_description",
             "?!": "symbols", "—— 12 ——": "symbols"}
    df = spark.createDataFrame([(k,) for k in texts], "t string").select("t", node_category("t").alias("c"))
    assert {r["t"]: r["c"] for r in df.collect()} == texts


def test_chart_quality_score(spark):
    nodes = [{"text": "Subtopic"} for _ in range(8)] + [{"text": "x" * 41}] + [{"text": "Tony 张三"}]
    chart = json.dumps({"roots": nodes})
    t = tables(spark, org_charts=[{"mapping_id": 1, "organization_id": 7, "is_current": 1, "is_deleted": 0,
                                   "content": chart, "date_added": T(2026, 1, 1), "last_update": T(2026, 1, 1)}])
    q = orgchart.org_chart_quality(t).collect()[0]
    assert (q["low_quality_nodes"], q["desc_nodes"], q["person_nodes"], q["quality_score"], q["needs_fix"]) == (8, 1, 1, 58, True)


def test_active_months_half_month_rule(spark):
    t = tables(spark, recruiters=[{"user_id": 1, "join_date": D(2026, 1, 17), "updated_at": T(2026, 1, 1)},
                                  {"user_id": 2, "join_date": D(2026, 1, 16), "updated_at": T(2026, 1, 1)},
                                  {"user_id": 3, "join_date": D(2024, 1, 1), "leave_date": D(2025, 6, 1),
                                   "updated_at": T(2026, 1, 1)}])
    out = contribution.consultant_active_months(t, D(2026, 1, 1), D(2026, 3, 31))
    assert {r["user_id"]: r["active_months"] for r in out.collect()} == {1: 2.5, 2: 3.0, 3: 0.0}


def _offer(aid, sub, when, revenue=100.0):
    return {"activity_id": aid, "kind": "offersign", "submission_id": sub, "user_id": 1, "event_time": when,
            "date_added": when, "revenue": revenue, "active": 1}


def test_payment_status_and_latest_offer_credit(spark):
    t = tables(
        spark,
        activities=[_offer(1, 10, T(2026, 3, 1)), _offer(2, 11, T(2026, 3, 1)), _offer(3, 12, T(2026, 4, 1)),
                    _offer(4, 13, T(2026, 5, 1)), _offer(4, 13, T(2026, 5, 1))],
        submissions=[{"submission_id": s, "job_id": j, "candidate_id": 1, "active": 1, "date_added": T(2026, 1, 1)}
                     for s, j in ((10, 100), (11, 100), (12, 200), (13, 300))],
        job_orders=[{"job_id": j, "added_by_id": 1, "job_status": "Live", "date_added": T(2026, 1, 1),
                     "last_update": T(2026, 1, 1)} for j in (100, 200, 300)],
        invoices=[{"invoice_id": 1, "job_id": 100, "invoice_amount": 100, "payment_received": 99,
                   "payment_received_date": D(2026, 6, 1), "status": "Received", "date_added": T(2026, 5, 1)},
                  {"invoice_id": 2, "job_id": 200, "invoice_amount": 100, "payment_received": 98,
                   "payment_received_date": D(2026, 6, 1), "status": "Received", "date_added": T(2026, 5, 1)},
                  {"invoice_id": 3, "job_id": 300, "invoice_amount": 100, "payment_received": 0, "status": "Sent",
                   "date_added": T(2026, 5, 1)}])
    sync = {r["offer_id"]: r for r in contribution.offer_position_sync(t).collect()}
    assert {k: v["payment_status"] for k, v in sync.items()} == {1: "paid", 2: "paid", 3: "part_paid", 4: "unpaid"}
    # Two offers of job 100 on the same day: the smaller id is the latest and gets the cash.
    assert float(sync[1]["actual_payment"]) == 99.0 and float(sync[2]["actual_payment"]) == 0.0
    ledger = {r["deal_id"]: r for r in deals.deal_ledger(t).collect()}
    assert len(ledger) == 4 and float(ledger[1]["collected"]) == 99.0 and float(ledger[2]["collected"]) == 0.0


def test_invoice_added_is_overdue_from_day_36(spark):
    cutoff = D(2026, 7, 1)
    rows = [{"invoice_id": i, "status": "Invoice Added", "invoice_amount": 10, "payment_received": 0,
             "date_added": T.combine(cutoff - dt.timedelta(days=days), dt.time(9))} for i, days in ((1, 35), (2, 36))]
    out = receivables.overdue_invoices(tables(spark, invoices=rows), cutoff).collect()
    assert [(r["invoice_id"], r["overdue_days"]) for r in out] == [(2, 1)]


def test_contract_terms_take_the_latest_valid_contract_only(spark):
    contracts = [
        {"contract_id": 1, "client_id": 5, "start_date": D(2025, 1, 1), "payment_terms": "30", "date_added": T(2025, 1, 1)},
        {"contract_id": 2, "client_id": 5, "start_date": D(2025, 6, 1), "payment_terms": None, "date_added": T(2025, 1, 1)},
        {"contract_id": 3, "client_id": 6, "start_date": D(2025, 1, 1), "expire_date": D(2025, 12, 31),
         "payment_terms": " 90 ", "date_added": T(2025, 1, 1)},
        {"contract_id": 4, "client_id": 6, "start_date": D(2025, 3, 1), "payment_terms": "60.0", "is_deleted": 1,
         "date_added": T(2025, 1, 1)},
        {"contract_id": 5, "client_id": 7, "start_date": D(2025, 1, 1), "payment_terms": "N/A", "date_added": T(2025, 1, 1)},
        {"contract_id": 6, "client_id": 8, "start_date": D(2025, 1, 1), "payment_terms": "45.9", "date_added": T(2025, 1, 1)},
        {"contract_id": 7, "client_id": 8, "start_date": D(2025, 1, 1), "payment_terms": "15", "date_added": T(2025, 1, 1)},
    ]
    invoices = [{"invoice_id": i, "client_id": c, "status": "Sent", "sent_date": d, "date_added": T(2025, 1, 1)}
                for i, c, d in ((1, 5, D(2025, 7, 1)), (2, 5, D(2025, 2, 1)), (3, 6, D(2025, 7, 1)),
                                (4, 6, D(2026, 2, 1)), (5, 7, D(2025, 7, 1)), (6, 8, D(2025, 7, 1)), (7, 9, D(2025, 7, 1)))]
    out = {r["invoice_id"]: (r["contract_id"], r["terms_days"])
           for r in ats.contract_terms_asof(tables(spark, contracts=contracts, invoices=invoices)).collect()}
    # A latest contract with no terms gives 60, not the older contract's 30; ties go to the larger id.
    assert out == {1: (2, 60), 2: (1, 30), 3: (3, 90), 4: (None, 60), 5: (5, 60), 6: (7, 15), 7: (None, 60)}


def test_name_resolution_tiers(spark):
    recruiters = [{"user_id": 1, "english_name": "Grace Lin", "chinese_name": "林悦", "status": "Active"},
                  {"user_id": 2, "english_name": "Grace", "chinese_name": None, "status": "Left"},
                  {"user_id": 3, "english_name": "Lin Grace", "chinese_name": None, "status": " active "}]
    names = ["grace  lin", "Grace Lin 林悦 (HK)", "林悦", "Nobody Here", "Lin Grace"]
    t = tables(spark, recruiters=[dict(r, updated_at=T(2026, 1, 1)) for r in recruiters],
               cost_lines=[{"source_file": "f", "row_no": i, "imported_at": T(2026, 1, 1), "consultant": n}
                           for i, n in enumerate(names)])
    out = {r["name"]: (r["user_id"], r["match_tier"], r["status_group"])
           for r in people.consultant_name_resolution(t).collect()}
    assert out == {"grace  lin": (1, 1, "active"), "Grace Lin 林悦 (HK)": (1, 2, "active"), "林悦": (1, 1, "active"),
                   "Nobody Here": (None, 0, None), "Lin Grace": (3, 1, "active")}


def test_okr_payouts(spark):
    score = "推荐报告2分，第一轮面试3分，offer 4分；0-6分无奖金，6-10分一半奖金，10分以上全额奖金"
    cash = "50-60万奖励2000，60万以上奖励7000，50万以下无奖金"
    share = "完成目标100%奖励2500元，完成70%奖励一半"
    expected = [(score, 5.9, 0.0), (score, 6.0, 500.0), (score, 10.0, 1000.0), (cash, 49.0, 0.0), (cash, 50.0, 2000.0),
                (cash, 60.0, 7000.0), (share, 6.0, 0.0), (share, 7.0, 1250.0), (share, 12.0, 2500.0), (share, None, None),
                ("季度回款达到90万，奖金3000元", 89.0, 0.0), ("季度回款达到90万，奖金3000元", 90.0, 3000.0),
                (None, 9.0, 0.0), ("", 10.0, 1000.0)]
    df = spark.createDataFrame([(i, r, a) for i, (r, a, _) in enumerate(expected)], "i int, rule string, actual double")
    full = F.when(F.col("rule") == share, 2500.0).otherwise(1000.0)
    paid = okr_text.payout(okr_text.bands(F.col("rule")), F.col("actual"), F.lit(10.0), full)
    assert [r.paid for r in df.select("i", paid.alias("paid")).orderBy("i").collect()] == [x for *_, x in expected]


def test_okr_workbook(spark):
    # A made-up workbook: Ann's second line leaves out the target and the rule; the line without a weight is no rule.
    rule = "推荐报告2分，第一轮面试3分，offer 4分；0-6分无奖金，6-10分一半奖金，10分以上全额奖金"
    rows = [{1: "Ann", 8: "简历推荐", 9: "每周10份简历", 10: "0.5", 11: rule, 12: "N/A"}, {8: "Offer", 10: "0.5", 12: "10"}, {8: "项目"},
            {1: "Bo", 8: "回款", 9: "季度回款50万", 10: "1", 11: "50万以上奖励2000"}]
    cells = [{"file_path": "f/okr/2026-03.xlsx", "sheet": "s", "row_no": i, "col_no": k, "value": v, "imported_at": T(2026, 4, 1)}
             for i, row in enumerate(rows) for k, v in row.items()]
    acts = [{"activity_id": i, "submission_id": 1, "kind": "cvsent" if i < 8 else "clientinterview", "active": 1, "user_id": 1,
             "date_added": T(2026, 3, 5), "event_time": T(2026, 3, 5)} for i in range(12)]
    t = tables(spark, sheet_cells=cells, activities=acts, submissions=[{"submission_id": 1, "user_id": 1}], job_orders=[],
               recruiters=[{"user_id": 1, "english_name": "Ann", "status": "Active", "updated_at": T(2026, 1, 1)}])
    assert {(r.row_no, r.month, r.person, r.score) for r in okr.okr_weekly_score(t).collect()} == {
        (0, "2026-03", "Ann", 7.0), (1, "2026-03", "Ann", 7.0)}
    assert {(r.row_no, r.actual, r.bonus, r.person_bonus, r.firm_total, r.firm_mean) for r in okr.okr_bonus_run(t).collect()} == {
        (0, 7.0, 250.0, 750.0, 750.0, 375.0), (1, 10.0, 500.0, 750.0, 750.0, 375.0), (3, None, None, 0.0, 750.0, 375.0)}
