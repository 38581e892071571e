"""Actual costs of positions against a calculation day by day."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict

import pytest
from frames import D
from pyspark.sql import functions as F

from placeflow.operators.running import sum_between
from placeflow.plans.contribution import positions
from placeflow.plans.costs import cost_ledger
from placeflow.plans.people import consultant_name_resolution
from placeflow.plans.pnl import position_real_cost_allocation
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables


def _by_day(amounts: dict, start: dt.date | None, end: dt.date | None) -> float:
    """Sum of each day's part of its month's amount."""
    if start is None or end is None:
        return 0.0
    days = (start + dt.timedelta(k) for k in range(max((end - start).days, 0)))
    return sum(amounts.get((d.year, d.month), 0.0) / calendar.monthrange(d.year, d.month)[1] for d in days)


def test_sum_between_equals_adding_up_days(spark):
    monthly = {1: {(2024, 1): 310.0, (2024, 2): 29.0, (2024, 12): 62.0}, 2: {(2024, 4): -30.0}}
    amounts = spark.createDataFrame([(k, D(y, m, 1), v) for k, x in monthly.items() for (y, m), v in x.items()], "owner int, month_start date, total double")
    spans = [(D(2023, 5, 1), D(2026, 1, 1)), (D(2024, 1, 31), D(2024, 2, 1)), (D(2024, 2, 10), D(2024, 2, 20)), (D(2024, 12, 31), D(2025, 3, 3)),
             (D(2020, 1, 1), D(2020, 5, 1)), (D(2025, 2, 1), D(2025, 5, 1)), (D(2024, 2, 2), D(2024, 2, 2)), (D(2024, 3, 1), D(2024, 1, 1)),
             (None, D(2024, 3, 1)), (D(2024, 1, 1), None)]
    rows = spark.createDataFrame([(i, k, *s) for i, s in enumerate(spans) for k in (1, 2, 3, None)], "i int, owner int, a date, b date")
    bounds = amounts.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    got = sum_between(rows, amounts, bounds, F.col("a"), F.col("b"), "cost", ["owner"]).collect()
    assert len(got) == 4 * len(spans)
    for r in got:
        assert r.cost == pytest.approx(_by_day(monthly.get(r.owner, {}), r.a, r.b), abs=1e-9)
    none = amounts.where("false")
    empty = none.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    assert {r.cost for r in sum_between(rows, none, empty, F.col("a"), F.col("b"), "cost", ["owner"]).collect()} == {0.0}


def test_positions_carry_their_days_of_own_and_fixed_costs(spark, data_root):
    t = Tables(spark, str(data_root / "sf0.001"))
    lines = [r for r in cost_ledger(t).collect() if r.booked_on]
    user = {r.name: r.user_id for r in consultant_name_resolution(t).collect() if r.user_id is not None}
    own, fixed = defaultdict(lambda: defaultdict(float)), defaultdict(float)
    for r in lines:
        month = (r.booked_on.year, r.booked_on.month)
        if (r.position_ref or "").strip().isdigit() or (r.client_name or "").strip():
            continue
        if r.cost_type in ("salary", "reimbursement") and r.consultant in user:
            own[user[r.consultant]][month] += float(r.amount)
        elif r.cost_type == "fixed":
            fixed[month] += float(r.amount)
    lo, hi = min(r.booked_on for r in lines), max(r.booked_on for r in lines)
    people = [(max(r.join_date or lo, lo), min(r.leave_date or hi, hi)) for r in t.recruiters.collect()]
    for y, m in fixed:
        first, last = D(y, m, 1), D(y, m, calendar.monthrange(y, m)[1])
        fixed[y, m] /= max(1, sum(a <= b and a <= last and b >= first for a, b in people))
    spans = {r.deal_id: (r.user_id, r.created_date, r.deal_date if r.fee_amount and r.fee_amount > 0 and r.deal_date else DEFAULT.as_of) for r in positions(t).collect()}
    got = position_real_cost_allocation(t).collect()
    assert len(got) == len(spans) and any(r.own_cost for r in got) and any(r.fixed_cost for r in got)
    for r in got:
        who, start, end = spans[r.deal_id]
        assert r.own_cost == pytest.approx(_by_day(own.get(who, {}), start, end), abs=1e-4)
        assert r.fixed_cost == pytest.approx(_by_day(fixed, start, end), abs=1e-4)
        assert r.total_cost == pytest.approx(r.linked_cost + r.own_cost + r.fixed_cost)
