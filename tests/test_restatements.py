"""Monthly costs that follow landings of cost files made up for the test."""

from __future__ import annotations

import itertools
from decimal import Decimal

from frames import D, T, frame, tables

from placeflow.plans.costs import monthly_real_summary
from placeflow.streaming.restatements import cost_restatements, follow_landings, monthly_costs


def line(file, row, day, amount, month=3, category="rent", **more):
    return {"source_file": file, "row_no": row, "imported_at": T(2026, 4, day), "booked_on": month and D(2026, month, 1), "category": category, "amount": amount, **more}


LANDINGS = [
    [line("a", 1, 1, 100), line("a", 2, 1, 50, category="工资"), line("b", 1, 1, 7, month=None)],
    [line("a", 1, 5, 90), line("a", 2, 5, 30, month=2), line("a", 3, 5, 5, description="deferred bonus")],
    [line("a", 1, 9, 0), line("b", 1, 2, 8)],
]


def test_changes_explain_the_totals_whatever_the_order(spark, tmp_path):
    every = tables(spark, cost_lines=[r for rows in LANDINGS for r in rows])
    for n, order in enumerate(itertools.islice(itertools.permutations(range(3)), 0, 6, 2)):
        files, store = tmp_path / f"files{n}", str(tmp_path / f"store{n}")
        for k in order:
            frame(spark, "cost_lines", LANDINGS[k]).coalesce(1).write.parquet(str(files / f"landing{k}"))
            follow_landings(spark, f"{files}/*", store)
        follow_landings(spark, f"{files}/*", store)
        got = {(r.source_file, r.imported_at.day, r.month, r.cost_type): (r.amount_before, r.amount_after, r.change) for r in cost_restatements(spark, store).collect()}
        assert got == {key: tuple(map(Decimal, v)) for key, v in {
            ("a", 1, "2026-03", "fixed"): (0, 100, 100), ("a", 1, "2026-03", "salary"): (0, 50, 50), ("b", 1, None, "fixed"): (0, 7, 7),
            ("a", 5, "2026-03", "fixed"): (100, 95, -5), ("a", 5, "2026-03", "salary"): (50, 0, -50), ("a", 5, "2026-02", "fixed"): (0, 30, 30),
            ("a", 9, "2026-03", "fixed"): (95, 0, -95), ("a", 9, "2026-02", "fixed"): (30, 0, -30),
            ("b", 2, None, "fixed"): (7, 0, -7), ("b", 2, "2026-03", "fixed"): (0, 8, 8)}.items()}
        kept = {tuple(r) for r in monthly_real_summary(every, costs=monthly_costs(spark, store)).collect() if r.total_cost}
        assert kept == {tuple(r) for r in monthly_real_summary(every).collect()}
