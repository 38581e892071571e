"""Duplicate candidates and measured success rates, worked out by hand over rows made up for the test."""

from __future__ import annotations

import datetime as dt

from frames import T, tables
from placeflow.plans.people import candidate_duplicates


def test_entries_of_one_person_chain(spark):
    rows = [(5, "Ann Lee", None, "+86 139-1", None), (9, "ann  lee", "李安", "861391", "A@x.com "), (12, None, "李安", None, "a@X.com"), (13, "Ann Lee", None, None, None),
            (20, "Bo", None, "861391", None), (21, "", " ", "", ""), (22, "", " ", "", ""), (30, "Cy", None, "7", None), (31, "Cy", None, "7", None)]
    t = tables(spark, candidates=[dict(zip(("candidate_id", "english_name", "chinese_name", "mobile", "email"), r, strict=True)) for r in rows])
    assert sorted(map(tuple, candidate_duplicates(t).collect())) == [
        (5, 5, 3), (9, 5, 3), (12, 5, 3), (13, 13, 1), (20, 20, 1), (21, 21, 1), (22, 22, 1), (30, 30, 2), (31, 30, 2)]
