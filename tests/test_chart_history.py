"""Chart quality over time, over charts made up for the test."""

from __future__ import annotations

import json

import pytest
from frames import T, tables

from placeflow.operators.trees import parse_deep, walk_chart
from placeflow.plans import charthistory, orgchart

MONTHS = ["2026-01", "2026-02", "2026-03", "2026-04"]


def chart(i, org, month, nodes, author=1, client=5, **more):
    content = json.dumps({"roots": [{"text": text, "note": note, "children": []} for text, note in nodes]})
    return {"mapping_id": i, "organization_id": org, "client_id": client, "added_by_id": author, "date_added": T(2026, month, 10), "is_current": 1,
            "is_deleted": 0, "content": content, **more}


def charts():
    people = [("Ann Lee", "CEO"), ("Bo Chan", "CFO")]
    return [chart(1, 10, 1, people), chart(2, 10, 3, [("topic", "")] * 3, author=2), chart(3, 11, 2, people * 4), chart(4, 11, 4, [("??", " CFO ")]),
            chart(5, 12, 2, [("", "")]), chart(6, 13, 2, people, is_deleted=1), chart(7, 14, 4, people, author=None, client=None)]


def test_history_holds_every_months_snapshot(spark, tmp_path):
    t = tables(spark, org_charts=charts())
    for n, steps in enumerate((MONTHS[-1:], MONTHS, MONTHS[1:3] + MONTHS[3:] * 2)):
        for last in steps:
            runs = charthistory.chart_history(t, f"{tmp_path}/{n}", last).collect()
        for month in MONTHS:
            held = sorted(tuple(r[c] for c in ("organization_id", *charthistory.STATE)) for r in runs if r.from_month <= month <= r.to_month)
            if n < 2 or month >= MONTHS[1]:
                assert held == sorted(map(tuple, orgchart.quality_snapshot(t, month).select("organization_id", *charthistory.STATE).collect())), (n, month)
    fewer = tables(spark, org_charts=[r for r in charts() if r["mapping_id"] not in (1, 2)])
    kept = {(r.organization_id, r.from_month, r.to_month) for r in charthistory.chart_history(fewer, f"{tmp_path}/0", "2026-06").collect()}
    assert kept == {(10, "2026-01", "2026-02"), (10, "2026-03", "2026-04"), (11, "2026-02", "2026-03"), (11, "2026-04", "2026-06"), (14, "2026-04", "2026-06")}


def test_author_months_follow_the_monthly_labels(spark):
    t = tables(spark, org_charts=charts(), recruiters=[{"user_id": 1, "english_name": "Cy"}])
    got = {(r.month, r.added_by_id): (r.charts, r.avg_score, r.new_charts, r.declined_charts) for r in charthistory.chart_author_months(t, MONTHS[-1]).collect()}
    assert got == {("2026-01", 1): (1, 100, 0, 0), ("2026-02", 1): (2, 100, 1, 0), ("2026-03", 1): (1, 100, 0, 0), ("2026-03", 2): (1, 85, 0, 1),
                   ("2026-04", 1): (1, 95, 0, 0), ("2026-04", 2): (1, 85, 0, 0)}


def test_commonest_titles_of_charts_and_clients(spark):
    notes = [("x", n) for n in "aabbccddeef"]
    t = tables(spark, org_charts=[chart(1, 1, 1, notes), chart(2, 2, 1, [("", "f"), ("y", "f"), ("y", "")])])
    got = {(r.scope, r.subject_id, r["rank"]): (r.title, r.nodes) for r in charthistory.chart_common_titles(t).collect()}
    assert got == {**{("chart", 1, k): (n, 2) for k, n in enumerate("abcde", 1)}, ("chart", 2, 1): ("f", 2), ("client", 5, 1): ("f", 3),
                   **{("client", 5, k): (n, 2) for k, n in enumerate("abcd", 2)}}


@pytest.mark.parametrize("text", ['{"a": [1, {"b": "x,]}\\" \\u00e9"}, []], "c": {}, "d": null}', " [ ] ", "3", '"x"', "", "[", "[1,]", '{"a"}', '{"a":1,}', "[1 2]", "{1:2}",
                                  "[}", "1 1", "nope", '["a" "b"]', "[,1]", ",", '{"a"::1}', "[1]]", '"open'])
def test_deep_parser_agrees_with_the_library(text):
    try:
        expected = json.loads(text)
    except ValueError:
        with pytest.raises(ValueError):
            parse_deep(text)
    else:
        assert parse_deep(text) == expected


def test_very_deep_charts_are_read():
    depth = 50_000
    found = walk_chart('{"roots": [' + '{"text": "a", "children": [' * depth + "]}" * depth + "]}")
    assert found["parsed"] and found["node_count"] == found["max_depth"] == depth
