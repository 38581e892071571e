"""Name keys of org-chart texts and team categories on small rows."""

from __future__ import annotations

import json

from frames import T, tables

from placeflow.functions.rules import team_category
from placeflow.plans.matching import candidate_match, matched_keys, name_keys, title_matches


def test_name_keys(spark):
    texts = {"Tony  Li 李明": {("en", "tony li"), ("cn", "李明")}, "王芳（Grace）": {("en", "grace"), ("cn", "王芳")},
             "Anne-Marie O'Neil": {("en", "anne-marie o'neil")}, "José": {("en", "josé")},
             "Tony Li RSM": {("en", "tony li"), ("en", "li rsm"), ("en", "tony li rsm")}, "12 ?": set(), "": set()}
    rows = spark.createDataFrame([(1, x) for x in texts] + [(1, None), (1, "José")], "organization_id long, text string")
    found = [(r.text, (r.key_type, r.key)) for r in name_keys(rows).collect()]
    assert sorted(found) == sorted((text, key) for text, keys in texts.items() for key in keys)


def test_names_beside_other_words_find_their_candidate(spark):
    content = json.dumps({"roots": [{"text": "Tony Li RSM", "note": "sales"}, {"text": "Ann Wu", "note": ""}]})
    t = tables(spark, org_charts=[{"mapping_id": 1, "organization_id": 1, "client_id": 5, "is_current": 1, "is_deleted": 0, "date_added": T(2026, 1, 1), "content": content}],
               candidates=[{"candidate_id": i, "english_name": n, "company_id": c, "title": title} for i, n, c, title in (
                   (3, "Tony Li", 6, None), (4, "TONY LI", 5, None), (7, "Tony Li", 5, "Regional Sales"), (8, "Li", 5, None))])
    got = [(r.text, r.candidate_id, r.match_tier, r.company_match, r.title_bonus) for r in candidate_match(t).collect()]
    assert got == [("Tony Li RSM", 7, 1, True, True)]


def test_namesakes_with_related_titles_are_not_paired_with_each_node(spark):
    content = json.dumps({"roots": [{"text": "Tony Li", "note": "sales"}]})
    charts = [{"mapping_id": i, "organization_id": i, "client_id": 100 + i, "is_current": 1, "is_deleted": 0, "date_added": T(2026, 1, 1), "content": content} for i in range(1, 21)]
    people = [{"candidate_id": i, "english_name": "Tony Li", "company_id": 110 + i, "title": title} for i, title in enumerate(["Clerk", *["Regional Sales", "Sales"] * 20])]
    t = tables(spark, org_charts=charts, candidates=people)
    matched, inst, ck, _ = matched_keys(t)
    assert title_matches(matched, inst, ck).count() == 9 + 10  # one row where nobody is at the client, one where the namesake there has such a title
    got = {r.organization_id: (r.candidate_id, r.match_tier, r.company_match, r.title_bonus) for r in candidate_match(t).collect()}
    assert got == {i: (1, 2, False, True) if i < 10 else (i - 10, 1, True, i > 10) for i in range(1, 21)}


def test_team_categories(spark):
    teams = {"R&D Search": "R&D", "研发 Team": "R&D", "销售团队": "Commercial", "Commercial BD": "Commercial",
             "Consumer": "Other", "Market Street": "Other", "": "Other", None: "Other"}
    rows = spark.createDataFrame([(x,) for x in teams], "team string").select("team", team_category("team").alias("category"))
    assert {r.team: r.category for r in rows.collect()} == teams
