"""Relational building blocks against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from placeflow.operators.asof import interval_asof, timeline
from placeflow.operators.containment import contained
from placeflow.operators.ranking import global_rank
from placeflow.operators.substrings import substrings
from placeflow.operators.trees import walk_chart


def test_substrings_match_python(spark):
    texts = ["Tony 张三", "ab", "a", "", None, "王伟王伟"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.array_sort(substrings(F.col("t"), 2)).alias("s"), F.array_sort(substrings(F.col("t"), 1, 2)).alias("s2"))
    for row in df.collect():
        t = row["t"] or ""
        every = {t[i:j] for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        assert sorted(x for x in every if len(x) >= 2) == row["s"]
        assert sorted(x for x in every if len(x) <= 2) == row["s2"]


def test_containment_equals_comparing_all_pairs(spark):
    rng = random.Random(11)
    word = lambda n: "".join(rng.choice("abc王") for _ in range(n))
    texts = [word(rng.randint(0, 12)) for _ in range(60)] + [word(1000), None, ""]
    keys = [word(rng.randint(0, 6)) for _ in range(60)] + [texts[-3][300:360], "zz", None]
    got = contained(spark.createDataFrame([(t,) for t in texts], "t string"), "t", spark.createDataFrame([(k,) for k in keys], "k string"), "k").collect()
    assert sorted(map(tuple, got)) == sorted({(t, k) for t in texts for k in keys if t is not None and k and k in t})


def test_interval_asof_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.date(2024, 1, 1)
    intervals = []
    for iid in range(1, 120):
        key = rng.choice([1, 1, 1, 2, 3, None])
        start = None if rng.random() < 0.05 else base + dt.timedelta(days=rng.randint(0, 700))
        end = None if rng.random() < 0.3 or start is None else start + dt.timedelta(days=rng.randint(0, 400))
        intervals.append((iid, key, start, end))
    facts = [(fid, rng.choice([1, 1, 2, 3, 4, None]),
              None if rng.random() < 0.05 else base + dt.timedelta(days=rng.randint(-30, 800))) for fid in range(300)]
    f = spark.createDataFrame(facts, "fid long, k long, d date")
    iv = spark.createDataFrame(intervals, "iid long, k long, s date, e date")
    got = {r["fid"]: r["iid"] for r in interval_asof(f, iv, key="k", point="d", start="s", end="e",
                                                      interval_id="iid", rank=["s"]).collect()}
    for fid, k, d in facts:
        valid = [(s, iid) for iid, ik, s, e in intervals
                 if k is not None and d is not None and ik == k and s is not None and s <= d and (e is None or e >= d)]
        assert got[fid] == (max(valid)[1] if valid else None), fid


def test_timeline_gives_every_day_its_best_interval(spark):
    rng = random.Random(9)
    base = dt.date(2024, 1, 1)
    intervals = [(9, 1, None, base), (10, 1, base, base - dt.timedelta(days=3)), (11, None, base, None)]
    for iid in range(20, 110):
        start = base + dt.timedelta(days=rng.randint(0, 300))
        intervals.append((iid, rng.choice([1, 1, 2, 3]), start, None if rng.random() < 0.04 else start + dt.timedelta(days=rng.randint(0, 90))))
    got = timeline(spark.createDataFrame(intervals, "iid long, k long, s date, e date"), key="k", start="s", end="e", interval_id="iid", rank=["s"]).collect()
    held = {}
    for r in got:
        for n in range((min(r.to_date or dt.date.max, base + dt.timedelta(days=500)) - r.from_date).days + 1):
            assert held.setdefault((r.k, r.from_date + dt.timedelta(days=n)), r.iid) is r.iid
    for k in (1, 2, 3):
        for n in range(-3, 500):
            day = base + dt.timedelta(days=n)
            valid = [(s, iid) for iid, ik, s, e in intervals if ik == k and s is not None and s <= day and (e is None or e >= day)]
            assert held.get((k, day)) == (max(valid)[1] if valid else None), (k, day)
    ordered = sorted(map(tuple, got), key=lambda r: (r[0], r[1]))
    assert all(a[0] != b[0] or a[3] != b[3] or a[2] + dt.timedelta(days=1) < b[1] for a, b in zip(ordered, ordered[1:], strict=False))


def test_one_key_with_very_many_intervals_is_looked_up_by_few_rows(spark):
    spans = spark.range(10_000).selectExpr("id AS i", "1L AS k", "date_add(DATE'2020-01-01', CAST(id % 700 AS INT)) AS s", "CAST(NULL AS date) AS e")
    facts = spark.range(2_000).selectExpr("id AS f", "1L AS k", "date_add(DATE'2020-06-01', CAST(id % 400 AS INT)) AS d")
    got = interval_asof(facts, spans, key="k", point="d", start="s", end="e", interval_id="i", rank=["s"])
    for r in got.where("f < 3").collect():
        assert r.i == max(i for i in range(10_000) if i % 700 == 152 + r.f)
    assert got.where("i IS NOT NULL").count() == 2_000


def test_global_rank_is_a_total_order(spark):
    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double")
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()], "rank", partitions=7)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    expected = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def _chain(depth: int) -> dict:
    node = {"text": f"n{depth}"}
    for level in range(depth - 1, -1, -1):
        node = {"text": f"n{level}", "children": [node]}
    return node


def test_walk_chart_pre_order_numbering_and_shape():
    chart = {"roots": [
        {"text": " A ", "children": [{"text": ""}, {"text": "B", "note": "x", "children": [{"note": " y "}]}]},
        {"text": "C"},
    ]}
    out = walk_chart(json.dumps(chart))
    assert out["parsed"] and out["node_count"] == 5 and out["max_depth"] == 3 and out["root_count"] == 2
    assert out["first_roots"] == ["A", "C"]
    assert [(n["node_no"], n["depth"], n["text"], n["note"]) for n in out["nodes"]] == [
        (1, 0, "A", ""), (3, 1, "B", "x"), (4, 2, "", "y"), (5, 0, "C", "")]


def test_walk_chart_handles_any_depth_and_bad_json():
    deep = walk_chart(json.dumps({"roots": [_chain(3000)]}))
    assert deep["node_count"] == 3001 and deep["max_depth"] == 3001
    # Deliberately truncated JSON, made up for the test.
    assert not walk_chart('{"roots": [{"text": "A", "children": [')["parsed"]
    assert not walk_chart(None)["parsed"]
    assert walk_chart('{"roots": []}')["max_depth"] == 0
