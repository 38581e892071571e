"""Cases that once gave wrong or no results, with rows worked out by hand."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from placeflow.operators.asof import interval_asof
from placeflow.operators.ranking import global_rank
from placeflow.operators.trees import walk_chart
from placeflow.plans import orgchart
from placeflow.session import store_dir
from placeflow.sources.ingest import profile_table
from placeflow.sources.tables import Tables, read_if_there


def test_ranks_hold_beyond_the_range_sample(spark):
    rows = spark.range(200_000).select(F.col("id"), (F.xxhash64("id") % 1000).alias("v"), F.repeat(F.lit("x"), 20).alias("wide"))
    ranked = global_rank(rows, [F.col("v").desc(), F.col("id").asc()], partitions=8)
    ids = [r["id"] for r in ranked.orderBy("rank").select("id").collect()]
    values = {r["id"]: r["v"] for r in rows.collect()}
    assert ids == sorted(values, key=lambda i: (-values[i], i))
    assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, 200_000, 200_000)


def test_interval_that_ends_before_it_starts_is_never_valid(spark):
    facts = spark.createDataFrame([(1, 7, dt.date(2026, 3, 5))], "f long, k long, d date")
    spans = spark.createDataFrame([(1, 7, dt.date(2026, 5, 1), dt.date(2026, 1, 1)), (2, 7, dt.date(2026, 1, 1), None)], "i long, k long, s date, e date")
    got = interval_asof(facts, spans, key="k", point="d", start="s", end="e", interval_id="i", rank=["s"])
    assert [r["i"] for r in got.collect()] == [2]


def test_json_without_roots_is_a_chart_of_no_nodes():
    for content in ("[]", "null", "3", "{}"):
        assert walk_chart(content)["parsed"] and walk_chart(content)["node_count"] == 0
    assert not walk_chart("{")["parsed"]
    assert walk_chart("[" * 200_000 + "]" * 200_000)["parsed"]


def chart(i, added):
    content = json.dumps({"roots": [{"text": "Tony Zhang", "note": "", "children": []}]})
    return (i, i, i, i, "Org", "Client", added, added, 1, 0, content)


def test_a_month_is_stored_alone(spark, tmp_path):
    schema = ("mapping_id long, organization_id long, client_id long, added_by_id long, org_name string, client_name string, "
              "date_added timestamp_ntz, last_update timestamp_ntz, is_current int, is_deleted int, content string")
    rows = [chart(1, dt.datetime(2026, 1, 5)), chart(2, dt.datetime(2026, 2, 5))]
    t = Tables.from_frames(spark, {"org_charts": spark.createDataFrame(rows, schema)})
    orgchart.org_chart_monthly_report(t, "2026-01", str(tmp_path)).collect()
    before = sorted(os.listdir(tmp_path / "month=2026-01"))
    got = orgchart.org_chart_monthly_report(t, "2026-02", str(tmp_path))
    assert {r.organization_id: r.change for r in got.collect()} == {1: "stable", 2: "new"}
    assert sorted(os.listdir(tmp_path)) == ["month=2026-01", "month=2026-02"]
    assert sorted(os.listdir(tmp_path / "month=2026-01")) == before


def test_each_source_has_a_store_of_its_own(spark, tmp_path):
    assert store_dir(spark, "positions", "/a") != store_dir(spark, "positions", "/b")
    assert read_if_there(spark, str(tmp_path / "none")) is None


def test_profile_counts_each_column(spark):
    df = spark.createDataFrame([(1, 0.0, [1, None]), (1, -0.0, [1]), (2, None, [1])], "a int, b double, c array<int>")
    got = {r.column_name: (r.data_type, r.rows, r.nulls, r.distinct_values) for r in profile_table(df, "t").collect()}
    assert got == {"a": ("int", 3, 0, 2), "b": ("double", 3, 1, 1), "c": ("array<int>", 3, 0, 2)}
    assert {r["rows"] for r in profile_table(df.limit(0), "t").collect()} == {0}
