"""Loading and profiling tables that are dealt among several tasks."""

import pyarrow as pa
from frames import T, tables

from placeflow.sources import ingest


def test_copies_are_removed_whatever_the_number_of_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 10)
    rows = [{"activity_id": i, "kind": "cvsent", "submission_id": i % 20, "date_added": T(2026, 1, 1), "active": 1} for i in range(60)]
    t = tables(spark, activities=rows + rows[:15], submissions=[{"submission_id": i, "job_id": 1} for i in range(19)], job_orders=[{"job_id": 1}])
    got = {r.table_name: tuple(r)[1:] for r in ingest.ats_extract_load(t, str(tmp_path)).collect()}
    assert got["activities"] == (75, 3, 15, 57)
    assert len(spark.read.parquet(str(tmp_path / "activities")).inputFiles()) > 3


def test_values_are_counted_a_few_rows_at_a_time():
    batches = [pa.RecordBatch.from_pydict({"0": ["a", "a", None], "1": [str(k), str(k), "x"]}) for k in range(4)]
    lots = [b.to_pylist() for b in ingest.counted_in_lots(rows=6)(iter(batches))]
    assert [(r["i"], r["v"], r["n"]) for r in lots[0] + lots[1]] == [(0, "a", 4), (0, None, 2), (1, "0", 2), (1, "x", 2), (1, "1", 2)]
    assert len(lots) == 4  # two columns in two lots


def test_a_profile_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 10)
    df = spark.range(95).selectExpr("id", "id % 7 AS week_day", "IF(id < 5, NULL, 'x') AS note")
    found = ingest.profile_table(df, "t")
    assert {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in found.collect()} == {"id": (95, 0, 95), "week_day": (95, 0, 7), "note": (95, 5, 1)}
    assert "RepartitionByExpression [i#" in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and "], 10" in plan
