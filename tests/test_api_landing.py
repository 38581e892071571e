"""Landed API pages over small made-up bodies, with rows worked out by hand."""

from __future__ import annotations

import json

from frames import T

from placeflow.functions.rules import api_stage_rate
from placeflow.sources.tables import Tables


def landed(spark, *pages):
    """``(endpoint, result)`` pairs as pages fetched one after the other; text stands as a body of its own."""
    rows = [(i, endpoint, 1, T(2026, 1, 1, i), result if isinstance(result, str) else json.dumps({"result": result}))
            for i, (endpoint, result) in enumerate(pages)]
    schema = "response_id bigint, endpoint string, page_no int, fetched_at timestamp_ntz, body string"
    return Tables.from_frames(spark, {"api_pages": spark.createDataFrame(rows, schema)})


def offer_pages(spark):
    return landed(
        spark,
        ("offersign", {"offersign": [{"id": 1, "jobsubmission": 1, "user": 9, "signDate": "2026-01-01", "annualSalary": 5}],
                       "bu": [{"id": 4, "__name__": "Old name"}]}),
        ("offersign", {"offersign": [{"id": 1, "jobsubmission": 1, "user": 9, "signDate": "2026-02-01", "annualSalary": "70000"},
                                     {"id": 2, "jobsubmission": 2, "user": 3, "signDate": None, "annualSalary": "none"},
                                     {"jobsubmission": 3}],
                       "jobsubmission": [{"id": 1, "candidate": 6, "joborder": 5}, {"id": 2, "joborder": 7}],
                       "joborder": [{"id": 5, "jobTitle": "Chemist", "bu": 4, "joborderuser_set": 5}, {"id": 7, "jobTitle": "Nurse", "__name__": " "}],
                       "candidate": [{"id": 6, "chineseName": "王芳"}], "bu": [{"id": 4, "__name__": "New name"}],
                       "joborderuser_set": [{"id": 5, "user": 3}], "user": [{"id": 3, "chineseName": "", "__name__": "Ann"}]}),
        ("offersign", '{"result": {"offersign": [{"id"'), ("offersign", '{"status": false}'), ("user", {"user": []}))


def test_stage_names(spark):
    stages = {"Offer": 70, " onboard ": 100, "Final": 50, "Interview": 25, "": 10, "other": 10}
    df = spark.createDataFrame([(s,) for s in stages], "s string").select("s", api_stage_rate("s").alias("rate"))
    assert {r.s: r.rate for r in df.collect()} == stages
