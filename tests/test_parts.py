"""Documents go through Python a few at a time, whatever the size of a batch."""

import json

import pandas as pd

from placeflow.functions.parts import in_parts
from placeflow.operators.trees import measure_chart, parse_chart, walk_chart
from placeflow.sources.watched_files import csv_records, records


def test_parts_hold_every_value_in_order():
    values = [None, "a" * 6, "b", "", "c" * 9, None, "d"]
    parts = [list(p) for p in in_parts(iter([pd.Series(values), pd.Series([], dtype=object), pd.Series([b"e"])]), size=5)]
    assert [v for p in parts for v in p] == [*values, b"e"]
    assert all(sum(len(v or "") for v in p[:-1]) < 5 for p in parts)


def test_charts_of_a_large_batch_are_parsed_part_by_part():
    chart = json.dumps({"roots": [{"text": f"Lead {i}", "note": "x" * 100} for i in range(100)]})
    for udf in (parse_chart, measure_chart):
        parts = list(udf.func(iter([pd.Series([chart] * 200 + [None])])))
        assert len(parts) > 3 and max(map(len, parts)) < 60
        rows = pd.concat(parts).to_dict("records")
        expected = [*[walk_chart(chart)] * 200, walk_chart(None)]
        assert rows == [{k: chart[k] for k in parts[0].columns} for chart in expected]


def test_uploaded_files_of_a_large_batch_are_read_part_by_part():
    file = b"deal_id,fee_amount\n" + b"d1,5\n" * 2000
    parts = list(csv_records.func(iter([pd.Series([file] * 300 + [None])])))
    assert len(parts) > 3 and max(map(len, parts)) < 80
    assert pd.concat(parts).tolist() == [records(file)] * 300 + [[]]
