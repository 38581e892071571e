"""Flattening JSON org-chart trees of any depth.

Spark has no recursive struct type, so a chart's JSON text is walked in an
Arrow-batched pandas UDF: it parses a few charts at a time and returns, per
chart, its shape and its non-blank nodes in pre-order. Charts nested deeper than
Python's own parser goes are read by ``parse_deep``. Exploding the node
array, classifying nodes and every aggregate afterwards run in the JVM.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from placeflow.functions.parts import in_parts

NODE_TYPE = StructType([
    StructField("node_no", IntegerType()),
    StructField("depth", IntegerType()),
    StructField("text", StringType()),
    StructField("note", StringType()),
])

CHART_TYPE = StructType([
    StructField("parsed", BooleanType()),
    StructField("node_count", IntegerType()),
    StructField("max_depth", IntegerType()),
    StructField("root_count", IntegerType()),
    StructField("first_roots", ArrayType(StringType())),
    StructField("nodes", ArrayType(NODE_TYPE)),
])
SHAPE_TYPE = StructType([f for f in CHART_TYPE if f.name != "nodes"])


_TOKEN = re.compile(r'[ \t\n\r]*([\[\]{},:]|"(?:[^"\\]|\\.)*"|[^\s\[\]{},:"]+)', re.S)


def _text(node: dict, key: str) -> str:
    v = node.get(key)
    return v.strip() if isinstance(v, str) else ""


def parse_deep(text: str) -> object:
    """JSON nested to any depth, held on a list instead of the call stack; ValueError if it is none."""
    whole: list = []
    open_: list[tuple[list | dict, str | None]] = []  # what is being filled, and the key that its next value takes
    into: list | dict = whole
    key, wanted, at = None, "value", 0
    while match := _TOKEN.match(text, at):
        token, at = match[1], match.end()
        if wanted in ("value", "value or ]", "key", "key or }") and token not in tuple(",:]}"):
            if wanted.startswith("key"):
                if token[0] != '"':
                    raise ValueError("no JSON")
                key, wanted = json.loads(token), ":"
                continue
            value = {"{": {}, "[": []}[token] if token in ("{", "[") else json.loads(token)
            if isinstance(into, dict):
                into[key] = value
            else:
                into.append(value)
            if token in ("{", "["):
                open_.append((into, key))
                into, wanted = value, "key or }" if token == "{" else "value or ]"
            else:
                wanted = ", or end"
        elif token == ":" and wanted == ":":
            wanted = "value"
        elif token == "," and wanted == ", or end" and open_:
            wanted = "key" if isinstance(into, dict) else "value"
        elif open_ and token == ("}" if isinstance(into, dict) else "]") and wanted in (", or end", "key or }", "value or ]"):
            into, key = open_.pop()
            wanted = ", or end"
        else:
            raise ValueError("no JSON")
    if at == 0 or text[at:].strip(" \t\n\r") or open_ or wanted != ", or end":
        raise ValueError("no JSON")
    return whole[0]


def walk_chart(content) -> dict:
    """Shape and pre-order non-blank nodes of one chart; ``parsed`` is False for bad JSON. JSON without roots is a chart of no nodes."""
    empty = {"parsed": False, "node_count": 0, "max_depth": 0, "root_count": 0, "first_roots": [], "nodes": []}
    if not isinstance(content, str):
        return empty
    try:
        try:
            data = json.loads(content)
        except RecursionError:
            data = parse_deep(content)
    except ValueError:
        return empty
    roots = data.get("roots") if isinstance(data, dict) else None
    roots = [r for r in roots if isinstance(r, dict)] if isinstance(roots, list) else []
    nodes, count, max_depth = [], 0, 0
    stack = [(r, 0) for r in reversed(roots)]
    while stack:
        node, depth = stack.pop()
        count += 1
        max_depth = max(max_depth, depth + 1)
        text, note = _text(node, "text"), _text(node, "note")
        if text or note:
            nodes.append({"node_no": count, "depth": depth, "text": text, "note": note})
        children = node.get("children")
        if isinstance(children, list):
            stack.extend((c, depth + 1) for c in reversed(children) if isinstance(c, dict))
    return {"parsed": True, "node_count": count, "max_depth": max_depth, "root_count": len(roots),
            "first_roots": [_text(r, "text") for r in roots[:3]], "nodes": nodes}


# Executors may not have this package installed: ship the UDF code with the
# task by pickling this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(CHART_TYPE)
def parse_chart(content: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Shape and nodes of each chart, one struct per chart."""
    for part in in_parts(content):
        yield pd.DataFrame([walk_chart(c) for c in part], columns=CHART_TYPE.names)


@F.pandas_udf(SHAPE_TYPE)
def measure_chart(content: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Shape of each chart without its nodes, one struct per chart."""
    for part in in_parts(content):
        charts = map(walk_chart, part)
        yield pd.DataFrame([[chart[name] for name in SHAPE_TYPE.names] for chart in charts], columns=SHAPE_TYPE.names)


# A filter on the result must not make Spark parse each chart a second time.
parse_chart = parse_chart.asNondeterministic()
measure_chart = measure_chart.asNondeterministic()
