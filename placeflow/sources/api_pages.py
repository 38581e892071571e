"""Merging landed API result pages into flat records.

An extract API returns pages of ``{"currentpage", "totalpages", "result":
{"<object>": [...], "<related>": [...]}}``: the requested objects plus
side-loaded related objects referenced by id. Pages are landed as JSON text,
one row per page. Merging parses every page, keeps the last page's version of
each object and related object (by id), and attaches related fields, prefixed
with the relation name, along declared key paths with left joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, _parse_datatype_string


def page_schema(object_name: str, object_fields: str, related: dict[str, str]) -> StructType:
    """The page JSON schema for one object type and its side-loaded relations (fields as Spark DDL)."""
    result = [StructField(object_name, ArrayType(_parse_datatype_string(object_fields)))]
    result += [StructField(name, ArrayType(_parse_datatype_string(fields))) for name, fields in related.items()]
    return StructType([StructField("currentpage", LongType()), StructField("totalpages", LongType()),
                       StructField("result", StructType(result))])


def _latest(items: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id: the version from the highest page."""
    cols = [c for c in items.columns if c != "_page"]
    return items.groupBy(id_col).agg(F.max_by(F.struct(*cols), "_page").alias("o")).select("o.*")


def merge_pages(pages: DataFrame, object_name: str, object_fields: str, related: dict[str, str],
                paths: Sequence[tuple[str, str]], body: str = "body") -> DataFrame:
    """Flat records of ``object_name`` with related fields attached along ``paths``.

    ``paths`` lists ``(key column, relation)`` pairs in order; a key column may
    itself be an attached field (``client_owner_id``), so chains resolve in
    order. Attached fields are named ``<relation>_<field>``; the related id
    itself is the key column's value and is not repeated.
    """
    schema = page_schema(object_name, object_fields, related)
    parsed = pages.select(F.from_json(F.col(body), schema).alias("p")).select(
        F.col("p.currentpage").alias("_page"), "p.result")
    objects = _latest(parsed.select("_page", F.explode(f"result.{object_name}").alias("o")).select("_page", "o.*"))
    rel = {name: _latest(parsed.select("_page", F.explode(f"result.{name}").alias("o")).select("_page", "o.*"))
           for name in related}
    out = objects
    for key, name in paths:
        side = rel[name]
        side = side.select(F.col("id").alias("_rel_id"),
                           *[F.col(c).alias(f"{name}_{c}") for c in side.columns if c != "id"])
        out = out.join(side, out[key] == side["_rel_id"], "left").drop("_rel_id")
    return out
