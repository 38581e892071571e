"""Small hand-built tables in the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import DecimalType

from placeflow.sources.schemas import declared_schema
from placeflow.sources.tables import Tables

D = dt.date
T = dt.datetime


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s declared schema; columns missing from a row are null."""
    schema = declared_schema(table)

    def value(f, v):
        if v is not None and isinstance(f.dataType, DecimalType) and not isinstance(v, Decimal):
            return Decimal(str(v))
        return v

    data = [tuple(value(f, r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows) -> Tables:
    """A ``Tables`` over the given rows; every other table is present and empty."""
    from placeflow.sources.tables import ATS_TABLES
    frames = {name: frame(spark, name, rows.get(name, [])) for name in ATS_TABLES}
    return Tables.from_frames(spark, frames)
