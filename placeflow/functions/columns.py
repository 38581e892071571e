"""Column expressions shared by the reports.

All helpers return ``Column`` objects built from Spark's built-in functions,
so they compile into whole-stage generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode-aware."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    s = strip(c)
    return F.when(s == "", F.lit(None)).otherwise(s)


def display_name(en: str | Column = "english_name", cn: str | Column = "chinese_name") -> Column:
    """English and Chinese name joined by one space, nulls as empty, trimmed."""
    return strip(F.concat(F.coalesce(col(en), F.lit("")), F.lit(" "), F.coalesce(col(cn), F.lit(""))))


def display_name_parts(en: str | Column = "english_name", cn: str | Column = "chinese_name") -> Column:
    """Trimmed non-empty name parts joined by one space; null when both are missing."""
    joined = F.concat_ws(" ", blank_to_null(en), blank_to_null(cn))
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def is_active_status(c: str | Column = "status") -> Column:
    """Status is ``Active`` after trimming, ignoring case (null is not active)."""
    return F.coalesce(F.lower(strip(c)) == "active", F.lit(False))


def percent_rate(c: str | Column, default: float | None = 20.0) -> Column:
    """Fee rate in percent: fractions below 1 are scaled by 100.

    Null or non-positive rates become ``default`` (``None`` keeps them null).
    """
    r = col(c).cast("double")
    fallback = F.lit(default).cast("double") if default is not None else F.lit(None).cast("double")
    return F.when(r.isNull() | (r <= 0), fallback).when(r < 1, r * 100).otherwise(r)


def month_label(c: str | Column) -> Column:
    """Calendar month of a date or timestamp as ``YYYY-MM``."""
    return F.date_format(col(c), "yyyy-MM")


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def in_range(c: str | Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Date within optional inclusive bounds; with any bound, null dates fail."""
    d = col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= lit_date(start))
    if end is not None:
        cond = cond & (d <= lit_date(end))
    if start is not None or end is not None:
        cond = cond & d.isNotNull()
    return cond


def day_range(c: str | Column, start: dt.date | None, end: dt.date | None) -> Column:
    """A timestamp's calendar day within optional inclusive bounds.

    Written as plain comparisons of the timestamp with day boundaries, so the
    predicate reaches the Parquet scan (row-group skipping) where
    ``to_date(ts) BETWEEN ...`` would not. With any bound, nulls fail.
    """
    ts = col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    if start is not None or end is not None:
        cond = cond & ts.isNotNull()
    return cond


def safe_ratio(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """``num / den`` as double, ``default`` when the denominator is 0 or null."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(n / d)


def pct(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(n / d * 100)


def half_even(c: str | Column, scale: int = 0) -> Column:
    return F.bround(col(c).cast("double"), scale)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col(later), col(earlier))


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select columns in order and cast them to the declared types.

    ``spec`` is a comma-separated ``name type`` list, e.g.
    ``"user_id bigint, total decimal(38,2)"``.
    """
    cols = []
    for name, dtype in _split_spec(spec):
        cols.append(F.col(name).cast(_parse_datatype_string(dtype)).alias(name))
    return df.select(*cols)


def _split_spec(spec: str) -> list[tuple[str, str]]:
    parts, depth, cur = [], 0, ""
    for ch in spec:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    out = []
    for p in parts:
        name, dtype = p.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out

