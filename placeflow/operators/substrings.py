"""Substring keys for containment joins.

``a contains b`` has no equi-join form, and a theta join pairs every row of
one side with every row of the other. When the containing side is short text
(names, node texts), exploding it into all of its substrings turns the test
into an equality that hash-partitions like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def substrings(text: Column, min_len: int = 1, max_len: int | None = None) -> Column:
    """All distinct substrings of ``text`` with ``min_len`` to ``max_len`` characters (null-safe)."""
    s = F.coalesce(text, F.lit(""))
    n = F.length(s)
    top = n if max_len is None else F.least(n, F.lit(max_len))

    def from_start(i):
        longest = F.least(top, n - i + 1)
        return F.when(longest >= min_len, F.transform(
            F.sequence(F.lit(min_len), F.greatest(longest, F.lit(min_len))),
            lambda ln: s.substr(i, ln))).otherwise(F.array().cast("array<string>"))

    starts = F.when(n >= min_len, F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.flatten(F.transform(starts, from_start)))


def substrings_of(text: Column, lengths: Column) -> Column:
    """All distinct substrings of ``text`` whose length is in the array ``lengths`` (positive numbers).

    With the lengths that occur on the other side of a join this finds every
    match, and long texts give few strings.
    """
    n = F.length(text)
    return F.array_distinct(F.flatten(F.transform(
        F.filter(lengths, lambda size: size <= n),
        lambda size: F.transform(F.sequence(F.lit(1), n - size + 1), lambda start: text.substr(start, size)))))
