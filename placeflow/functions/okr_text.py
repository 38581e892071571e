"""Reading the rule text of OKR bonus plans.

A rule is short Chinese prose made of clauses. A clause either gives points for
an activity (``推荐报告2分``) or says what a result pays (``6-10分一半奖金``,
``60万以上奖励4000``, ``季度回款达到90万，奖金3000元``). Both are read with column
expressions, clause by clause.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"(\d+(?:\.\d+)?)"
UNIT = r"(万|分|个|份|%)"
SEPARATORS = "[,，;；]"


def _found(text: Column, pattern: str, group: int = 1) -> Column:
    """The group's text, null where the pattern doesn't occur."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def activity_of(text: Column) -> Column:
    """The counted activity that a text speaks of: ``cvs``, ``interviews``, ``offers`` or null."""
    return (F.when(text.rlike("推荐|简历"), "cvs").when(text.contains("面试"), "interviews")
            .when(F.lower(text).contains("offer"), "offers"))


def points(rule: Column) -> Column:
    """``array<struct<activity, points>>``: clauses that name an activity and end in its points."""
    read = F.transform(F.split(F.coalesce(rule, F.lit("")), SEPARATORS), lambda clause: F.struct(
        activity_of(clause).alias("activity"), _found(clause, NUMBER + r"\s*分\s*$").cast("double").alias("points")))
    return F.filter(read, lambda p: p["activity"].isNotNull() & p["points"].isNotNull())


def bands(rule: Column) -> Column:
    """``array<struct<low, high, unit, amount, share>>``: what a result from ``low`` to below ``high`` pays.

    ``amount`` is money; ``share`` is a part of the full bonus (none, half, all).
    """
    # An award that stands in a clause of its own belongs to the condition before it.
    clauses = F.split(F.regexp_replace(F.coalesce(rule, F.lit("")), SEPARATORS + r"\s*(?=奖)", ""), SEPARATORS)

    def band(clause: Column) -> Column:
        span = NUMBER + r"\s*[-~至]\s*" + NUMBER + r"\s*" + UNIT
        bound = _found(clause, NUMBER + r"\s*" + UNIT).cast("double")
        below = clause.contains("以下")
        return F.struct(
            F.coalesce(_found(clause, span).cast("double"), F.when(below, 0.0).otherwise(bound)).alias("low"),
            F.coalesce(_found(clause, span, 2).cast("double"), F.when(below, bound)).alias("high"),
            _found(clause, NUMBER + r"\s*" + UNIT, 2).alias("unit"),
            _found(clause, r"奖[励金]\s*" + NUMBER).cast("double").alias("amount"),
            F.when(clause.contains("无"), 0.0).when(clause.contains("半"), 0.5).when(clause.contains("全额"), 1.0).alias("share"))

    return F.filter(F.transform(clauses, band), lambda b: b["low"].isNotNull() & (b["amount"].isNotNull() | b["share"].isNotNull()))


def payout(rule_bands: Column, actual: Column, target: Column, full: Column) -> Column:
    """What ``actual`` pays: the band with the highest start that holds it, 0 outside all bands.

    Percentages are of ``target``. Without bands, reaching the target pays ``full``.
    """
    def value(b: Column) -> Column:
        return F.when(b["unit"] == "%", F.try_divide(actual * 100, target)).otherwise(actual)

    holding = F.filter(rule_bands, lambda b: (value(b) >= b["low"]) & (b["high"].isNull() | (value(b) < b["high"])))
    paid = F.array_max(F.transform(holding, lambda b: F.struct(b["low"], F.coalesce(b["amount"], b["share"] * full).alias("paid"))))["paid"]
    by_target = F.when(actual >= target, full).otherwise(0.0)
    return F.when(actual.isNotNull(), F.when(F.size(rule_bands) > 0, F.coalesce(paid, F.lit(0.0))).otherwise(by_target))
