"""Forecast (open opportunity) reports.

A forecast's fee is its recorded fee, else package times rate; its probability
comes from the stage ladder. Summaries group one scan of the forecasts by
several dimensions at once by stacking (dimension, value) pairs before a
single aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, lit_date, month_label, percent_rate, strip
from placeflow.functions.rules import forecast_stage_rate
from placeflow.operators.ranking import global_rank
from placeflow.settings import DEFAULT
from placeflow.sources.tables import Tables, job


def forecast_values(forecasts: DataFrame) -> DataFrame:
    """Forecasts with ``fee``, ``probability`` and ``weighted`` value columns."""
    rate = percent_rate("fee_rate")
    fee = F.when(F.col("forecast_fee") > 0, F.col("forecast_fee").cast("double")).otherwise(
        F.coalesce(F.col("charge_package").cast("double") * rate / 100, F.lit(0.0)))
    out = forecasts.withColumn("fee", fee).withColumn("probability", forecast_stage_rate("last_stage").cast("double"))
    return out.withColumn("weighted", F.col("fee") * F.col("probability") / 100)


def forecast_summary(t: Tables) -> DataFrame:
    """Forecast counts, fees, weighted revenue and profit in total and by recruiter, stage and close month."""
    fv = forecast_values(t.forecasts)
    stage = strip("last_stage")
    dims = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("consultant").alias("dimension"), F.col("added_by_id").cast("string").alias("value")),
        F.struct(F.lit("stage").alias("dimension"),
                 F.when(stage.isNull() | (stage == ""), F.lit("unknown")).otherwise(stage).alias("value")),
        F.struct(F.lit("close_month").alias("dimension"), month_label("close_date").alias("value")),
    )
    stacked = fv.select("fee", "weighted", "probability", F.explode(dims).alias("d")).select(
        "fee", "weighted", "probability", "d.dimension", "d.value").filter(
        (F.col("dimension") != "close_month") | F.col("value").isNotNull())
    out = stacked.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("forecasts"), F.sum("fee").alias("total_fee"),
        F.sum("weighted").alias("weighted_revenue"), (F.sum("weighted") * 0.4).alias("estimated_profit"),
        F.avg("probability").alias("avg_probability"))
    return conform(out, "dimension string, value string, forecasts bigint, total_fee double, "
                        "weighted_revenue double, estimated_profit double, avg_probability double")


def forecast_detail_listing(t: Tables, users: Sequence[int] = (), stages: Sequence[str] = ()) -> DataFrame:
    """Forecast rows filtered by recruiters and stages, ranked by weighted value, with filtered totals."""
    fv = forecast_values(t.forecasts)
    if users:
        fv = fv.filter(F.col("added_by_id").isin(list(users)))
    if stages:
        fv = fv.filter(F.col("last_stage").isin(list(stages)))
    totals = fv.agg(F.sum("fee").alias("total_fee"), F.sum("weighted").alias("total_weighted"))
    ranked = global_rank(fv, [F.col("weighted").desc(), F.col("forecast_id").asc()], "rank")
    out = ranked.crossJoin(F.broadcast(totals)).select(
        "forecast_id", F.col("added_by_id").alias("user_id"), F.col("last_stage").alias("stage"), "fee",
        "probability", "weighted", "rank", "total_fee", "total_weighted")
    return conform(out, "forecast_id bigint, user_id bigint, stage string, fee double, probability double, "
                        "weighted double, rank int, total_fee double, total_weighted double")


def forecast_probability_audit(t: Tables) -> DataFrame:
    """Probability implied by fee against package and rate, and whether split amounts match the fee."""
    f = t.forecasts
    rate = percent_rate("fee_rate", default=None)
    base = F.col("charge_package").cast("double") * rate / 100
    fee = F.col("forecast_fee").cast("double")
    implied = F.when(base.isNull() | (base == 0) | fee.isNull(), F.lit(None)).otherwise(fee / base * 100)
    a = F.coalesce(F.col("assignments"), F.array())
    mismatch = F.exists(a, lambda e: F.abs(e["amount_before_tax"] - fee * e["ratio"]) > 0.01)
    out = f.select(
        "forecast_id", rate.alias("rate"), implied.alias("implied_probability"),
        F.aggregate(a, F.lit(0.0), lambda acc, e: acc + F.coalesce(e["amount_before_tax"], F.lit(0.0)))
        .alias("assignment_total"),
        F.aggregate(a, F.lit(0.0), lambda acc, e: acc + F.coalesce(e["ratio"], F.lit(0.0))).alias("ratio_total"),
        F.when(fee.isNull(), F.lit(None)).when(F.size(a) == 0, F.lit(False)).otherwise(
            F.coalesce(mismatch, F.lit(False))).alias("split_mismatch"),
    )
    return conform(out, "forecast_id bigint, rate double, implied_probability double, assignment_total double, "
                        "ratio_total double, split_mismatch boolean")


def salary_rule_cost(salary: F.Column, days: F.Column, multiplier: float = 3.0, positions: float = 6.0) -> F.Column:
    """Time-based recruiter cost: monthly salary x multiplier x days / 30 / positions handled."""
    return salary * multiplier * days / 30 / positions


def recruiter_salary(t: Tables, default: float = DEFAULT.default_salary) -> DataFrame:
    """``(r_user_id, r_salary)``: base pay, ``default`` when missing."""
    return t.recruiters.select(F.col("user_id").alias("r_user_id"),
                               F.coalesce(F.col("base_salary").cast("double"), F.lit(default)).alias("r_salary"))


def forecast_roi(t: Tables, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Per forecast: sunk recruiter cost so far, expected contribution, return and whether to continue."""
    fv = forecast_values(t.forecasts)
    jobs = t.job_orders.select(F.col("job_id").alias("j_id"),
                               F.coalesce(F.col("open_date"), F.to_date("date_added")).alias("start_date"))
    j = (fv.join(jobs, F.col("job_id") == F.col("j_id"), "left")
         .join(recruiter_salary(t), F.col("added_by_id") == F.col("r_user_id"), "left"))
    salary = F.when(F.col("r_user_id").isNull(), F.lit(DEFAULT.missing_recruiter_salary)).otherwise(F.col("r_salary"))
    days = F.coalesce(F.datediff(lit_date(as_of), F.col("start_date")), F.lit(0))
    sunk = F.when(F.col("start_date").isNull(), F.lit(0.0)).otherwise(salary_rule_cost(salary, days))
    out = j.select("forecast_id", "weighted", days.alias("days"), sunk.alias("sunk_cost"))
    out = out.withColumn("expected_mc", F.col("weighted") - F.col("sunk_cost")).withColumn(
        "roi", F.when(F.col("sunk_cost") > 0, F.col("expected_mc") / F.col("sunk_cost")).otherwise(F.lit(0.0))
    ).withColumn("keep_going", F.col("expected_mc") > 0)
    return conform(out, "forecast_id bigint, weighted double, days int, sunk_cost double, expected_mc double, "
                        "roi double, keep_going boolean")


forecast_summary_job = job(forecast_summary)
forecast_detail_listing_job = job(forecast_detail_listing)
forecast_probability_audit_job = job(forecast_probability_audit)
forecast_roi_job = job(forecast_roi)
