"""Deals, forecasts and recruiter settings from uploaded files, for firms without access to their database.

Files come from the watched folders (see ``sources.watched_files``). Deals and forecasts are
kept by their id, settings as a history: what a person earned in a month is what the last file before
its end said.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.functions.columns import conform, lit_date, month_label, strip
from placeflow.functions.rules import file_stage_rate
from placeflow.plans.people import resolve_names
from placeflow.session import store_dir
from placeflow.settings import DEFAULT
from placeflow.sources import keyed_tables
from placeflow.sources.published import write_together
from placeflow.sources.tables import Tables
from placeflow.sources.watched_files import csv_cost_landing, date_of, field, import_watched_files, imported_rows, number_of

DEAL_COLUMNS = ("deal_id string, client_name string, consultant string, deal_date date, fee_amount decimal(18,2), "
                "actual_payment decimal(18,2), prior_year_collection decimal(18,2), collected_this_year decimal(19,2), "
                "payment_status string")
FORECAST_COLUMNS = "forecast_id string, consultant string, stage string, close_date date, fee double, probability double, weighted double"
SETTINGS = ["base_salary", "is_active", "join_date"]
LAST_MONTH = "2026-06"


def _kept_by_id(t: Tables, store: str, dataset: str, key: str, columns: dict[str, Column]) -> DataFrame:
    """The rows of a dataset's files, one per non-empty ``key``: that of the latest landing."""
    log = import_watched_files(t, store).where(F.col("last") & (F.col("dataset") == dataset) & (F.col("status") == "imported"))

    def rows(landings: DataFrame) -> DataFrame:
        found = imported_rows(log.join(landings, "landing_id", "left_semi"), store, [dataset])
        return found.select("landing_id", "landed_at", "row_no", *[c.alias(name) for name, c in columns.items()]).where(F.col(key).isNotNull())

    return keyed_tables.update(log.select("landing_id"), rows, key, f"{store}/{dataset}")


def deal_file_import(t: Tables, store: str) -> DataFrame:
    """Uploaded deals, with the money received this year apart from what was carried over."""
    def money(header: str) -> Column:
        return F.coalesce(number_of(field(header)), F.lit(0)).cast("decimal(18,2)")

    deals = _kept_by_id(t, store, "deals", "deal_id", {
        **{c: field(c) for c in ("deal_id", "client_name", "consultant", "payment_status")},
        "deal_date": date_of(field("deal_date")),
        **{c: money(c) for c in ("fee_amount", "actual_payment", "prior_year_collection")}})
    return conform(deals.withColumn("collected_this_year", F.col("actual_payment") - F.col("prior_year_collection")), DEAL_COLUMNS)


def forecast_file_import(t: Tables, store: str) -> DataFrame:
    """Uploaded forecasts; a missing fee follows from salary and rate, a missing probability from the stage."""
    found = _kept_by_id(t, store, "forecast", "forecast_id", {
        "forecast_id": field("预测编号"), "consultant": field("用户"), "stage": field("最新进展"), "close_date": date_of(field("预计成功时间")),
        **{c: number_of(field(header), "double") for c, header in (("rate", "费率"), ("stated_fee", "预计佣金"), ("package", "收费基数"), ("success", "成功率"))}})

    def percent(c: str) -> Column:
        return F.when(F.col(c) < 1, F.col(c) * 100).otherwise(F.col(c))

    derived = F.coalesce("package", F.lit(0.0)) * F.coalesce(percent("rate"), F.lit(DEFAULT.default_fee_rate)) / 100
    found = found.withColumns({
        "fee": F.when(F.coalesce("stated_fee", F.lit(0.0)) == 0, derived).otherwise(F.col("stated_fee")),
        "probability": F.when(F.coalesce("success", F.lit(0.0)) == 0, file_stage_rate("stage")).otherwise(percent("success"))})
    return conform(found.withColumn("weighted", F.col("fee") * F.col("probability") / 100), FORECAST_COLUMNS)


def settings_history(changes: DataFrame, key: str, day: str, settings: list[str]) -> DataFrame:
    """``key``, valid_from, valid_to and ``settings``: each change holds until the day before the next that differs.

    ``changes`` has one row per key and day.
    """
    in_order = Window.partitionBy(key).orderBy(day)
    now = F.struct(*settings)
    before = F.lag(now).over(in_order)
    kept = changes.withColumn("same", before.isNotNull() & before.eqNullSafe(now)).where(~F.col("same"))
    return kept.select(key, F.col(day).alias("valid_from"), F.date_sub(F.lead(day).over(in_order), 1).alias("valid_to"), *settings)


def recruiter_settings_import(t: Tables, store: str) -> DataFrame:
    """Salary, activity and join date of each recruiter as they were stated over time.

    Rows that name no recruiter are kept in the table ``unmatched``.
    """
    rows = imported_rows(import_watched_files(t, store), store, ["consultants"])
    active = F.lower(field("is_active", "在职")).isin("true", "1", "yes", "是", "在职")
    stated = rows.select(
        "landing_id", "landed_at", "row_no", field("name", "姓名").alias("name"),
        F.coalesce(number_of(field("base_salary", "底薪")), F.lit(Decimal(int(DEFAULT.default_salary)))).cast("decimal(18,2)").alias("base_salary"),
        F.coalesce(active, F.lit(True)).alias("is_active"), date_of(field("join_date", "入职日期")).alias("join_date"))
    people = resolve_names(stated.select(strip("name").alias("name")).where("name IS NOT NULL").distinct(), t.recruiters)
    named = stated.join(people.select("name", "user_id"), "name", "left")
    last = F.max_by(F.struct(*SETTINGS), F.struct(*keyed_tables.ORDER)).alias("last")
    days = named.where("user_id IS NOT NULL").groupBy("user_id", F.to_date("landed_at").alias("day")).agg(last).select("user_id", "day", "last.*")
    folders = write_together(t.spark, f"{store}/settings", uuid.uuid4().hex, {
        "history": lambda: settings_history(days, "user_id", "day", SETTINGS), "unmatched": lambda: named.where("user_id IS NULL").drop("user_id")})
    return conform(t.spark.read.parquet(folders["history"]),
                   "user_id bigint, valid_from date, valid_to date, base_salary decimal(18,2), is_active boolean, join_date date")


def historical_salary_cost(history: DataFrame, last_month: str = LAST_MONTH, multiplier: int = int(DEFAULT.cost_multiplier)) -> DataFrame:
    """Per month up to ``last_month``: active people on its last day, their salaries, and the cost assumed from them."""
    end = lit_date(dt.date.fromisoformat(f"{last_month}-01"))
    a_month = F.expr("INTERVAL 1 MONTH")

    def months(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last, a_month)).otherwise(F.array().cast("array<date>"))

    # The last month whose last day the span reaches.
    reached = F.when(F.last_day("valid_to") == F.col("valid_to"), F.trunc("valid_to", "month")).otherwise(F.add_months(F.trunc("valid_to", "month"), -1))
    spans = history.where("is_active").select("base_salary", F.explode(months(F.trunc("valid_from", "month"), F.least(reached, end))).alias("month"))
    totals = spans.groupBy("month").agg(F.count(F.lit(1)).alias("people"), F.sum("base_salary").alias("salaries"))
    every = history.agg(F.trunc(F.min("valid_from"), "month").alias("first")).where("first IS NOT NULL").select(F.explode(months(F.col("first"), end)).alias("month"))
    out = every.join(totals, "month", "left").fillna(0, ["people"]).withColumn("salaries", F.coalesce("salaries", F.lit(0)).cast("decimal(38,2)"))
    return conform(out.select(month_label("month").alias("month"), "people", "salaries", (F.col("salaries") * multiplier).alias("cost")),
                   "month string, people bigint, salaries decimal(38,2), cost decimal(38,2)")


def upload_to_profit(t: Tables, store: str) -> DataFrame:
    """Deals, cash, costs, profit and expected revenue per month, all from uploaded files."""
    deals, forecasts, costs = deal_file_import(t, store), forecast_file_import(t, store), csv_cost_landing(t, store)
    measures = {"deals": F.lit(1), **dict.fromkeys(("fees", "collected", "carried_over", "salary_cost", "reimbursement_cost", "fixed_cost"), F.lit(Decimal(0))),
                "expected_revenue": F.lit(0.0)}

    def stacked(rows: DataFrame, day: str, **own: Column) -> DataFrame:
        return rows.select(month_label(day).alias("month"), *[own.get(m, F.lit(0) * zero).alias(m) for m, zero in measures.items()])

    rows = stacked(deals, "deal_date", deals=F.lit(1), fees=F.col("fee_amount"), collected=F.col("actual_payment"), carried_over=F.col("prior_year_collection"))
    rows = rows.union(stacked(costs, "booked_on", **{f"{kind}_cost": F.when(F.col("cost_type") == kind, F.col("amount")).otherwise(0)
                                                     for kind in ("salary", "reimbursement", "fixed")}))
    rows = rows.union(stacked(forecasts, "close_date", expected_revenue=F.col("weighted")))
    months = rows.groupBy("month").agg(*[F.sum(m).alias(m) for m in measures])
    profit = F.col("collected") - F.col("salary_cost") - F.col("reimbursement_cost") - F.col("fixed_cost")
    report = conform(months.withColumn("profit", profit),
                     "month string, deals bigint, fees decimal(38,2), collected decimal(38,2), carried_over decimal(38,2), salary_cost decimal(38,2), "
                     "reimbursement_cost decimal(38,2), fixed_cost decimal(38,2), profit decimal(38,2), expected_revenue double")
    folders = write_together(t.spark, f"{store}/profit", uuid.uuid4().hex, {"profit": lambda: report})
    return t.spark.read.parquet(folders["profit"])


def deal_file_import_job(spark: SparkSession, path: str) -> DataFrame:
    """Bring the deal table under the shared folder up to the files landed in ``path`` and return it."""
    return deal_file_import(Tables.at(spark, path), store_dir(spark, "watched", path))


def forecast_file_import_job(spark: SparkSession, path: str) -> DataFrame:
    """Bring the forecast table under the shared folder up to the files landed in ``path`` and return it."""
    return forecast_file_import(Tables.at(spark, path), store_dir(spark, "watched", path))


def recruiter_settings_import_job(spark: SparkSession, path: str) -> DataFrame:
    """Write the settings history from the files landed in ``path`` and return it."""
    return recruiter_settings_import(Tables.at(spark, path), store_dir(spark, "watched", path))


def historical_salary_cost_job(spark: SparkSession, path: str) -> DataFrame:
    """Cost of every past month from the salaries that the files landed in ``path`` state for it."""
    return historical_salary_cost(recruiter_settings_import_job(spark, path))


def upload_to_profit_job(spark: SparkSession, path: str) -> DataFrame:
    """Monthly profit from the files landed in ``path``."""
    return upload_to_profit(Tables.at(spark, path), store_dir(spark, "watched", path))
