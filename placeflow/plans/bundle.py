"""The finance reports of one state of the tables, written and published as one bundle."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.functions.columns import conform
from placeflow.plans import deals, forecasts, listings
from placeflow.session import store_dir
from placeflow.sources.published import published, write_together
from placeflow.sources.tables import Tables

REPORTS = {
    "revenue_summary": deals.revenue_summary,
    "monthly_revenue": deals.monthly_revenue,
    "revenue_by_consultant": deals.revenue_by_consultant,
    "revenue_by_client": deals.revenue_by_client,
    "monthly_profit": deals.monthly_profit,
    "deal_detail_listing": listings.deal_detail_listing,
    "expense_detail_listing": listings.expense_detail_listing,
    "expense_breakdown": deals.expense_breakdown,
    "forecast_summary": forecasts.forecast_summary,
    "forecast_detail_listing": forecasts.forecast_detail_listing,
}


def report_bundle(t: Tables, store: str) -> DataFrame:
    """Write all reports and return how many rows each has.

    ``t`` lists the files of each table once, so that all reports see the same ones. The new bundle
    replaces the one in ``store`` when its last table is written.
    """
    folders = write_together(t.spark, store, uuid.uuid4().hex, {name: lambda r=report: r(t) for name, report in REPORTS.items()})
    counts = [t.spark.read.parquet(folder).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")) for name, folder in folders.items()]
    return conform(reduce(DataFrame.union, counts), "report string, rows bigint")


def read_report(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One report of the bundle in ``store``."""
    return spark.read.parquet(published(spark, store)[name])


def report_bundle_job(spark: SparkSession, path: str) -> DataFrame:
    """Write the bundle of the tables in ``path`` under the shared folder and count its rows."""
    return report_bundle(Tables.at(spark, path), store_dir(spark, "reports", path))
