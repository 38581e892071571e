"""Sets of tables that change as one.

A run writes its tables to fresh folders and then publishes a version: the list of
all tables' names and folders, written as one small file. Readers take the last
version, so they never see half of a run, and a run that broke off leaves the tables
of the one before it in place. Folders of earlier versions stay until whoever owns the store removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.sources.tables import read_if_there

_VERSION = "version long, name string, folder string"


def published(spark: SparkSession, store: str) -> dict[str, str]:
    """Folder of each table in the last published version; empty before the first."""
    return _last(spark, store)[1]


def _last(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    versions = read_if_there(spark, f"{store}/versions")
    if versions is None:
        return 0, {}
    last = versions.agg(F.max("version")).first()[0]
    return last, {r["name"]: r["folder"] for r in versions.where(F.col("version") == last).collect() if r["name"]}


def publish(spark: SparkSession, store: str, folders: Mapping[str, str]) -> None:
    """Make ``folders`` (one per table name) the version that readers see."""
    version = _last(spark, store)[0] + 1
    rows = [(version, name, folder) for name, folder in folders.items()] or [(version, None, None)]
    spark.createDataFrame(rows, _VERSION).coalesce(1).write.mode("append").parquet(f"{store}/versions")


def write_together(spark: SparkSession, store: str, run: str, tables: Mapping[str, Callable[[], DataFrame]]) -> dict[str, str]:
    """Write every table to a folder of ``run`` and publish them when all are there."""
    folders = {name: f"{store}/{run}/{name}" for name in tables}
    for name, build in tables.items():
        build().write.parquet(folders[name])
    publish(spark, store, folders)
    return folders
