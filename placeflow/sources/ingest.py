"""Loading landed extracts: typed tables, quarantine, re-export removal, profiles and landing history."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FractionalType, MapType, StructType

from placeflow.functions.columns import conform
from placeflow.sources.schemas import apply_declared
from placeflow.sources.tables import ATS_TABLES, Tables, job

LOAD_COLUMNS = "table_name string, rows_read bigint, rows_quarantined bigint, duplicates_dropped bigint, rows_loaded bigint"

# Reference checks: (table, column, referenced table, referenced column, only when not null).
REFERENCES = (
    ("submissions", "job_id", "job_orders", "job_id", False),
    ("activities", "submission_id", "submissions", "submission_id", False),
    ("invoices", "job_id", "job_orders", "job_id", True),
)

# Rows of a table that one task compares as a whole; it holds them all in memory.
TASK_ROWS = 250_000


def tasks_for(df: DataFrame) -> int:
    """Number of tasks among which to deal ``df``, so that a task's memory does not grow with the table."""
    return max(1, math.ceil(df.count() / TASK_ROWS))


def checked(t: Tables, table: str, *dealt: int | str) -> DataFrame:
    """The landed table in its declared types with a ``reason`` column (null for rows that pass).

    ``dealt`` is a number of tasks and the column by whose values to deal the rows among them.
    """
    df = apply_declared(t.table(table), table)
    if dealt:
        df = df.repartition(*dealt)
    first = df.columns[0]
    reason = F.when(F.col(first).isNull(), F.lit(f"null {first}"))
    for src, col, ref, ref_col, nullable in REFERENCES:
        if src != table:
            continue
        # Existence check against the distinct referenced keys; adaptive execution
        # broadcasts the key set when it is small and shuffles both sides otherwise.
        keys = t.table(ref).select(F.col(ref_col).alias("_ref")).distinct().withColumn("_found", F.lit(True))
        df = df.join(keys, df[col] == keys["_ref"], "left").drop("_ref")
        missing = F.col("_found").isNull()
        if nullable:
            missing = missing & F.col(col).isNotNull()
        reason = reason.when(missing, F.lit(f"{col} not in {ref}"))
    return df.withColumn("reason", reason).drop("_found")


def ats_extract_load(t: Tables, store: str, parallel: int = 4) -> DataFrame:
    """Write each landed table typed to ``store/<table>`` and its rejected rows to ``store/quarantine/<table>``.

    Identical activity rows are kept once. Every write overwrites, so a rerun
    or a restart after a failure produces the same tables. Returns the row
    counts per table, read back from what was written.
    """
    spark = t.spark

    def load(table: str) -> None:
        checked(t, table).filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{store}/quarantine/{table}")
        # Dealt by submission, activities can be checked and their copies removed in one place.
        dealt = (tasks_for(t.table(table)), "submission_id") if table == "activities" else ()
        good = checked(t, table, *dealt).filter(F.col("reason").isNull()).drop("reason")
        if table == "activities":
            good = good.distinct()
        good.write.mode("overwrite").parquet(f"{store}/{table}")

    # The tables load independently; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(load, ATS_TABLES))
    stats = []
    for table in ATS_TABLES:
        read = t.table(table).agg(F.count(F.lit(1)).alias("rows_read"))
        quarantined = spark.read.parquet(f"{store}/quarantine/{table}").agg(
            F.count(F.lit(1)).alias("rows_quarantined"))
        loaded = spark.read.parquet(f"{store}/{table}").agg(F.count(F.lit(1)).alias("rows_loaded"))
        stats.append(read.crossJoin(quarantined).crossJoin(loaded).select(
            F.lit(table).alias("table_name"), "rows_read", "rows_quarantined",
            (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_loaded")).alias("duplicates_dropped"),
            "rows_loaded"))
    return conform(reduce(DataFrame.unionByName, stats), LOAD_COLUMNS)


def ats_extract_load_job(spark: SparkSession, path: str) -> DataFrame:
    """Load the extracts in ``path`` into typed tables under the shared folder and report the counts."""
    from placeflow.session import store_dir
    return ats_extract_load(Tables.at(spark, path), store_dir(spark, "ats", path))


ats_extract_load_job.report = ats_extract_load


def counted_in_lots(rows: int = 100_000, size: int = 16 << 20):
    """A function that gives each column's number, values and how often they occur, per lot of some ``rows`` rows or ``size`` bytes."""
    def counts(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, column in enumerate(pa.Table.from_batches(held).columns):
            found = column.value_counts()
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(found), pa.int32()), found.field("values").cast(pa.string()), found.field("counts")], ["i", "v", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows or sum(b.nbytes for b in held) >= size:
                yield from counts(held)
                held = []
        if held:
            yield from counts(held)

    return run


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, data_type, rows, nulls, distinct_values)`` for each top-level column.

    The table is read once, as pairs of a column's number and a value in text form.
    Equal pairs are counted in lots of neighbouring rows, then over the table, in tasks
    whose number grows with it, so that no task holds all the values that it has met.
    """
    def text(f):
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            return F.to_json(f.name)
        if isinstance(f.dataType, BinaryType):
            return F.hex(f.name)
        # Adding 0 makes a negative zero equal to zero.
        return (F.col(f.name) + 0 if isinstance(f.dataType, FractionalType) else F.col(f.name)).cast("string")

    fields = df.schema.fields
    values = df.select(*[text(f).alias(str(i)) for i, f in enumerate(fields)])
    pairs = values.mapInArrow(counted_in_lots(), "i int, v string, n long").repartition(tasks_for(df), "i", "v")
    counted = pairs.groupBy("i", "v").agg(F.sum("n").alias("n")).groupBy("i").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct_values"))
    columns = df.sparkSession.createDataFrame([(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
                                              "i int, column_name string, data_type string")
    return columns.join(counted, "i", "left").fillna(0).select(
        F.lit(table).alias("table_name"), "column_name", "data_type", "rows", "nulls", "distinct_values")


def table_profile(t: Tables) -> DataFrame:
    """Profile every column of every landed table: type, rows, nulls and exact distinct values."""
    parts = [profile_table(t.table(name), name) for name in ATS_TABLES]
    return conform(reduce(DataFrame.unionByName, parts), "table_name string, column_name string, data_type string, "
                                                         "rows bigint, nulls bigint, distinct_values bigint")


def import_history(t: Tables) -> DataFrame:
    """Every landing of cost files and workbooks with its dataset, row count and whether it is current."""
    sheets = t.sheet_cells.groupBy(F.col("file_path").alias("path"), "imported_at").agg(
        F.count(F.lit(1)).alias("rows")).withColumn(
        "dataset", F.when(F.col("path").contains("/okr/"), "okr").when(F.col("path").contains("/finance/"), "statement")
        .otherwise("other"))
    costs = t.cost_lines.groupBy(F.col("source_file").alias("path"), "imported_at").agg(
        F.count(F.lit(1)).alias("rows")).withColumn(
        "dataset", F.when(F.col("path").contains("工资"), "payroll").when(F.col("path").contains("报销"), "reimbursement")
        .otherwise("cost"))
    landings = sheets.unionByName(costs)
    latest = landings.groupBy(F.col("path").alias("l_path")).agg(F.max("imported_at").alias("l_at"))
    out = landings.join(latest, F.col("path") == F.col("l_path")).withColumn(
        "is_latest", F.col("imported_at") == F.col("l_at"))
    return conform(out, "path string, imported_at timestamp, dataset string, rows bigint, is_latest boolean")


table_profile_job = job(table_profile)
import_history_job = job(import_history)
