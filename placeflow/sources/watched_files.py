"""Files landed in watched folders: routed to a dataset by name, read as CSV and imported once.

The import appends to two tables: ``rows`` holds the data rows of each batch,
partitioned by dataset, ``log`` every landing with its outcome. The log is written last, so rows
of a batch that failed halfway are never read. Of a file that landed again only
the rows of the last landing count, but for datasets that keep a history.
"""

from __future__ import annotations

import csv
import io
import sys
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from placeflow.functions.columns import blank_to_null, conform
from placeflow.functions.parts import in_parts
from placeflow.session import store_dir
from placeflow.sources.schemas import declared_schema
from placeflow.sources.tables import Tables, read_if_there
from placeflow.streaming.cost_ledger import VERSION, read_lines, write_batch

# Words in the name of a file or folder that tell its dataset; the first line with a hit decides.
DATASETS = (
    ("salary", ("salary", "工资", "薪资", "薪酬", "payroll")),
    ("reimburse", ("reimburse", "报销", "费用", "expense")),
    ("fixed", ("fixed", "固定", "奖金", "bonus", "房租", "rent", "admin", "行政")),
    ("deals", ("deal", "成单", "订单", "placement")),
    ("consultants", ("consultant", "顾问", "人员")),
    ("forecast", ("forecast", "预测")),
)
COSTS = ("salary", "reimburse", "fixed")
# Datasets of which every landing is kept, not only a path's last.
WITH_HISTORY = ("consultants",)
# Headers of cost files, by the ledger's columns.
COST_HEADERS = {"booked_on": ("date", "日期"), "category": ("category", "费用类型"), "consultant": ("consultant", "顾问"),
                "department": ("department", "部门"), "amount": ("amount", "金额"), "description": ("note", "备注")}
_ROWS = "landing_id long, header array<string>, row_no int, fields array<string>, batch string, dataset string"
DATE = r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{1,2}/\d{1,2})$"
NUMBER = r"^[+-]?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?$"


class _Lines:
    """The lines of a file for a CSV reader, without the comments between records."""

    def __init__(self, text: str):
        self.lines = io.StringIO(text, newline="")
        self.between_records = True

    def __iter__(self) -> _Lines:
        return self

    def __next__(self) -> str:
        line = next(self.lines)
        while self.between_records and line.startswith("#"):
            line = next(self.lines)
        self.between_records = False
        return line


def records(content: bytes | None) -> list[list[str]]:
    """The records of a CSV file in UTF-8 or GBK, header first, without comments and blank lines.

    A comment is a line that starts with ``#`` where a record could start; what it says is never parsed.
    """
    data = content or b""
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = data.decode("gbk", "replace")
    csv.field_size_limit(sys.maxsize)
    lines, out = _Lines(text), []
    for record in csv.reader(lines):
        lines.between_records = True
        if len(record) > 1 or record and record[0].strip():
            out.append(record)
    return out


# Executors may not have this package installed: its functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def csv_records(content: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The records of each file; a few files at a time, as their fields take far more memory than their text."""
    for part in in_parts(content):
        yield part.map(records)


def dataset_of(name: Column) -> Column:
    """The dataset that a file or folder name tells, or null."""
    low = F.lower(name)
    return F.coalesce(*[F.when(low.rlike("|".join(words)), F.lit(dataset)) for dataset, words in DATASETS])


def routed(files: DataFrame) -> DataFrame:
    """The landings that are not left out, with their dataset and whether they are the ``last`` of their path.

    The file's own name decides, else the folders below ``watched``, outermost
    first, up to a folder of finance reports. Earlier landings appear for datasets WITH_HISTORY only.
    """
    # Found without the contents, which are read for the landings that count alone.
    last = files.groupBy("file_path").agg(F.max(F.struct("landed_at", "landing_id")).alias("last")).select("last.landing_id", F.lit(True).alias("last"))
    parts = F.split("file_path", "/")
    name = F.element_at(parts, -1)
    folders = F.slice(parts, 1, F.size(parts) - 1)
    below = F.slice(folders, F.array_position(folders, "watched").cast("int") + 1, F.size(folders))
    hits = F.array_compact(F.transform(below, lambda f: F.when(F.lower(f).contains("finance"), "").otherwise(dataset_of(f))))
    left_out = F.exists(folders, lambda f: F.lower(f) == "backup") | name.startswith("~$") | name.rlike("预算|实际")
    found = files.where(~left_out).withColumn("dataset", F.coalesce(dataset_of(name), F.nullif(F.get(hits, F.lit(0)), F.lit(""))))
    return found.join(last, "landing_id", "left").fillna(False, ["last"]).where(F.col("last") | F.col("dataset").isin(*WITH_HISTORY))


def import_watched_files(t: Tables, store: str) -> DataFrame:
    """Import the landings that ``store`` has not seen; return the log of all landings that count, and whether each is the ``last`` of its path."""
    files = routed(t.landed_files)
    log = read_if_there(t.spark, f"{store}/log")
    new = files if log is None else files.join(log.select("landing_id"), "landing_id", "left_anti")
    batch = uuid.uuid4().hex
    parsed = new.where("dataset IS NOT NULL").select("landing_id", "dataset", csv_records("content").alias("records"))
    rows = parsed.select("landing_id", "dataset", F.get("records", F.lit(0)).alias("header"),
                         F.posexplode("records").alias("row_no", "fields")).where("row_no > 0")
    rows.write.partitionBy("dataset").parquet(f"{store}/rows/batch={batch}")
    counts = t.spark.read.schema(rows.schema).parquet(f"{store}/rows/batch={batch}").groupBy("landing_id").agg(F.count(F.lit(1)).alias("rows"))
    status = F.when(F.col("dataset").isNull(), "skipped").when(F.col("rows") == 0, "failed").otherwise("imported")
    new.select("landing_id", "file_path", "landed_at", "dataset").join(counts, "landing_id", "left").fillna(
        0, ["rows"]).withColumn("status", status).write.parquet(f"{store}/log/batch={batch}")
    return t.spark.read.parquet(f"{store}/log").join(files.select("landing_id", "last"), "landing_id")


def imported_rows(log: DataFrame, store: str, datasets: Sequence[str]) -> DataFrame:
    """The data rows of the landings in ``log`` that belong to ``datasets``, with each landing's path and time."""
    landings = log.where(F.col("dataset").isin(*datasets)).select("landing_id", "batch", "file_path", "landed_at")
    rows = log.sparkSession.read.schema(_ROWS).parquet(f"{store}/rows")
    return rows.where(F.col("dataset").isin(*datasets)).join(landings, ["landing_id", "batch"])


def watched_folder_import(t: Tables, store: str) -> DataFrame:
    """Each path of the watched folders with its dataset, outcome and number of rows."""
    return conform(import_watched_files(t, store).where("last"), "file_path string, dataset string, status string, rows bigint")


def field(*names: str) -> Column:
    """The trimmed text under the first of the headers ``names`` that the file has and the row fills."""
    header = F.transform("header", lambda h: F.lower(F.trim(h)))
    return blank_to_null(F.coalesce(*[F.get("fields", F.array_position(header, n).cast("int") - 1) for n in names]))


def date_of(text: Column) -> Column:
    """2025-03-07 and 2025/3/7 as dates; anything else is null."""
    return F.when(text.rlike(DATE), F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"))


def number_of(text: Column, kind: str = "decimal(18,2)") -> Column:
    """A number that may carry thousands separators; anything else is null."""
    return F.when(text.rlike(NUMBER), F.replace(text, F.lit(","), F.lit("")).try_cast(kind))


def cost_lines(rows: DataFrame) -> DataFrame:
    """Imported rows of cost files as cost lines; columns go by header, dates and amounts that can't be read are null."""
    found = rows.select(F.col("file_path").alias("source_file"), "row_no", F.col("landed_at").alias("imported_at"),
                        F.col("file_path"), F.col("landed_at").alias("file_time"),
                        *[field(*names).alias(c) for c, names in COST_HEADERS.items()])
    found = found.withColumns({"booked_on": date_of(F.col("booked_on")), "amount": number_of(F.col("amount"))})
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in declared_schema("cost_lines") if f.name not in found.columns]
    return found.select("*", *missing)


def csv_cost_landing(t: Tables, store: str) -> DataFrame:
    """Cost lines of the watched folders' CSV files, kept in a cost ledger of their own."""
    spark, ledger = t.spark, f"{store}/ledger"
    log = import_watched_files(t, store).where(F.col("last") & F.col("dataset").isin(*COSTS))
    files = log.withColumn("file_time", F.col("landed_at"))
    seen = read_if_there(spark, f"{ledger}/manifest")
    if seen is not None:
        files = files.join(seen.select(*VERSION), VERSION, "left_anti")
    write_batch(cost_lines(imported_rows(files, store, COSTS)), f"csv-{uuid.uuid4().hex}", ledger, files.select(*VERSION))
    return conform(read_lines(spark, ledger).withColumnsRenamed({"imported_at": "landed_at", "description": "note"}).drop(
        "file_path").withColumnRenamed("source_file", "file_path"),
        "file_path string, row_no int, landed_at timestamp, booked_on date, cost_type string, category string, "
        "consultant string, department string, amount decimal(18,2), note string")


def watched_folder_import_job(spark: SparkSession, path: str) -> DataFrame:
    """Import the files landed in ``path`` into tables under the shared folder and report on each."""
    return watched_folder_import(Tables.at(spark, path), store_dir(spark, "watched", path))


def csv_cost_landing_job(spark: SparkSession, path: str) -> DataFrame:
    """Import the cost files landed in ``path`` into a ledger under the shared folder and return its lines."""
    return csv_cost_landing(Tables.at(spark, path), store_dir(spark, "watched", path))
