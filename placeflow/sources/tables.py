"""Typed access to the landed tables.

``Tables`` hands out one DataFrame per table name. Reads are lazy Parquet
scans, so column pruning and filter pushdown reach the files. Tests build a
``Tables`` from in-memory frames with ``Tables.from_frames``.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The applicant tracking, cost and workbook tables the reports read.
ATS_TABLES = (
    "recruiters",
    "companies",
    "contracts",
    "job_orders",
    "submissions",
    "activities",
    "invoices",
    "forecasts",
    "org_charts",
    "candidates",
    "cost_lines",
    "sheet_cells",
)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Named DataFrames read from one folder of ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[tuple, DataFrame] = {}
        self._scalars: dict[tuple, dict] = {}
        # Persisted shared results are released when this object is garbage.
        weakref.finalize(self, _release, self._derived)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Tables":
        return cls(spark, path)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = self.spark.read.parquet(f"{self.path}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        out = Tables(self.spark, self.path, frames)
        return out

    def derived(self, key: tuple, build: Callable[[], DataFrame], checkpoint: bool = False) -> DataFrame:
        """A result shared by several reports, built once per ``Tables``.

        The result is persisted (memory, spilling to disk): the first job that
        needs it computes it, later plans read the stored blocks, and a lost
        executor's blocks are recomputed from lineage. With ``checkpoint`` the
        result is also written to the shared folder named by
        ``spark.checkpoint.dir`` and its lineage is cut; that is worth it where
        recomputation would re-run Python code.
        """
        if key not in self._derived:
            df = build().persist(StorageLevel.MEMORY_AND_DISK)
            if checkpoint:
                from placeflow.session import shared_dir
                shared_dir(self.spark)
                checkpointed = df.checkpoint(eager=True)
                df.unpersist()
                df = checkpointed
            self._derived[key] = df
        return self._derived[key]

    def scalar(self, key: tuple, build: Callable[[], DataFrame]) -> dict:
        """The single row of a one-row aggregate, computed once per ``Tables`` and kept as Python values.

        Used for firm-wide figures (a payment offset, a monthly cost) that
        many rows are compared with; they enter later plans as literals.
        """
        if key not in self._scalars:
            row = build().first()
            self._scalars[key] = row.asDict() if row is not None else {}
        return self._scalars[key]

    # Activities hold exact re-exports of some rows; reports count each
    # activity once. Copies are equal in every column, so filtering before
    # keeping one row per activity_id gives the same rows as filtering after,
    # and lets the predicate and the column pruning reach the Parquet scan.
    def activities_where(self, condition) -> DataFrame:
        """Activities matching ``condition``, one row per activity_id."""
        return self.table("activities").filter(condition).dropDuplicates(["activity_id"])

    def activities_of(self, kind: str, active_only: bool = True) -> DataFrame:
        cond = F.col("kind") == kind
        if active_only:
            cond = cond & (F.col("active") == 1)
        return self.activities_where(cond)


def _release(derived: dict) -> None:
    for df in derived.values():
        try:
            df.unpersist()
        except Exception:
            pass
    derived.clear()


def keep_tables(df: DataFrame, t: "Tables") -> DataFrame:
    """Keep ``t`` (and the shared results it persisted) alive as long as ``df`` is in use."""
    df._placeflow_tables = t
    return df


def job(fn: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap a ``Tables -> DataFrame`` report as a ``(spark, path)`` job with defaults."""

    def run(spark: SparkSession, path: str) -> DataFrame:
        t = Tables.at(spark, path)
        return keep_tables(fn(t), t)

    run.report = fn
    run.__name__ = f"{fn.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Run ``{fn.__name__}`` with default parameters over the tables in ``path``.\n\n{fn.__doc__ or ''}"
    return run
