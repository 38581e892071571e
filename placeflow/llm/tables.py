"""Small helpers shared by the corpus operators: inputs, lineage cuts and whole groups of rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.session import shared_dir


def read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


#: Size of the batches in which whole rows with their texts go through Python.
BATCH_BYTES = 4 << 20


def rows_with_text(docs: DataFrame, keep: Sequence[str], *more: Column) -> DataFrame:
    """``kept`` (a struct of the columns ``keep``), the text unless it is among them, and ``more``.

    Where the text is kept, it lies in memory four times: on both ways, in the JVM and in
    Python. The session's batches are then held to ``BATCH_BYTES``, from now on.
    """
    if "text" in keep:
        docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs.select(F.struct(*keep).alias("kept"), *(() if "text" in keep else ("text",)), *more)


def row_texts(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch of ``rows_with_text``."""
    return batch["text"] if "text" in batch.schema.names else batch["kept"].field("text")


def cut(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder, so that a lost executor costs nothing."""
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def fitted(sample: DataFrame, train: Callable[[pa.Table], object]) -> object | None:
    """What ``train`` makes of all rows of ``sample``, which must be bounded; None without rows.

    It runs in one task rather than in the driver: the texts and the training's arrays
    never enter the driver's memory, and a lost executor only repeats the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(pa.Table.from_batches(held)))], pa.binary())], ["model"])

    models = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(models[0]["model"]) if models else None


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last may have fewer) that hold whole groups.

    ``batches`` must be sorted by ``keys`` within the partition. Many small
    groups come together, so that they can be handled in one numpy pass.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        starts = group_starts(table, keys)
        last = int(starts[-1])
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
        held, count = rest.to_batches(), rest.num_rows if last else 0
    if held:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each run of equal ``keys`` (integer columns without nulls)."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
