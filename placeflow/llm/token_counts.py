"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change holds a document as it was and as it is now: an insert has no old text, a
delete no new one, a revision both. Each batch of changes is reduced to signed sums
per group and stored under its own number. Totals are the sum of all batches, so
they never need the corpus again. A batch that is committed twice, by a retry or a
replay, replaces itself and counts once.

A null text on a side that exists (its ``version`` is not null) is an empty
document of no tokens. Null sources and languages form groups of their own.
A change under a tokenizer version whose vocabulary is not given fails.
Groups without documents left are dropped from the totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.encoded_texts import encoded
from placeflow.llm.subwords import ByteEncoder

GROUP = ["source", "lang", "version"]
_SIDE = "source string, lang string, version string, sign int, text string"


def count_tokens(rows: DataFrame, vocabularies: dict[str, str]) -> DataFrame:
    """source, lang, version, sign and ``tokens`` of each row's text under the byte-level vocabulary of its version.

    A version without a vocabulary is an error that names it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {version: ByteEncoder(path) for version, path in vocabularies.items()}
        for batch in batches:
            unknown = {v for v in pa.compute.unique(batch["version"]).to_pylist() if v not in encoders}
            if unknown:
                raise ValueError(f"no vocabulary for tokenizer version {', '.join(sorted(map(repr, unknown)))}")
            for version, encoder in encoders.items():
                own = batch.filter(pa.compute.equal(batch["version"], version))
                for part, _, starts in encoded([own] if own.num_rows else [], encoder):
                    yield pa.RecordBatch.from_arrays([*(part[c] for c in (*GROUP, "sign")), pa.array(np.diff(starts))], [*GROUP, "sign", "tokens"])

    return rows.select(*GROUP, "sign", "text").mapInArrow(run, "source string, lang string, version string, sign int, tokens long")


def signed(changes: DataFrame, vocabularies: dict[str, str]) -> DataFrame:
    """documents and tokens that ``changes`` (structs ``old`` and ``new`` of source, lang, version, text) add to each group."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("side")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("side")))
    rows = changes.select(F.explode(sides).alias("x")).select("x.side.source", "x.side.lang", "x.side.version", "x.sign", "x.side.text").where("version is not null")
    counted = count_tokens(rows, vocabularies)
    return counted.groupBy(GROUP).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def commit(folder: str, batch: int, deltas: DataFrame) -> None:
    """Store the sums of one batch; storing it again changes nothing."""
    deltas.coalesce(1).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch}")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version after all committed batches."""
    schema = "source string, lang string, version string, documents long, tokens long, batch long"
    batches = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    sums = batches.groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
