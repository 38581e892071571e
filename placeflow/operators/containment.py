"""Finding which texts contain which keys, without comparing every text with every key.

Texts are listed under each of their runs of three characters. A key can only be in texts that
have all of its runs, so it looks under the one that the fewest texts have, and only the texts found there
are searched for it. The work grows with the length of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.operators.substrings import substrings_of

RUN = 3


def _runs(text: str, lengths: Column) -> Column:
    return F.explode(substrings_of(F.col(text), lengths)).alias("run")


def contained(texts: DataFrame, text: str, keys: DataFrame, key: str) -> DataFrame:
    """Distinct pairs ``text``, ``key`` of which the first contains the second; nulls and empty keys are in no pair."""
    texts = texts.select(F.col(text).alias("text")).where("text IS NOT NULL").distinct()
    keys = keys.select(F.col(key).alias("key")).where("key <> ''").distinct()
    listed = texts.select("text", _runs("text", F.array(*map(F.lit, range(1, RUN + 1)))))
    sizes = listed.groupBy("run").agg(F.count(F.lit(1)).alias("texts"))
    own = keys.select("key", _runs("key", F.array(F.least(F.length("key"), F.lit(RUN)))))
    rarest = own.join(sizes, "run", "left").groupBy("key").agg(
        F.min_by("run", F.struct("texts", "run")).alias("run"), F.count_if(F.col("texts").isNull()).alias("missing")).where("missing = 0")
    return listed.join(rarest.select("key", "run"), "run").where(F.contains("text", "key")).select(F.col("text").alias(text), F.col("key").alias(key))
