"""Nearest neighbours by cosine, searched in learned partitions.

A bounded sample of vectors is linked to its nearest neighbours. The graph is cut
into partitions of equal size with few links between them, and a small network
learns to tell the partition of a vector's neighbours. It assigns every vector to its most
probable partition and sends each query to several, where all vectors are compared
exactly.

Equal vectors are compared once; only the smallest ids among them can be in a
result. Partitions and queries are split into blocks, so that a partition with very
many vectors is spread over tasks. Vectors that are null or zero, or hold null or
non-finite components, take no part. Of repeated rows with one id, one takes part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm.recurrent import Adam
from placeflow.llm.tables import cut, read

SAMPLE = 4096
PARTS = 32
PROBES = 22
NEIGHBOURS = 10
BLOCK = 8192
_HIDDEN = 128


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def balanced_parts(neighbours: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Partition of each node of a neighbour graph; sizes differ by a few nodes at most.

    Halves the graph again and again, each time by the order of its nodes along the
    slowest mode of a random walk, which keeps linked nodes on one side.
    """
    n, random = len(neighbours), np.random.default_rng(seed)
    out = np.zeros(n, np.int64)
    links = np.zeros((n, n), np.float32)
    links[np.arange(n)[:, None], neighbours] = 1
    links = np.maximum(links, links.T)
    share = 1
    while share < parts:
        for part in range(share):
            own = np.flatnonzero(out == part)
            if len(own) < 2:
                continue
            inner = links[np.ix_(own, own)]
            degree = inner.sum(axis=1) + 1
            mode = random.standard_normal(len(own)).astype(np.float32)
            for _ in range(60):
                mode = (inner @ mode + mode) / degree + mode
                mode -= (mode * degree).sum() / degree.sum()
                mode /= np.abs(mode).max() + 1e-20
            order = np.argsort(mode, kind="stable")
            out[own[order[len(own) // 2:]]] += share
        share *= 2
    return out


class Router:
    """Tells in which partitions a vector's neighbours probably are."""

    def __init__(self, sample: np.ndarray, parts: int = PARTS, steps: int = 400, seed: int = 0):
        random, sample = np.random.default_rng(seed), _unit(sample).astype(np.float32)
        near = sample @ sample.T
        np.fill_diagonal(near, -2)
        count = min(NEIGHBOURS, len(sample) - 1)
        neighbours = np.argpartition(-near, count - 1, axis=1)[:, :count] if count else np.zeros((len(sample), 0), np.int64)
        part = balanced_parts(neighbours, parts, seed)
        target = np.zeros((len(sample), parts), np.float32)
        np.add.at(target, (np.arange(len(sample))[:, None], part[neighbours]), 1)
        target[np.arange(len(sample)), part] += 1
        target /= target.sum(axis=1, keepdims=True)
        size = sample.shape[1]
        self.weights = {"a": (random.standard_normal((size, _HIDDEN)) * np.sqrt(2 / size) * 3).astype(np.float32), "b": np.zeros(_HIDDEN, np.float32),
                        "c": (random.standard_normal((_HIDDEN, parts)) * 0.05).astype(np.float32), "d": np.zeros(parts, np.float32)}
        optimizer = Adam(self.weights, 0.004)
        for _ in range(steps):
            rows = random.integers(0, len(sample), 256)
            x = sample[rows]
            hidden = np.maximum(x @ self.weights["a"] + self.weights["b"], 0)
            slope = (self._softmax(hidden) - target[rows]) / len(rows)
            below = slope @ self.weights["c"].T * (hidden > 0)
            optimizer.step({"a": x.T @ below, "b": below.sum(axis=0), "c": hidden.T @ slope, "d": slope.sum(axis=0)})

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.weights["c"] + self.weights["d"]
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        hidden = np.maximum(_unit(vectors).astype(np.float32) @ self.weights["a"] + self.weights["b"], 0)
        return np.argsort(-self._softmax(hidden), axis=1, kind="stable")


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array of double) of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & some, F.lit(False))).dropDuplicates(["vec_id"])


def nearest(vectors: DataFrame, queries: F.Column, k: int = 5, parts: int = PARTS, probes: int = PROBES, sample: int = SAMPLE) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the ``k`` nearest found of every vector for which ``queries`` holds."""
    rows = cut(usable(vectors))
    empty = "query_id long, rank int, vec_id long, score double"
    fitted = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    if fitted.num_rows < 2:
        return rows.sparkSession.createDataFrame([], empty)
    router = Router(_matrix(fitted["embedding"].combine_chunks()), parts)

    def routed(most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    order = router.order(_matrix(batch["embedding"]))[:, :most]
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]), pa.array(order.astype(np.int32).ravel()))
                    yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], lists], ["vec_id", "embedding", "parts"])

        return run

    schema = "vec_id long, embedding array<double>, parts array<int>"
    # A query is no candidate of its own, so one more than k of equal vectors can matter.
    among = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = cut(rows.withColumn("among", among).where(F.col("among") <= k + 1).drop("among").mapInArrow(routed(1), schema).select(
        "vec_id", "embedding", F.col("parts")[0].alias("part")))
    sizes = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}
    blocks = F.element_at(F.create_map(*[F.lit(x) for p in range(parts) for x in (p, -(-sizes.get(p, 0) // BLOCK))]), F.col("part"))
    index = index.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    # Small partitions count together until they hold enough candidates.
    held = F.create_map(*[F.lit(x) for p in range(parts) for x in (p, sizes.get(p, 0))])
    asked = rows.where(queries).mapInArrow(routed(parts), schema)
    before = F.expr("transform(parts, (p, i) -> slice(parts, 1, i))")
    asked = asked.withColumn("before", before).withColumn("probed", F.expr("arrays_zip(parts, before)")).select(
        "vec_id", "embedding", F.posexplode("probed").alias("place", "probe"))
    enough = F.aggregate(F.col("probe.before"), F.lit(0).cast("long"), lambda s, p: s + F.element_at(held, p))
    asked = asked.where((F.col("place") < probes) | (enough < 20 * k)).select("vec_id", "embedding", F.col("probe.parts").alias("part"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)).cast("int") - 1)))
    # Queries of a partition are spread as well: each task compares one share of them with one block.
    shares = max(1, -(-rows.where(queries).count() // BLOCK))
    asked = asked.withColumn("share", F.pmod(F.hash("vec_id"), F.lit(shares)))
    index = index.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def compare(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[np.ndarray, ...]] = []
        if len(candidates) and len(wanted):
            ids, own = candidates["vec_id"].to_numpy(), np.stack(candidates["embedding"].to_numpy())
            sizes = np.sqrt((own * own).sum(axis=1))
            unit = own / sizes[:, None]
            for query, vector in zip(wanted["vec_id"], wanted["embedding"], strict=True):
                size = np.sqrt((vector * vector).sum())
                rough = unit @ (vector / size)
                rough[ids == query] = -np.inf
                least = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
                close = np.flatnonzero(rough >= max(least, -2.0) - 1e-9)
                exact = (own[close] * vector).sum(axis=1) / (sizes[close] * size)
                order = np.lexsort((ids[close], -exact))[:k]
                out.append((np.full(len(order), query), ids[close][order], exact[order]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["part", "block", "share"]
    found = index.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(read(spark, path, "embeddings"), F.col("vec_id") % 50 == 0)
