"""Set-similarity join of documents: which texts share most of their word shingles.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is 0.8 or more. The join follows chosen paths:

1. Documents with equal sets are one record from here on.
2. In each of several repeated runs, every record follows a path: a node of the
   path samples one coordinate of the record's minima, and the shared token found
   there names the next node. Similar records share tokens, so they tend to stay
   together, while others part. Splitting stops as soon as a bucket is small. The first
   split uses the whole token, later ones the byte of it that the record's sketch keeps.
3. Small buckets are compared record by record, with short sketches. Buckets that
   never become small (very many similar texts) are compared in pairs of blocks. Of buckets with the
   same members one is compared.
4. Records joined by sketches form families. Within a family every pair is
   compared exactly, again in pairs of blocks, and linked records form classes.

A pair of similarity 0.8 stays together over four splits in two of five runs, so fourteen
runs miss fewer than one such pair in a thousand. Other similarities have numbers of runs and
splits and sketch limits of their own, by the same rules.
No pairs are written out: each task returns, per record, its number of links and one
link into its group.

Null and empty texts have no shingles; they are equal to one another and form one
class. A text of fewer than five words is one shingle. Repeated rows count as
copies, and rows without a doc_id as documents of their own; a class of such rows
alone has no class_id. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm import textbytes as tb
from placeflow.llm.tables import cut, group_starts, read, whole_groups
from placeflow.operators.components import components

SIMILARITY = 0.8
#: Splits after which even the commonest token's bucket is small, or holds copies that no split parts.
DEPTH = 4
#: Share of the pairs at the wanted similarity that come together in some run.
RECALL = 0.999
COORDINATES = 128
#: Records compared with one another in one task; larger buckets are split further or compared in pairs of blocks.
BLOCK = 256
#: The same for sketches, which are short; the larger the block, the fewer times a sketch is sent.
SKETCH_BLOCK = 2048
#: More runs than these are never made; where a similarity would need them, paths are shorter.
MOST_RUNS = 64
#: So many rows (of some 50 bytes) are sent to every task rather than moving all texts to them.
FEW = 200_000
SLICE_BYTES = 200_000
#: Bytes of a shingle's hash in exact comparisons: of a million shingles, one is taken for another's by chance.
SHINGLE_BYTES = 5

_U = np.uint64
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**63, COORDINATES, dtype=np.uint64) * _U(2) + _U(1)
_TERMS = _RANDOM.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_RECORD = "doc_id long, row_key binary, first_key long, second_key long, size int, starts array<long>, sketch binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingles, first of each document)."""
    values, starts = tb.shingles(data, offsets)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(starts)))


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest hash of each set under every one of the universal hash functions."""
    out = np.zeros((len(starts) - 1, COORDINATES), np.uint64)
    full = np.diff(starts) > 0
    if full.any():
        for j in range(COORDINATES):
            out[full, j] = np.minimum.reduceat(values * _FACTORS[j] + _TERMS[j], starts[:-1][full])
    return out


def runs_for(splits: int, similarity: float = SIMILARITY) -> int:
    """Runs after which a share RECALL of the pairs has stayed together over ``splits`` splits at least once."""
    return math.ceil(math.log(1 - RECALL) / math.log(1 - min(similarity, 0.999) ** splits))


def depth_for(similarity: float) -> int:
    """The most splits for which MOST_RUNS runs are enough."""
    return max([1, *(d for d in range(1, DEPTH + 1) if runs_for(d, similarity) <= MOST_RUNS)])


def sketch_limit(similarity: float) -> float:
    """Share of coordinates in which sketches must agree before a pair is compared exactly: four standard errors below the similarity."""
    return max(0.02, similarity - 4 * math.sqrt(similarity * (1 - similarity) / COORDINATES))


def _starts(minima: np.ndarray, runs: int) -> np.ndarray:
    """Node of every run after its first split, [record, run]; each run samples a coordinate of its own, as long as there are some."""
    out = np.empty((len(minima), runs), np.uint64)
    for run in range(runs):
        out[:, run] = tb.mix(tb.mix(minima[:, run % COORDINATES]) + _U(run))
    return out


def records_of(batches: Iterator[pa.RecordBatch], name: str, keys_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Keys of each text's set, its sketch, and under ``name`` what ``keys_of`` makes of its minima."""
    for batch in batches:
        data, offsets = tb.utf8(batch["text"])
        for a, b in tb.slices(offsets, SLICE_BYTES):
            values, starts = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            minima = _minima(values, starts)
            sums = [np.concatenate([[_U(0)], np.cumsum(x)]) for x in (tb.mix(values), tb.mix(values + _U(11)))]
            keys = [(x[starts[1:]] - x[starts[:-1]]).view(np.int64) for x in sums]
            own = keys_of(minima)
            sketch = (tb.mix(minima) & _U(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(a, b - a), batch["row_key"].slice(a, b - a), *map(pa.array, keys), pa.array(np.diff(starts).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * own.shape[1]), pa.array(own.view(np.int64).ravel())),
                 pa.array([x.tobytes() for x in sketch], pa.binary())],
                ["doc_id", "row_key", "first_key", "second_key", "size", name, "sketch"])


def in_blocks(members: DataFrame, key: str, count: str, block: int = BLOCK) -> DataFrame:
    """``members`` once for each pair of blocks that it takes part in.

    A bucket of up to ``block`` rows is one block. A larger one is split, and every
    pair of its blocks meets in a task, so that no task holds the whole bucket.
    """
    blocks = F.ceil(F.col(count) / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return members.withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).drop("other", "blocks").repartition(
        key, "i", "j").sortWithinPartitions(key, "i", "j")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member that each of n members is connected with over the links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    return root


def _alike(batches: Iterator[pa.RecordBatch], limit: float) -> Iterator[pa.RecordBatch]:
    """Links (u, v) that join the records of a bucket whose sketches agree."""
    for table in whole_groups(batches, ["node", "i", "j"], 4096):
        sketch = np.frombuffer(tb.utf8(table["sketch"])[0], np.uint8).reshape(-1, COORDINATES)
        ids = table["id"].to_numpy()
        starts = np.append(group_starts(table, ["node", "i", "j"]), len(ids))
        position = np.arange(len(ids))
        left = np.repeat(starts[1:], np.diff(starts)) - position - 1  # members after each one in its bucket
        root = position
        for a, b in tb.slices(np.concatenate([[0], np.cumsum(left)]), 100_000):
            x = np.repeat(position[a:b], left[a:b])
            y = tb.ragged(position[a:b] + 1, left[a:b])
            apart = root[x] != root[y]  # records joined already need no comparison
            x, y = x[apart], y[apart]
            near = (sketch[x] == sketch[y]).mean(axis=1, dtype=np.float32) >= limit
            if near.any():
                root = _roots(len(ids), np.concatenate([position, x[near]]), np.concatenate([root, y[near]]))
        joined = root != position
        yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["u", "v"])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets."""
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    often = count > 1
    column = (np.cumsum(often) - 1)[column][(kept := often[column])]
    row, wide = row[kept], int(often.sum())
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = 8192
    for first in range(0, wide, step):
        part = slice(*np.searchsorted(column, [first, first + step]))
        matrix = np.zeros((len(sets), min(step, wide - first)), np.float32)
        matrix[row[part], column[part] - first] = 1
        out += matrix @ matrix.T
    return out


def _widened(short: np.ndarray) -> np.ndarray:
    """Shingles of SHINGLE_BYTES bytes as integers."""
    out = np.zeros((len(short) // SHINGLE_BYTES, 8), np.uint8)
    out[:, :SHINGLE_BYTES] = short.reshape(-1, SHINGLE_BYTES)
    return out.view(np.uint64).ravel()


def _linked(similarity: float):
    """Per record: the copies it is linked with in this pair of blocks, and a link into its class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["family", "i", "j"]
        for table in whole_groups(batches, keys, 64):
            starts = np.append(group_starts(table, keys), table.num_rows)
            columns = {k: table[k].to_numpy() for k in ("id", "own", "i", "j", "copies")}
            raw, offsets = tb.utf8(table["shingles"])
            out = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                sets = [_widened(raw[offsets[k]:offsets[k + 1]]) for k in range(a, b)]
                own, ids = columns["own"][a:b], columns["id"][a:b]
                common, size = _shared(sets), np.array([len(x) for x in sets], np.float64)
                linked = common >= similarity * (size[:, None] + size - common) - 1e-6
                np.fill_diagonal(linked, False)
                if columns["i"][a] != columns["j"][a]:
                    linked &= own[:, None] != own  # pairs of one block are compared where it meets itself
                x, y = np.nonzero(np.triu(linked))
                out.append((ids, linked @ columns["copies"][a:b], ids[_roots(b - a, x, y)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], ["id", "links", "root"])

    return run


def _set_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tb.utf8(batch["text"])
        for a, b in tb.slices(offsets, SLICE_BYTES):
            values, starts = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            short = values.view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES]
            sets = pa.array([short[s:e].tobytes() for s, e in zip(starts[:-1], starts[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[k].slice(a, b - a) for k in ("id", "family", "members", "copies")), sets],
                                             ["id", "family", "members", "copies", "shingles"])


def with_sketches(members: DataFrame, records: DataFrame) -> DataFrame:
    """``members`` (id, node and others) with their record's sketch; a record is looked up once, however many nodes it is in."""
    nodes = members.repartition("id").groupBy("id").agg(F.collect_list(F.struct(*[c for c in members.columns if c != "id"])).alias("nodes"))
    return nodes.join(records.select("id", "sketch"), "id").select("id", "sketch", F.explode("nodes").alias("m")).select("id", "sketch", "m.*")


def path_buckets(records: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, id, n): the bucket in which each record's path ends, in every run, with the bucket's size."""
    token = "substring(sketch, CAST(pmod(xxhash64(node), {}) AS INT) + 1, 1)".format(COORDINATES)
    depth, ended = depth_for(similarity), None
    members = records.select("id", F.explode("starts").alias("node"))
    for splits in range(1, depth + 1):
        counts = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        members = cut(members.join(counts, "node"))
        small = members if splits == depth else members.where(F.col("n") <= BLOCK)
        ended = small if ended is None else ended.union(small)
        members = members.where(F.col("n") > BLOCK)
        if splits == depth or members.limit(1).count() == 0:
            return ended.select("node", "id", "n")
        members = with_sketches(members.select("id", "node"), records).select("id", F.expr(f"xxhash64(node, {token})").alias("node"))


def shared(members: DataFrame) -> DataFrame:
    """``members`` (node, id) of nodes with more than one, and ``n``, how many. Few such nodes are sent to the members."""
    counts = cut(members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"))
    return members.join(F.broadcast(counts) if counts.count() <= FEW else counts, "node")


def different(buckets: DataFrame) -> DataFrame:
    """``buckets`` (node, id, n) without those whose members are the same as another's."""
    members = buckets.groupBy("node").agg(F.first("n").alias("n"), F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b"))
    return buckets.join(members.groupBy("n", "a", "b").agg(F.min("node").alias("node")).select("node"), "node")


def row_key() -> F.Column:
    """128 bits, equal for repeated rows only."""
    parts = [F.when(F.col(c).isNull(), "n").otherwise(F.concat(F.lit("="), F.col(c).cast("string"))) for c in ("doc_id", "text")]
    return F.unhex(F.md5(F.concat_ws(" ", *parts)))


def with_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (row_key and others) with their text from ``docs``; a repeated row is read once.

    Few rows are sent to where the texts are; for many, both sides are shuffled.
    """
    rows = F.broadcast(rows) if rows.count() <= FEW else rows
    return docs.select(row_key().alias("row_key"), "text").join(rows, "row_key").dropDuplicates(["row_key"])


def hashed(docs: DataFrame, records: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``records`` finds in every row of ``docs``, and the row's number ``row``, which tells equal rows apart."""
    found = docs.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(records, schema)
    return cut(found.withColumn("row", F.monotonically_increasing_id()))


def classes(docs: DataFrame, found: DataFrame, buckets: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """doc_id, row_key, class, class_id and links of every row of ``docs``.

    ``found`` holds the keys and sketches of the rows' sets. Of the rows with equal
    sets, one is the record that ``buckets`` brings together with others.
    """
    keys = ["first_key", "second_key", "size"]
    equal = cut(found.groupBy(keys).agg(
        F.min("row").alias("id"), F.min_by("row_key", "row").alias("row_key"), F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    records = cut(found.join(equal.where("size > 0").select("id"), F.col("row") == F.col("id")).drop("doc_id", "row_key", "row", *keys))
    blocks = in_blocks(with_sketches(different(buckets(records)), records), "node", "n", SKETCH_BLOCK)
    limit = sketch_limit(similarity)
    candidates = blocks.select("node", "i", "j", "id", "sketch").mapInArrow(lambda batches: _alike(batches, limit), "u long, v long").distinct()
    families = cut(components(candidates).select(F.col("node").alias("id"), F.col("root").alias("family")))
    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    families = families.join(sizes, "family").join(equal.select("id", "row_key", "copies"), "id")
    sets = with_texts(docs, families).mapInArrow(_set_bytes, "id long, family long, members long, copies long, shingles binary")
    linked = cut(in_blocks(sets, "family", "members").select("family", "i", "j", "id", "own", "copies", "shingles").mapInArrow(
        _linked(similarity), "id long, links long, root long"))
    roots = cut(components(linked.select(F.col("id").alias("u"), F.col("root").alias("v"))))
    least = roots.join(equal.select(F.col("id").alias("node"), "least"), "node").groupBy("root").agg(F.min("least").alias("class_id"))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    records = equal.join(roots.join(least, "root"), F.col("id") == F.col("node"), "left").join(links, "id", "left").select(
        *keys, F.coalesce("root", "id").alias("class"), F.coalesce("class_id", "least").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return found.select("doc_id", "row_key", *keys).join(records, keys).drop(*keys)


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    runs = runs_for(depth_for(similarity), similarity)
    found = hashed(docs, lambda batches: records_of(batches, "starts", lambda minima: _starts(minima, runs)), _RECORD)
    return classes(docs, found, lambda records: path_buckets(records, similarity), similarity)


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id (smallest doc_id of the class) and links (number of documents at least so similar) per document."""
    return _classes(docs, similarity).select("doc_id", "class_id", "links")


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of similar texts, with all its columns: the one with the smallest doc_id; null ids come last."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = _classes(docs, similarity).groupBy("class").agg(F.min(order).alias("first")).select("first.row_key")
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row")).join(first, "row_key").dropDuplicates(["row_key"]).select("row.*")


def similar_texts_job(spark: SparkSession, path: str) -> DataFrame:
    """The class of near copies and the number of links of every document."""
    return similar_texts(read(spark, path, "documents"))
