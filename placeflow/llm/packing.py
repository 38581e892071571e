"""Packing of tokenised documents into as few training sequences as possible.

Only the number of pieces of each length matters for the plan, at most
``capacity`` numbers however large the corpus is. The plan takes the longest
length, looks up which single length, pair or triple of lengths fills the rest of
a sequence exactly, and uses that combination as often as the pieces last. What
has no exact complement is put into the fullest sequences that still have room.
Pieces then take their places by their number within their length.

Null and empty texts are documents with the end mark alone. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm.encoded_texts import encoded
from placeflow.llm.subwords import LOWER_CASE_WORDS, WordEncoder, vocabulary_path
from placeflow.llm.tables import cut, read

CAPACITY = 4096
END_ID = 1

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document's ids, each of ``capacity`` tokens but the last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, starts in encoded(batches, WordEncoder(vocabulary)):
            rows = []
            for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                rows += [(i, k, at, min(capacity, len(own) - at), zlib.crc32(own[at:at + capacity])) for k, at in enumerate(range(0, len(own), capacity))]
            document, *rest = map(np.array, zip(*rows, strict=True))
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(document)), *(pa.array(x, t) for x, t in zip(rest, types, strict=True))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, _PIECE)


class _Sums:
    """Finds lengths that are left and sum to a gap exactly."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self._index()

    def _index(self) -> None:
        """Which sums two of the lengths left make; as lengths run out it holds too many, never too few."""
        lengths = np.flatnonzero(self.left)
        self.pairs = np.zeros(2 * len(self.left), bool)
        for a in lengths:
            self.pairs[a + lengths] = True
        self.misses = 0

    def _pair(self, total: int, most: int) -> tuple[int, ...]:
        a = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        a = a[(self.left[a] > 0) & (self.left[total - a] > (2 * a == total))]
        return (int(a[0]), int(total - a[0])) if len(a) else ()

    def complement(self, gap: int) -> tuple[int, ...]:
        """One to three lengths, the longest first; none if no such lengths are left."""
        if self.left[gap]:
            return (gap,)
        if self.pairs[gap] and (found := self._pair(gap, gap)):
            return found
        a = np.arange(gap - 2, (gap - 1) // 3, -1)
        for a in a[(self.left[a] > 0) & self.pairs[gap - a]] if len(a) else a:
            self.left[a] -= 1
            found = self._pair(gap - int(a), int(a))
            self.left[a] += 1
            if found:
                return (int(a), *found)
            self.misses += 1
            if self.misses > 200:
                self._index()
        return ()


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) for ``counts`` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    full: list[tuple[tuple[int, ...], int]] = []
    alone: list[tuple[int, int]] = []
    sums = _Sums(left)
    for length in range(capacity, 0, -1):
        while left[length]:
            if length == capacity:
                full.append(((length,), int(left[length])))
                left[length] = 0
                break
            left[length] -= 1
            rest = sums.complement(capacity - length)
            left[length] += 1
            if not rest:
                alone.append((length, int(left[length])))
                left[length] = 0
                break
            combination = (length, *rest)
            times = min(int(left[x]) // combination.count(x) for x in set(combination))
            full.append((combination, times))
            for x in combination:
                left[x] -= times
    # Best fit of the rest, longest first: open sequences by their free room.
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    free: list[int] = []

    def put(kind: tuple[int, ...], times: int) -> None:
        room = capacity - sum(kind)
        if room not in rooms:
            rooms[room] = []
            insort(free, room)
        rooms[room].append((kind, times))

    for length, count in alone:
        opened = []
        while count:
            k = bisect_left(free, length)
            if k == len(free):
                fit = capacity // length
                if count >= fit:
                    opened.append(((length,) * fit, count // fit))
                if count % fit:
                    opened.append(((length,) * (count % fit), 1))
                break
            room = free[k]
            kind, times = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
                free.pop(k)
            used = min(times, count)
            if times > used:
                put(kind, times - used)
            put((*kind, length), used)
            count -= used
        for kind, times in opened:
            put(kind, times)
    return full + [x for room in rooms.values() for x in room]


def _places(sequences: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length, which numbers of its pieces go to which sequences and where in them."""
    taken: dict[int, int] = {}
    rows, first = [], 0
    for kind, times in sequences:
        offset = 0
        for length in kind:
            number = taken.get(length, 0)
            rows.append((length, number, first, offset))
            taken[length] = number + times
            offset += length
        first += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 48) + table[:, 1], "number": table[:, 1], "first": table[:, 2], "offset": table[:, 3]}


def pack(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``rows`` (doc_id, piece, length, ..) with sequence_id and offset."""
    spark = rows.sparkSession
    blocks = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = cut(rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int")))
    counts = rows.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("length", "block", F.coalesce(before, F.lit(0)).alias("before"), "n")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan(totals, capacity))
    number = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece"))
    numbered = rows.withColumn("number", number).join(counts.drop("n"), ["length", "block"]).withColumn("number", F.col("number") - 1 + F.col("before"))
    numbered = numbered.select(*(c for c in rows.columns if c != "block"), "number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            k = np.searchsorted(places["key"], (batch["length"].to_numpy() << 48) + number, side="right") - 1
            sequence = places["first"][k] + number - places["number"][k]
            columns = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(sequence), pa.array(places["offset"][k])], [*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "number")
    return numbered.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def packed_sequences_job(spark: SparkSession, path: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(pieces(read(spark, path, "documents"), vocabulary_path(LOWER_CASE_WORDS)))
