"""Compression of vectors into short codes, one number per part of a vector.

Vectors are cut into equal parts. Each part position has a codebook of a few
entries, and a part is stored as the number of its nearest entry. The codebooks are
fitted to all vectors in whole numbers, so that every run and every machine makes
the same codes.

Most entries are far from any given part. Space is divided into a grid, and the first
part in a grid cell settles which entries can be nearest anywhere in that cell:
those whose least distance to the cell is not above the greatest distance of another.
Later parts in the cell are compared with these entries only. Cells are found by a
hash of their place; a part whose cell shares its hash with another one is compared
with all entries.

Vectors that are null or hold null or non-finite components are left out. Repeated
rows count as often as they occur; of equal ids the smaller vector comes first, and rows
without an id come last. With fewer vectors than entries the codebooks are shorter.
All vectors must have one length that the number of parts divides; components beyond
the range in which squared distances are exact end the job with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.tables import cut, read

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Grid cells that a task remembers for each part position before it starts anew.
REMEMBERED = 1 << 17

_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` (with a column ``embedding``) without those that can't be encoded."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """floor(SCALE * x) of every component, one row per vector of ``width`` components."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) != len(column) * width or (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError(f"vectors must all have {width} components")
    values = np.floor(values * SCALE)
    # Differences squared, summed over a part and numbered by entry must stay below 2**63.
    if len(values) and np.abs(values).max() >= (2**61 / width / ENTRIES) ** 0.5 / 2:
        raise ValueError("components are too large for exact distances")
    return values.astype(np.int64).reshape(len(column), width)


class Cells:
    """Nearest entries of one codebook, with the candidates of each grid cell remembered."""

    def __init__(self, book: np.ndarray):
        self.book = book
        # Cells about as wide as the entries are apart along one axis.
        self.shift = int(max(1.0, float(book.std(axis=0).mean()))).bit_length() - 1
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, self.book.shape[1]), np.int64)
        self.candidates = np.zeros((0, len(self.book)), bool)

    def _learn(self, keys: np.ndarray, cells: np.ndarray) -> None:
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        below, above = low - self.book, self.book - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.cells = np.concatenate([self.cells, cells])[order]
        self.candidates = np.concatenate([self.candidates, least <= most.min(axis=1, keepdims=True)])[order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest entry, squared distance) of each part; the lower number wins ties."""
        cells = parts >> self.shift
        keys = np.zeros(len(parts), np.uint64)
        for k in range(parts.shape[1]):
            keys = (keys ^ (keys >> np.uint64(29)) ^ cells[:, k].view(np.uint64)) * _PRIMES[k % len(_PRIMES)]
        found, first = np.unique(keys, return_index=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = ~np.isin(found, self.keys, assume_unique=True)
        if new.any():
            self._learn(found[new], cells[first[new]])
        at = np.searchsorted(self.keys, keys)
        candidates = self.candidates[at]
        candidates[(self.cells[at] != cells).any(axis=1)] = True
        part, entry = np.nonzero(candidates)
        distance = ((parts[part] - self.book[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(part, np.arange(len(parts)))
        best = np.minimum.reduceat(distance * len(self.book) + entry, starts) if len(parts) else np.zeros(0, np.int64)
        return best % len(self.book), best // len(self.book)


def _parts(vectors: np.ndarray, books: np.ndarray) -> list[np.ndarray]:
    return [np.ascontiguousarray(p) for p in np.split(vectors, len(books), axis=1)]


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part position, entry, component) of ``vectors`` (vec_id, embedding); None without vectors.

    Entries start as the parts of the vectors with the smallest ids. Each round moves every
    entry to the mean, rounded down, of the parts nearest to it. Tasks add up their own
    parts, so a round returns one row per component of the codebooks.
    """
    vectors = usable(vectors.select("vec_id", "embedding"))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    if not len(first):
        return None
    width = len(first[0])
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    books = np.stack(np.split(whole_numbers(first, width), parts, axis=1))
    for _ in range(rounds):
        totals = vectors.select("embedding").mapInArrow(_sums(books), "slot int, total long").groupBy("slot").agg(F.sum("total").alias("total"))
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for slot, total in totals.collect():
            sums.flat[slot] = total
        count = sums[..., -1:]
        books = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)
    return books


def _sums(books: np.ndarray):
    """Per task: the sum of the parts nearest to each entry, followed by their count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Cells(b) for b in books]
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            vectors = whole_numbers(batch["embedding"], books.shape[0] * books.shape[2])
            for own, grid, part in zip(sums, grids, _parts(vectors, books), strict=True):
                np.add.at(own, grid.nearest(part)[0], np.hstack([part, np.ones((len(part), 1), np.int64)]))
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(sums.flat[slots])], ["slot", "total"])

    return run


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, ``code`` (two hexadecimal digits per part) and ``error``, the squared distance between vector and code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Cells(b) for b in books]
        for batch in batches:
            numbers = whole_numbers(batch["embedding"], books.shape[0] * books.shape[2])
            found = [grid.nearest(part) for grid, part in zip(grids, _parts(numbers, books), strict=True)]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            size = 2 * len(books)
            codes = [digits[k:k + size] for k in range(0, len(digits), size)]
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(error, pa.int64())],
                                             ["vec_id", "label", "code", "error"])

    kept = usable(vectors.select("vec_id", "label", "embedding"))
    return kept.mapInArrow(run, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks, by part position, entry and component."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """Code and error of every vector, with the error summed over all vectors of its label (those without one together)."""
    books = fit(vectors)
    if books is None:
        books = np.zeros((PARTS, 1, 1), np.int64)
        vectors = vectors.where(F.lit(False))
    codes = cut(encode(vectors, books))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")))


def vector_codes_job(spark: SparkSession, path: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress(read(spark, path, "embeddings"))
