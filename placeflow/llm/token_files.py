"""Binary files of token ids, from which a document's ids are read by its number.

A folder holds the ids of a corpus, one document after another in ascending order of
``doc_id``. Each file has

* the ids of its documents, one after another, as little-endian integers of 2 or 4 bytes,
* where each document ends, and each document's id, as two ascending sequences in
  Elias-Fano code: about two bits a document plus the logarithm of the mean distance,
* a line of JSON with the places of these parts, and the line's length in 4 bytes.

The ``index`` beside the files is a Parquet table with one row per file: its name, its
documents and tokens and those of all files before it. Tasks write files under names of
their own and the index names those of the tasks that succeeded, so that a repeated or lost task
leaves no trace in what is read.

Files are reached through pyarrow's file systems, so a folder may lie on any of them.
Null and empty texts are documents with the end mark alone. Documents without an id come
first. Documents of one id stand next to each other, in no promised order; repeated rows are
written as often as they occur.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm import textbytes as tb
from placeflow.llm.encoded_texts import encoded
from placeflow.llm.subwords import LOWER_CASE_WORDS, WordEncoder, vocabulary_path
from placeflow.llm.tables import read
from placeflow.session import shared_dir

END_ID = 2
#: A file is closed once it holds so many ids or documents; a single document may have more ids.
FILE_TOKENS = 1 << 25
FILE_DOCUMENTS = 1 << 20
#: Ids that are read at once, unless a single document has more.
READ_TOKENS = 1 << 20
#: One value in so many has the place of its bit noted.
SELECT_EVERY = 512

_INDEX = "part int, number int, file string, documents long, tokens long"


class Ascending:
    """An ascending sequence of whole numbers in Elias-Fano code.

    The lower bits of each value are packed. The upper bits are a row of bits in which the
    i-th one stands at place i + upper(i). ``marks`` has the place of every SELECT_EVERY-th
    one, so that a value is found by looking at one short stretch.
    """

    def __init__(self, count: int, low_bits: int, first: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.count, self.low_bits, self.first, self.low, self.high, self.marks = count, low_bits, first, low, high, marks

    @classmethod
    def of(cls, values: np.ndarray) -> Ascending:
        """``values`` are ascending 64-bit integers."""
        first = int(values[0]) if len(values) else 0
        steps = values.view(np.uint64) - np.uint64(first % 2**64)
        span = int(steps[-1]) if len(values) else 0
        low_bits = max(0, (span // max(1, len(values))).bit_length() - 1)
        low = np.zeros((len(values), low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = steps >> np.uint64(bit) & np.uint64(1)
        ones = (steps >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1 if len(values) else 0, np.uint8)
        high[ones] = 1
        return cls(len(values), low_bits, first, np.packbits(low), np.packbits(high), ones[::SELECT_EVERY].astype("<u4"))

    def select(self, start: int, stop: int) -> np.ndarray:
        """The values numbered ``start`` to ``stop`` - 1."""
        if start >= stop:
            return np.zeros(0, np.int64)
        mark = start // SELECT_EVERY
        last = -(-stop // SELECT_EVERY)
        begin = int(self.marks[mark]) // 8
        end = int(self.marks[last]) // 8 + 1 if last < len(self.marks) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[begin:end])) + begin * 8
        ones = ones[np.searchsorted(ones, self.marks[mark]):][start - mark * SELECT_EVERY:][:stop - start]
        bits = self.low_bits
        values = (ones - np.arange(start, stop)).astype(np.uint64) << np.uint64(bits)
        packed = np.unpackbits(self.low[start * bits // 8: -(-stop * bits // 8)])[start * bits % 8:][:(stop - start) * bits]
        for bit, column in enumerate(packed.reshape(stop - start, bits).T):
            values |= column.astype(np.uint64) << np.uint64(bit)
        return (values + np.uint64(self.first % 2**64)).view(np.int64)

    def find(self, value: int) -> int:
        """Number of the first value that is not below ``value``."""
        low, high = 0, self.count
        while low < high:
            middle = (low + high) // 2
            if int(self.select(middle, middle + 1)[0]) < value:
                low = middle + 1
            else:
                high = middle
        return low

    def parts(self) -> tuple[dict[str, int], list[bytes]]:
        arrays = [a.tobytes() for a in (self.low, self.high, self.marks)]
        return {"count": self.count, "low_bits": self.low_bits, "first": self.first, "bytes": [len(a) for a in arrays]}, arrays

    @classmethod
    def read(cls, stated: dict, data: bytes) -> Ascending:
        low, high, marks = np.split(np.frombuffer(data, np.uint8), np.cumsum(stated["bytes"])[:-1])
        return cls(stated["count"], stated["low_bits"], stated["first"], low, high, marks.view("<u4") if len(marks) else marks)


class _Writer:
    """Writes documents to files of one task."""

    def __init__(self, folder: str, width: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.width = width
        self.name = None

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        if self.name is None:
            self.name = f"{uuid.uuid4().hex}.ids"
            self.out = self.files.open_output_stream(f"{self.folder}/{self.name}")
            self.unnamed = self.tokens = self.documents = 0
            self.ends: list[np.ndarray] = []
            self.doc_ids: list[np.ndarray] = []
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self.ends.append(self.tokens + starts[1:])
        self.tokens += len(ids)
        self.documents += len(doc_ids)
        self.unnamed += doc_ids.null_count
        self.doc_ids.append(doc_ids.drop_null().to_numpy())

    def close(self) -> tuple[str, int, int]:
        """(name, documents, tokens) of the file."""
        ends = np.concatenate(self.ends)
        stated = {"width": self.width, "tokens": self.tokens, "unnamed": self.unnamed}
        for kind, values in (("ends", ends), ("doc_ids", np.concatenate(self.doc_ids))):
            stated[kind], arrays = Ascending.of(values).parts()
            for a in arrays:
                self.out.write(a)
        last = json.dumps(stated).encode()
        self.out.write(last + len(last).to_bytes(4, "little"))
        self.out.close()
        done, self.name = self.name, None
        return done, self.documents, self.tokens


class TokenFile:
    """Reads one file: ``ids(number)`` of a document, or blocks of documents."""

    def __init__(self, path: str):
        files, path = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(4, size - 4), "little")
        stated = json.loads(self.file.read_at(length, size - 4 - length))
        self.width, self.tokens, self.unnamed = stated["width"], stated["tokens"], stated["unnamed"]
        at = self.tokens * self.width
        self.ends = Ascending.read(stated["ends"], self.file.read_at(sum(stated["ends"]["bytes"]), at))
        at += sum(stated["ends"]["bytes"])
        self.doc_ids = Ascending.read(stated["doc_ids"], self.file.read_at(sum(stated["doc_ids"]["bytes"]), at))

    def __len__(self) -> int:
        return self.ends.count

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Where the documents numbered ``start`` to ``stop`` - 1 begin, and where the last ends."""
        return self.ends.select(start - 1, stop) if start else np.concatenate([[0], self.ends.select(0, stop)])

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids at places ``first`` to ``last`` - 1 of the file."""
        return np.frombuffer(self.file.read_at((last - first) * self.width, first * self.width), f"<u{self.width}").astype("<u4")

    def ids(self, number: int) -> np.ndarray:
        return self.read(*map(int, self.bounds(number, number + 1)))

    def number(self, doc_id: int) -> int | None:
        """Number of the first document with this id."""
        at = self.doc_ids.find(doc_id)
        return self.unnamed + at if at < self.doc_ids.count and int(self.doc_ids.select(at, at + 1)[0]) == doc_id else None

    def names(self, start: int, stop: int) -> pa.Array:
        """doc_id of the documents numbered ``start`` to ``stop`` - 1."""
        missing = min(max(self.unnamed - start, 0), stop - start)
        known = self.doc_ids.select(start + missing - self.unnamed, stop - self.unnamed) if missing < stop - start else np.zeros(0, np.int64)
        return pa.concat_arrays([pa.nulls(missing, pa.int64()), pa.array(known, pa.int64())])

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first document, bounds, ids) of all documents, about READ_TOKENS ids at a time."""
        bounds = self.bounds(0, len(self))
        for a, b in tb.slices(bounds, READ_TOKENS):
            yield a, bounds[a:b + 1], self.read(int(bounds[a]), int(bounds[b]))


@dataclass(frozen=True)
class TokenFolder:
    """The token files in a folder and their index."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> DataFrame:
        """file, documents, tokens, first_document and first_token of each file, in order."""
        before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
        held = self.spark.read.schema(_INDEX).parquet(f"{self.folder}/index")
        return held.select("file", "documents", "tokens", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name)
                                                            for c, name in (("documents", "first_document"), ("tokens", "first_token"))))

    def documents(self) -> DataFrame:
        """doc_id, start (ids of all documents before it), n_tokens and the checksum of the ids of every document."""
        folder = self.folder
        files = self.index.select("file", "first_token")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, before in zip(batch["file"].to_pylist(), batch["first_token"].to_pylist(), strict=True):
                    held = TokenFile(f"{folder}/{name}")
                    for first, bounds, ids in held.blocks():
                        data, at = memoryview(ids).cast("B"), ((bounds - bounds[0]) * 4).tolist()
                        sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [held.names(first, first + len(sums)), pa.array(bounds[:-1] + before), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])

        return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _uri(folder: str) -> str:
    return folder if "://" in folder else f"file://{folder.removeprefix('file:')}"


def write(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> TokenFolder:
    """Write the ids of all texts, each followed by ``end_id``, to a new ``folder``.

    Rows are dealt to tasks by ranges of their id (and of the text's hash, so that one id with
    very many rows is spread as well) and sorted there; a task encodes them and writes as it goes.
    """
    folder = _uri(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        out, done = _Writer(folder, width), []
        for batch, ids, starts in encoded(batches, encoder):
            out.add(batch["doc_id"], np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts)))
            if out.tokens >= file_tokens or out.documents >= FILE_DOCUMENTS:
                done.append(out.close())
        if out.name:
            done.append(out.close())
        if done:
            names, documents, tokens = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()] * len(done), pa.int32()), pa.array(range(len(done)), pa.int32()), pa.array(names),
                                              pa.array(documents, pa.int64()), pa.array(tokens, pa.int64())], ["part", "number", "file", "documents", "tokens"])

    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    order = F.col("doc_id").asc_nulls_first(), F.xxhash64("text")
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order)
    dealt.sortWithinPartitions("doc_id").mapInArrow(run, _INDEX).write.parquet(f"{folder}/index")
    return TokenFolder(docs.sparkSession, folder)


def token_files_job(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents as token files in the shared folder, and list what they hold."""
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    return write(read(spark, path, "documents"), vocabulary_path(LOWER_CASE_WORDS), folder).documents()
