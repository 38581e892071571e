"""Byte-pair encoding of documents and back, checked by digests.

Null is an empty text, which has no ids. Columns other than ``doc_id`` and
``text`` are ignored; repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placeflow.llm import textbytes as tb
from placeflow.llm.subwords import BYTE_LEVEL, ByteEncoder, WordEncoder, vocabulary_path
from placeflow.llm.tables import read

SLICE_BYTES = 1_000_000


def encoded(batches: Iterator[pa.RecordBatch], encoder: ByteEncoder | WordEncoder) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the ids of their texts and where each text's ids start."""
    for batch in batches:
        _, offsets = tb.utf8(batch["text"])
        for a, b in tb.slices(offsets, SLICE_BYTES):
            part = batch.slice(a, b - a)
            yield part, *encoder.encode([t or "" for t in part["text"].to_pylist()])


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, starts in encoded(batches, ByteEncoder(vocabulary)):
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of ids, their digest and the digest of the text decoded from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary)
        decimals = np.array([f"{i}," for i in range(len(encoder.token_bytes))], "S8")
        for part, ids, starts in encoded(batches, encoder):
            digests: list[tuple[str, str]] = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                own = ids[a:b]
                listed = decimals[own].tobytes().translate(None, b"\0")[:-1]
                digests.append((hashlib.sha256(listed).hexdigest(), hashlib.sha256(encoder.decode(own)).hexdigest()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(starts)), *(pa.array(x, pa.string()) for x in zip(*digests, strict=True))],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_texts_job(spark: SparkSession, path: str) -> DataFrame:
    """Number and digest of every document's byte-level ids, and the digest of the text that they decode to."""
    return round_trip(read(spark, path, "documents"), vocabulary_path(BYTE_LEVEL))
