"""Samples of a corpus that resemble target texts, by importance resampling.

A text's features are its runs of one to three words, counted in a fixed number of
buckets by the CRC-32 of their bytes. Buckets that are commoner in the target than in the
corpus gain, others lose, and a document weighs the sum over its features. Adding a
random term of Gumbel's distribution, derived from the document's id, and taking the
highest scores draws documents without replacement in proportion to their importance.

Words are recognised by an Aho-Corasick automaton. Each distinct word stands in it
between two delimiters and carries the CRC and length of its bytes; scanning a text
yields these payloads in order. The CRC of a run of words follows from the payloads of
its neighbours, without looking at the bytes again.

Words are runs of digits, letters a to z (A to Z count as these) and characters outside ASCII. Null and
empty texts have no features and weigh nothing. Documents without an id share one random term and
come after others of the same score. Repeated rows are documents of their own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm import textbytes as tb
from placeflow.llm.tables import cut, read
from placeflow.operators.ranking import global_rank

BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
SLICE_BYTES = 4_000_000
#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 200_000
#: Longer words, in bytes, have no payload; runs with them are hashed as a whole.
LONGEST = 63

_DELIMITED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SPACE_CRC = np.uint32(zlib.crc32(b" "))


def _shift_tables(longest: int) -> np.ndarray:
    """What each byte of a CRC becomes when 0, 1, .. ``longest`` bytes follow; a CRC is the sum (xor) of its bytes' values."""
    # The CRC of one more byte, for a register that holds only that byte.
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    values = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])).ravel()
    out = [values]
    for _ in range(longest):
        out.append((out[-1] >> np.uint32(8)) ^ step[out[-1] & np.uint32(255)])
    return np.concatenate(out)


_SHIFTED = _shift_tables(2 * LONGEST + 1)


def follow(crc: np.ndarray, lengths: np.ndarray | int, after: np.ndarray | np.uint32) -> np.ndarray:
    """CRC of two strings, one after the other, from the CRC of both and the length of the second."""
    at = np.asarray(lengths, np.int64) * 1024
    out = after ^ _SHIFTED[at + (crc & np.uint32(255))]
    for byte in (1, 2, 3):
        out ^= _SHIFTED[at + (256 * byte) + (crc >> np.uint32(8 * byte) & np.uint32(255))]
    return out


class Words:
    """The automaton of a task. Payloads are ``length << 32 | crc``."""

    def __init__(self) -> None:
        self.once: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.automaton = ahocorasick.Automaton()
        self.again: dict[str, int] = {}

    def _learn(self) -> None:
        """Add the words that came again to the automaton, once they are many enough to pay for building it anew."""
        if len(self.once) > REMEMBERED:
            self.once = {}
        if len(self.automaton) > REMEMBERED:
            self._forget()
        if len(self.again) > len(self.automaton) // 4:
            for word, payload in self.again.items():
                self.automaton.add_word(f" {word} ", payload)
            self.automaton.make_automaton()
            self.again = {}

    def _payload(self, word: str) -> int:
        """Payload of a word that the automaton doesn't hold."""
        payload = self.again.get(word)
        if payload is None:
            payload = self.once.pop(word, None)
            if payload is None:
                payload = self.once[word] = len(word) << 32 | zlib.crc32(word.encode("latin-1"))
            else:
                self.again[word] = payload
        return payload

    def payloads(self, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Payload of each word of ``text``, which lie at ``starts`` to ``ends``; 0 for those beyond LONGEST."""
        self._learn()
        out = np.zeros(len(starts), np.int64)
        if len(self.automaton):
            found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
            out[np.searchsorted(ends, found[:, 0])] = found[:, 1]
        new = np.flatnonzero((out == 0) & (ends - starts <= LONGEST))
        out[new] = [self._payload(text[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        return out


def features(texts: list[bytes], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets, which exist, first word of each text and the end of the last).

    ``buckets`` has a row for the runs of one, two and three words, and a column per word with which they begin.
    """
    joined = b"".join([b" ", b" ".join(texts), b" "]).translate(_DELIMITED)
    inside = np.frombuffer(joined, np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]) + 1)
    n = len(starts)
    payload = words.payloads(joined.decode("latin-1"), starts, ends)
    crc, length = payload.astype(np.uint32), payload >> 32
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    runs = np.zeros((3, n), np.uint32)
    runs[0] = crc
    if n > 1:
        spaced = follow(crc, 1, _SPACE_CRC)
        runs[1, :-1] = follow(spaced[:-1], length[1:], crc[1:])
        runs[2, :-2] = follow(spaced[:-2], length[1:-1] + 1 + length[2:], runs[1, 1:-1])
    exist = np.stack([left > k for k in range(3)])
    for k in np.flatnonzero(ends - starts > LONGEST).tolist():
        for size in range(3):
            for begin in range(max(0, k - size), k + 1):
                if exist[size, begin]:
                    runs[size, begin] = zlib.crc32(b" ".join(joined[starts[i]:ends[i]] for i in range(begin, begin + size + 1)))
    return runs % np.uint32(BUCKETS), exist, first


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        _, offsets = tb.utf8(batch["text"])
        for a, b in tb.slices(offsets, SLICE_BYTES):
            part = batch.slice(a, b - a)
            yield part, [t or b"" for t in part["text"].cast(pa.binary()).to_pylist()]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Number of features in each bucket over all of ``texts`` (column ``text``). Tasks count first, so few rows are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = Words(), np.zeros(BUCKETS, np.int64)
        for _, part in _slices(batches):
            buckets, exist, _ = features(part, words)
            counts += np.bincount(buckets[exist], minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], ["bucket", "features"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, count in texts.select("text").mapInArrow(run, "bucket int, features long").groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = count
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target, one feature being added to every bucket."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for part, texts in _slices(batches):
            buckets, exist, first = features(texts, words)
            sums = np.zeros((2, exist.shape[1] + 1), np.int64)
            np.cumsum([exist.sum(axis=0), np.where(exist, gain[buckets], 0).sum(axis=0)], axis=1, out=sums[:, 1:])
            yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(np.diff(x)) for x in (first, sums[0][first], sums[1][first]))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; those not drawn have no rank.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are drawn.
    """
    weighed = cut(weigh(docs, gains(bucket_counts(docs), bucket_counts(target))))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    enough = F.col("n_words") >= least_words
    drawn = weighed.where(enough).count() * percent // 100
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features")]
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return global_rank(scored, order).select("doc_id", "n_features", "weight", "score", rank)


def target_sample_job(spark: SparkSession, path: str) -> DataFrame:
    """Draw the documents that resemble the benchmark's texts."""
    return resample(read(spark, path, "documents"), read(spark, path, "benchmark"))
