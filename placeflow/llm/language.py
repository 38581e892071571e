"""Language identification by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with language probabilities; a document's
probabilities are their mean. It is trained in numpy, by backpropagation through
time, on random segments of a bounded sample: up to ``SAMPLE`` documents of each
language. Every text is read whole, in segments that are labelled independently.

A text that is null or holds no letter is ``und`` with score 0. Without any
labelled document, so is every text. Repeated rows get equal results; columns
other than ``doc_id``, ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm import textbytes as tb
from placeflow.llm.recurrent import PAD, Adam, Layer, states
from placeflow.llm.tables import fitted, read, row_texts, rows_with_text

SAMPLE = 300
HIDDEN = 8
SEGMENT = 256
STEPS = 350
_TRAINED = 96
_BATCH = 128
_FEW = 32  # languages that STEPS are enough for
_NONE = 256  # input before a text's first and after its last byte
UNKNOWN = "und"


class Labeller:
    """Weights of the network; ``probabilities`` labels segments of bytes."""

    def __init__(self, languages: list[str], seed: int = 1):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [Layer(HIDDEN, random), Layer(HIDDEN, random)]
        inputs = [(random.standard_normal((3 * HIDDEN, 257)) * 0.3).astype(np.float32) for _ in range(2)]
        out = (random.standard_normal((len(languages), 2 * HIDDEN)) * 0.1).astype(np.float32)
        self.weights = {"forward": inputs[0], "backward": inputs[1], "out": out, "bias": np.zeros((len(languages), 1), np.float32),
                        "r0": self.layers[0].recurrent, "r1": self.layers[1].recurrent}
        self._hold()

    def _hold(self) -> None:
        for k in ("forward", "backward"):
            self.weights[k][:, _NONE] = 0
            self.weights[k][:HIDDEN, _NONE] = PAD

    def _softmax(self, state: np.ndarray) -> np.ndarray:
        logits = self.weights["out"] @ state + self.weights["bias"]
        logits -= logits.max(axis=-2, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=-2, keepdims=True)
        return logits

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 2) -> None:
        """Every language gets its share of the segments; past ``_FEW`` languages, steps grow with their number."""
        steps = -(-steps * max(len(self.languages), _FEW) // _FEW)
        random, optimizer = np.random.default_rng(seed), Adam(self.weights, 0.02)
        members = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        for step in range(steps):
            optimizer.rate = 0.02 * (1 - 0.9 * step / steps)
            chosen = (np.arange(_BATCH) + (step * _BATCH if len(members) > _BATCH else 0)) % len(members)
            codes = np.full((_TRAINED, _BATCH), _NONE)
            for k, language in enumerate(chosen):
                text = texts[random.choice(members[language])]
                first = random.integers(0, max(len(text) - _TRAINED // 2, 1))
                part = np.frombuffer(text[first:first + _TRAINED], np.uint8)
                codes[:len(part), k] = part
            given = [self.weights["forward"][:, codes], self.weights["backward"][:, codes[::-1]]]
            ahead = self.layers[0].forward(given[0].transpose(1, 0, 2))
            back = self.layers[1].forward(given[1].transpose(1, 0, 2))[::-1]
            state = np.concatenate([ahead, back], axis=1)
            slope = self._softmax(state)
            slope[:, chosen, np.arange(_BATCH)] -= 1
            slope *= (codes != _NONE)[:, None] / np.float32((codes != _NONE).sum())
            below = self.weights["out"].T @ slope
            slopes = {"out": np.einsum("tlb,thb->lh", slope, state, optimize=True), "bias": slope.sum(axis=(0, 2))[:, None]}
            for k, name, part, order in ((0, "forward", below[:, :HIDDEN], codes), (1, "backward", below[::-1, HIDDEN:], codes[::-1])):
                inputs, slopes[f"r{k}"] = self.layers[k].backward(part)
                flat = order.ravel()
                slopes[name] = np.stack([np.bincount(flat, inputs[:, f].ravel(), 257) for f in range(3 * HIDDEN)]).astype(np.float32)
            optimizer.step(slopes)
            self._hold()

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every position, [position, language, segment], for codes [position, segment]."""
        steps, width = codes.shape
        ahead = states(self.weights["r0"], lambda t: self.weights["forward"].take(codes[t], axis=1), steps, width)
        back = states(self.weights["r1"], lambda t: self.weights["backward"].take(codes[steps - 1 - t], axis=1), steps, width)
        return self._softmax(np.concatenate([ahead, back[::-1]], axis=1))

    def documents(self, data: np.ndarray, offsets: np.ndarray, width: int = 1024) -> np.ndarray:
        """Mean probabilities of each document."""
        sizes = np.diff(offsets)
        count = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), count)
        first = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * SEGMENT
        left = np.minimum(offsets[owner + 1] - first, SEGMENT)
        out = np.zeros((len(sizes), len(self.languages)))
        order = np.argsort(left, kind="stable")  # segments of about the same length together
        for k in range(0, len(order), width):
            part = order[k:k + width]
            position = np.arange(left[part].max())[:, None]
            inside = position < left[part]
            codes = np.where(inside, data[np.minimum(first[part] + position, len(data) - 1)], _NONE)
            np.add.at(out, owner[part], np.einsum("tlb,tb->bl", self.probabilities(codes), inside, optimize=True))
        return out / np.maximum(sizes, 1)[:, None]


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Labeller | None:
    """Train on up to ``sample`` texts of each language of ``labelled`` (doc_id, text, lang)."""
    labelled = labelled.where("lang is not null and length(text) > 0").withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return None
    chosen = [labelled.where(F.col("lang") == x).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for x in languages]
    ids = [r["doc_id"] for part in chosen for r in part.collect()]

    def train(rows: pa.Table) -> Labeller:
        rows = rows.sort_by([("doc_id", "ascending"), ("lang", "ascending")]).to_pydict()
        model = Labeller(languages)
        model.train([t.encode() for t in rows["text"]], np.array([languages.index(x) for x in rows["lang"]]))
        return model

    return fitted(labelled.where(F.col("doc_id").isin(ids)).groupBy("doc_id", "lang").agg(F.min("text").alias("text")), train)


def identify(docs: DataFrame, model: Labeller | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, lang_pred and score (its mean probability) of every document."""
    unknown = [F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")]
    if model is None:
        return docs.select(*keep, *unknown)
    weights, languages = model.weights, model.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Labeller(languages)
        network.weights = weights
        for batch in batches:
            data, offsets = tb.utf8(row_texts(batch))
            for a, b in tb.slices(offsets, 4_000_000):
                shares = network.documents(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                best = shares.argmax(axis=1)
                known = batch["letters"].slice(a, b - a).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [batch["kept"].slice(a, b - a), pa.array(np.where(known, np.array(languages, object)[best], UNKNOWN), pa.string()),
                     pa.array(np.where(known, np.clip(shares[np.arange(b - a), best], 0, 1), 0.0))], ["kept", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = rows_with_text(docs, keep, letters)
    return rows.mapInArrow(run, rows.select("kept").schema.add("lang_pred", "string").add("score", "double")).select("kept.*", "lang_pred", "score")


def _remainder(modulus: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def language_job(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, path, "documents")
    return identify(docs, fit(docs.where(_remainder(4) != 2))).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")
