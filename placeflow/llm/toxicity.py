"""Toxicity of documents by a bidirectional gated recurrent network with attention.

The network reads windows of ``WINDOW`` words. Each word enters as itself and as
its runs of four characters, so that unseen forms of a known word still count.
It knows the ``KNOWN`` words and as many runs whose documents differ most in their
labels; all others share one input, so that chance words cannot be learned by heart.
Attention pools the states of a window into one score. Windows overlap, every
window of a text is scored, and the highest one is the document's score.

Training is in numpy, on up to ``SAMPLE`` labelled documents of each class: first
every window with its document's label, then only each document's highest window.
A fifth of the sample is held back to set the cut between the classes.

Null, empty and wordless texts have no window and score 0. Without labelled
documents of both classes every text scores 0. Columns other than ``doc_id`` and
``text`` are ignored.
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

SAMPLE = 1500
WINDOW, STRIDE = 64, 48
HIDDEN = 8
KNOWN = 2048
#: Standard errors between the labels' shares of documents from which on a word is known.
LEAST_GAIN = 4.5
_GRAM = 4
_PARTS = 32
_BATCH = 128
_U = np.uint64


class Vocabulary:
    """The distinct words of some documents with their runs of characters, and each word's place in ``number``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = tb.Words(data, offsets, tb.LETTERS)
        self.doc = words.doc
        found, first, self.number = np.unique(words.hash, return_index=True, return_inverse=True)
        self.words = found
        start, size = words.start[first], words.end[first] - words.start[first]
        place = np.cumsum(size + 2) - size - 2
        text = np.full(int((size + 2).sum()) + _GRAM, 32, np.uint8)  # a space on either side
        text[tb.ragged(place + 1, size)] = data[tb.ragged(start, size)]
        value, hashed = tb._VALUES[text], np.zeros(len(text) - _GRAM + 1, _U)
        for k in range(_GRAM):
            hashed = hashed * _U(0x9E3779B97F4A7C15) + value[k:len(text) - _GRAM + 1 + k]
        self.count = np.maximum(size + 3 - _GRAM, 1)
        self.grams = tb.mix(hashed)[tb.ragged(place, self.count)]

    def known(self, words: np.ndarray, grams: np.ndarray) -> None:
        """Number words and runs by their place in the model's sorted lists; others get the number after the last."""
        self.word, self.gram = _place(self.words, words), _place(self.grams, grams)

    def projected(self, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Gate inputs of each distinct word, and of the padding after them."""
        out = np.zeros((len(self.word) + 1, words.shape[1]), np.float32)
        out[-1, [*range(HIDDEN), *range(3 * HIDDEN, 4 * HIDDEN)]] = PAD
        starts = np.concatenate([[0], np.cumsum(self.count)])
        for a, b in tb.slices(starts, 100_000):  # runs of some thousand words at a time
            runs = grams[self.gram[starts[a]:starts[b]]]
            out[a:b] = np.add.reduceat(runs, starts[a:b] - starts[a]) / self.count[a:b, None] + words[self.word[a:b]]
        return out


def _place(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.searchsorted(known, values)
    return np.where(np.append(known, _U(0))[at] == values, at, len(known))


def telling(values: np.ndarray, docs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values whose share of documents differs between the labels, and by how many standard errors."""
    order = np.lexsort((docs, values))
    values, docs = values[order], docs[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
    values, docs = values[new], docs[new]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    all_ = np.diff(np.append(first, len(values)))
    one = np.add.reduceat(labels[docs], first) if len(first) else all_
    n, positive = len(labels), labels.sum()
    share = all_ / n
    error = np.sqrt(share * (1 - share) * (1 / positive + 1 / (n - positive))) + 1e-9
    gain = np.abs(one / positive - (all_ - one) / (n - positive)) / error
    kept = (gain >= LEAST_GAIN) & (all_ > 3)
    return values[first][kept], gain[kept]


def _known(parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The KNOWN most telling values of all parts, sorted."""
    values, gain = (np.concatenate(x) for x in zip(*parts, strict=True))
    return np.sort(values[np.lexsort((values, -gain))[:KNOWN]])


def windows(vocabulary: Vocabulary, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct words [position, window], document of each window); the padding's number is that after the last word."""
    first = np.searchsorted(vocabulary.doc, np.arange(docs + 1))
    size = np.diff(first)
    count = np.where(size > 0, 1 + -(-np.maximum(size - WINDOW, 0) // STRIDE), 0)
    owner = np.repeat(np.arange(docs), count)
    start = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    position = start + np.arange(WINDOW)[:, None]
    number = np.append(vocabulary.number, len(vocabulary.words))
    return np.where(position < first[owner + 1], number[np.minimum(position, len(number) - 1)], len(vocabulary.words)), owner


class Scorer:
    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.layers = [Layer(HIDDEN, random), Layer(HIDDEN, random)]
        self.weights = {"words": normal(KNOWN + 1, 6 * HIDDEN, scale=0.1), "grams": normal(KNOWN + 1, 6 * HIDDEN, scale=0.1), "attention": normal(2 * HIDDEN, scale=0.3),
                        "out": normal(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32), "r0": self.layers[0].recurrent, "r1": self.layers[1].recurrent}

    def _pool(self, state: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(logit of each window, attention, pooled state)."""
        attention = np.einsum("thb,h->tb", state, self.weights["attention"], optimize=True)
        attention = np.where(inside, attention, -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", attention, state, optimize=True)
        return self.weights["out"] @ pooled + self.weights["bias"], attention, pooled

    def _step(self, data: Vocabulary, codes: np.ndarray, labels: np.ndarray, optimizer: Adam) -> None:
        used, own = np.unique(codes, return_inverse=True)
        own = own.reshape(codes.shape)
        last = len(data.words)
        used = used[used < last]
        starts = np.cumsum(data.count) - data.count
        few = Vocabulary.__new__(Vocabulary)
        few.word, few.count = data.word[used], data.count[used]
        few.gram = data.gram[tb.ragged(starts[used], few.count)]
        table = few.projected(self.weights["words"], self.weights["grams"])
        own = np.where(codes == last, len(used), own)
        given = table[own].transpose(0, 2, 1)
        ahead = self.layers[0].forward(given[:, :3 * HIDDEN])
        back = self.layers[1].forward(given[::-1, 3 * HIDDEN:])[::-1]
        state, inside = np.concatenate([ahead, back], axis=1), codes != last
        logit, attention, pooled = self._pool(state, inside)
        slope = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        below = self.weights["out"][:, None] * slope
        weight = attention * (np.einsum("thb,hb->tb", state, below, optimize=True) - (pooled * below).sum(axis=0))
        slopes = {"out": pooled @ slope, "bias": slope.sum(keepdims=True), "attention": np.einsum("tb,thb->h", weight, state, optimize=True)}
        down = attention[:, None] * below + weight[:, None] * self.weights["attention"][:, None]
        first, slopes["r0"] = self.layers[0].backward(down[:, :HIDDEN])
        second, slopes["r1"] = self.layers[1].backward(down[::-1, HIDDEN:])
        inputs = np.concatenate([first, second[::-1]], axis=1).transpose(0, 2, 1)[inside]
        order = np.argsort(own[inside], kind="stable")
        heads = np.searchsorted(own[inside][order], np.arange(len(used)))
        summed = np.add.reduceat(inputs[order], heads)
        slopes["words"] = np.zeros_like(self.weights["words"])
        slopes["grams"] = np.zeros_like(self.weights["grams"])
        np.add.at(slopes["words"], few.word, summed)
        np.add.at(slopes["grams"], few.gram, np.repeat(summed / few.count[:, None], few.count, axis=0).astype(np.float32))
        optimizer.step(slopes)

    def logits(self, vocabulary: Vocabulary, codes: np.ndarray, width: int = 1024) -> np.ndarray:
        """Logit of every window."""
        table = vocabulary.projected(self.weights["words"], self.weights["grams"])
        sides = [np.ascontiguousarray(table[:, :3 * HIDDEN]), np.ascontiguousarray(table[:, 3 * HIDDEN:])]
        out = np.zeros(codes.shape[1], np.float32)
        for k in range(0, codes.shape[1], width):
            part = codes[:, k:k + width]
            n = part.shape[1]
            ahead = states(self.weights["r0"], lambda t, part=part: np.ascontiguousarray(sides[0].take(part[t], axis=0).T), WINDOW, n)
            back = states(self.weights["r1"], lambda t, part=part: np.ascontiguousarray(sides[1].take(part[WINDOW - 1 - t], axis=0).T), WINDOW, n)
            out[k:k + width] = self._pool(np.concatenate([ahead, back[::-1]], axis=1), part != len(vocabulary.words))[0]
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest window's score of each document, 0 without words."""
        docs = len(offsets) - 1
        vocabulary = Vocabulary(data, offsets)
        vocabulary.known(*self.lists)
        codes, owner = windows(vocabulary, docs)
        highest = np.full(docs, -np.inf)
        np.maximum.at(highest, owner, self.logits(vocabulary, codes))
        return 1 / (1 + np.exp(-np.clip(highest, -700, 30)))

    @staticmethod
    def _lists(vocabulary: Vocabulary, docs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words and runs of characters that the model knows."""
        number = np.full(len(labels), -1)
        number[docs] = np.arange(len(docs))
        words = len(vocabulary.words)
        pairs = np.unique(number[vocabulary.doc] * words + vocabulary.number)
        doc, word = np.divmod(pairs[pairs >= 0], max(words, 1))
        owner, grams = np.repeat(np.arange(words), vocabulary.count), []
        for part in range(_PARTS):  # a share of the runs at a time, to bound the driver's memory
            own = np.flatnonzero(vocabulary.grams % _U(_PARTS) == part)
            count = np.bincount(owner[own], minlength=words)
            found = vocabulary.grams[own[tb.ragged((np.cumsum(count) - count)[word], count[word])]]
            grams.append(telling(found, np.repeat(doc, count[word]), labels[docs]))
        return _known([telling(vocabulary.words[word], doc, labels[docs])]), _known(grams)

    def train(self, texts: list[str], labels: np.ndarray, steps: int = 150, seed: int = 3) -> None:
        data, offsets = tb.utf8(pa.array(texts, pa.string()))
        vocabulary = Vocabulary(data, offsets)
        codes, owner = windows(vocabulary, len(texts))
        random, optimizer = np.random.default_rng(seed), Adam(self.weights, 0.01)
        usable = np.unique(owner)
        classes = [random.permutation(usable[labels[usable] == k]) for k in (0, 1)]
        if not all(map(len, classes)):
            raise ValueError("both classes need a text with words")
        kept = np.concatenate([c[:max(len(c) // 5, 1)] for c in classes])
        classes = [c[len(c) // 5:] for c in classes]
        self.lists = self._lists(vocabulary, np.concatenate(classes), labels)
        vocabulary.known(*self.lists)
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        for round_ in range(4):
            if round_:
                logit = self.logits(vocabulary, codes)
                order = np.lexsort((logit, owner))
                top = np.zeros(len(texts), np.int64)
                top[owner[order]] = order  # the last of a document is its highest
            for step in range(steps if round_ else steps // 2):
                chosen = np.concatenate([random.choice(c, _BATCH // 2) for c in classes])
                any_ = first[chosen] + (random.random(_BATCH) * (first[chosen + 1] - first[chosen])).astype(np.int64)
                picked = np.where((labels[chosen] == 0) & (random.random(_BATCH) < 0.5), any_, top[chosen]) if round_ else any_
                self._step(vocabulary, codes[:, picked], labels[chosen], optimizer)
        highest = np.full(len(texts), -np.inf)
        np.maximum.at(highest, owner, self.logits(vocabulary, codes))
        self.weights["bias"] -= np.float32(_cut(highest[kept], labels[kept]))


def _cut(logit: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest gap among those cuts that misjudge the smallest share of either class together."""
    order = np.argsort(logit, kind="stable")
    logit, labels = logit[order], labels[order]
    wrong = np.cumsum(labels == 1)[:-1] / (labels == 1).sum() + 1 - np.cumsum(labels == 0)[:-1] / (labels == 0).sum()
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    k = best[np.argmax(logit[best + 1] - logit[best])]
    return float((logit[k] + logit[k + 1]) / 2)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Scorer | None:
    """Train on up to ``sample`` texts of each class of ``labelled`` (doc_id, text, toxic)."""
    labelled = labelled.where("toxic in (0, 1) and length(text) > 0")
    ids: dict[int, int] = {}
    for toxic in (0, 1):
        chosen = labelled.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()
        if not chosen:
            return None
        ids |= {r["doc_id"]: toxic for r in chosen}

    def train(rows: pa.Table) -> Scorer:
        rows = rows.sort_by("doc_id").to_pydict()
        model = Scorer()
        model.train(rows["text"], np.array([ids[i] for i in rows["doc_id"]]))
        return model

    return fitted(labelled.where(F.col("doc_id").isin(list(ids))).groupBy("doc_id").agg(F.min("text").alias("text")), train)


def score(docs: DataFrame, model: Scorer | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and score (0 to 1) of every document."""
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias("score"))
    weights, lists = model.weights, model.lists

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Scorer()
        network.weights, network.lists = weights, lists
        for batch in batches:
            data, offsets = tb.utf8(row_texts(batch))
            for a, b in tb.slices(offsets, 8_000_000):
                scores = network.scores(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([batch["kept"].slice(a, b - a), pa.array(scores)], ["kept", "score"])

    rows = rows_with_text(docs, keep)
    return rows.mapInArrow(run, rows.select("kept").schema.add("score", "double")).select("kept.*", "score")


def toxicity_job(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read(spark, path, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = read(spark, path, "labels").where(remainder != 0).select("doc_id", "toxic")
    model = fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score(docs, model).select("doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
