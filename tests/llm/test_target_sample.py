import hashlib
import math
import re
import zlib

import numpy as np

from placeflow.llm import target_sample as ts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text):
    words = WORD.findall((text or "").translate(LETTERS))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def by_hand(docs, target):
    """Every document's row, with each feature hashed as text."""
    corpus, wanted = np.zeros(10_000, int), np.zeros(10_000, int)
    for counts, texts in ((corpus, [d[1] for d in docs]), (wanted, target)):
        for t in texts:
            np.add.at(counts, buckets(t)[1], 1)
    gain = [math.floor(1000 * math.log((t + 1) * (corpus.sum() + 10_000) / ((s + 1) * (wanted.sum() + 10_000)))) for s, t in zip(corpus, wanted, strict=True)]
    rows = []
    for doc_id, text in docs:
        words, found = buckets(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {id(r): k for k, r in enumerate(order[:len(order) * 5 // 100], 1)}
    return sorted((tuple(r[:4]) + (drawn.get(id(r)),) for r in rows), key=str)


def test_equals_hashing_every_feature(spark):
    random = np.random.default_rng(3)
    vocabulary = ["Tax", "tax", "straße", "東京", "x" * 70, "a1", "é", "don't", "UP", "İ", " ", "low\x7fer", "k" * 63]
    docs = [(i, " ".join(random.choice(vocabulary, random.integers(0, 60)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "Z"), (903, " ... !"), (None, "tax " * 30), (904, "w" * 100_000 + " tax"), (905, "tax\nUP\ttax--UP")]
    target = ["Tax a1 UP tax a1", None, "", "東京 straße straße"]
    got = ts.resample(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, weight int").repartition(5),
                      spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(docs, target)


def test_repeated_and_missing_documents(spark):
    schema = "doc_id long, text string"
    docs = [(7, "one two three " * 10)] * 41
    got = ts.resample(spark.createDataFrame(docs, schema), spark.createDataFrame([], "text string")).collect()
    assert len(got) == 41 and sorted(r.rank for r in got if r.rank) == [1, 2]
    assert ts.resample(spark.createDataFrame([], schema), spark.createDataFrame([("a",)], "text string")).collect() == []


def test_words_are_found_alike_before_and_after_they_are_learnt(monkeypatch):
    monkeypatch.setattr(ts, "REMEMBERED", 40)
    words, random = ts.Words(), np.random.default_rng(4)
    for _ in range(30):
        texts = [" ".join(f"w{x}" for x in random.zipf(1.4, 50) % 1000) for _ in range(4)]
        got, exist, first = ts.features([t.encode() for t in texts], words)
        for k, t in enumerate(texts):
            own = slice(first[k], first[k + 1])
            assert got[:, own][exist[:, own]].tolist() == buckets(t)[1]
    assert len(words.automaton)
