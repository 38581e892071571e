import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from placeflow.llm import repeated_bytes as rb


def brute_force(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone])))
    return out


def corpus(seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, long = prose(60), prose(400)
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    texts += [prose(20) + shared + prose(15), shared + prose(30), prose(9) + shared[3:], long, long, long[:900] + "!" + long[900:]]
    texts += ["a" * 700, "ab" * 300, None, "", "x", "y" * 199, "z" * 200, "z" * 201, shared[:150] + prose(40)]
    return texts


def test_matches_brute_force_on_every_document(spark):
    texts = corpus()
    rows = [(i * 7, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rb.remove_repeated(docs).collect()}
    assert got == {i * 7: x for i, x in enumerate(brute_force(texts, 200))}


def test_hot_anchors_are_counted_string_by_string(spark, monkeypatch):
    monkeypatch.setattr(rb, "HOT_STRETCHES", 1)
    texts = corpus(8)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rb.remove_repeated(docs).collect()}
    assert got == dict(enumerate(brute_force(texts, 200)))


def test_empty_table(spark):
    assert rb.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_refined_buckets_are_equal_strings():
    data = np.frombuffer(b"abcabcabcabcxabcabcabcabcyy", np.uint8)
    bucket = rb.refine(data, 11)
    same = {(i, j) for i in range(len(bucket)) for j in range(i) if bucket[i] == bucket[j]}
    assert same == {(i, j) for i in range(len(bucket)) for j in range(i) if bytes(data[i:i + 11]) == bytes(data[j:j + 11])}


def test_memory_of_refining_does_not_grow_with_the_batch():
    rng = np.random.default_rng(4)
    texts = [bytes(x) for x in rng.integers(97, 123, (5000, 300), dtype=np.uint8)]
    texts = [x for t in texts for x in (t, t[:250] + b"!" * 50)]  # both share their first 51 strings
    groups = np.repeat(np.arange(5000), 2)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(groups), pa.array(np.arange(10_000)), pa.array(np.ones(10_000, np.int64)), pa.array(texts, pa.binary())], ["anchor", "content", "copies", "bytes"])
    tracemalloc.start()
    found = [x for part in rb._refined(200)(iter([batch])) for x in part.to_pylist()]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [{"anchor": k // 2, "content": k, "a": 0, "b": 51} for k in range(10_000)]
    assert most < 20 * sum(map(len, texts))


def test_digest_query(spark, data_root):
    from placeflow.llm.tables import read

    path = str(data_root / "sf0.001")
    texts = {r.doc_id: r.text for r in read(spark, path, "documents").collect()}
    want = brute_force(texts.values(), 200)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rb.repeated_bytes_job(spark, path).collect()}
    assert got == {i: (*x[:3], hashlib.sha256(x[3]).hexdigest()) for i, x in zip(texts, want)}
