import numpy as np
from pyspark.sql import functions as F
from test_similar_texts import brute_force, corpus

from placeflow.llm import fingerprints
from placeflow.llm.fingerprints import near_copies
from placeflow.llm.nearest_vectors import nearest


def test_bands_find_the_same_classes_as_all_pairs(spark):
    texts = corpus(11)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.class_id, r.links) for r in near_copies(docs).collect()} == brute_force(texts)


def test_long_bands_are_not_stored_beside_the_sketch(spark, monkeypatch):
    stored = []
    classes = fingerprints.classes
    monkeypatch.setattr(fingerprints, "classes", lambda docs, found, *more: stored.append(found) or classes(docs, found, *more))
    docs = spark.createDataFrame(list(enumerate(corpus(12))), "doc_id long, text string")
    near_copies(docs)
    assert stored[0].agg(F.max(F.size("bands"))).first()[0] == 0


def test_nearest_with_all_partitions_equals_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((300, 8)).round(2)
    vectors[100:140] = vectors[7]  # equal vectors tie, the smaller ids win
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(300, None, 1), (350, [0.0] * 8, 1), (301, [float("nan")] * 8, 1), (302, [None] * 8, 1)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, part int"), F.col("vec_id") % 50 == 0, parts=8, probes=8)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    size = np.sqrt((vectors * vectors).sum(axis=1))
    for q in range(0, 300, 50):
        score = (vectors * vectors[q]).sum(axis=1) / (size * size[q])
        score[q] = -9
        assert found.pop(q) == np.lexsort((np.arange(300), -score))[:5].tolist()
    assert not found
