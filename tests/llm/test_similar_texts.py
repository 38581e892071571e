import random
from itertools import combinations

import pytest

from placeflow.llm import similar_texts as st
from placeflow.llm.fingerprints import near_copies


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def brute_force(texts, similarity=0.8):
    """Class and number of links of every text, from all pairs."""
    sets = [shingles(t) for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        a, b = sets[i], sets[j]
        if a == b or (a and b and len(a & b) >= similarity * len(a | b)):
            links[i] += 1
            links[j] += 1
            x, y = sorted((find(i), find(j)))
            root[y] = x
    return {i: (find(i), links[i]) for i in range(len(texts))}


def corpus(seed):
    rng = random.Random(seed)
    prose = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    texts = [" ".join(prose(rng.randint(1, 200))) for _ in range(40)]
    common = prose(80)
    texts += [" ".join(prose(60) + common + prose(60)) for _ in range(30)]
    for edits in (1, 2, 3):
        base = prose(180)
        for _ in range(12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9)}"
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 2
    return texts + [None, "", " \n", "one", "One", "a b c d", "a b c d", "a b c d e"]


@pytest.mark.parametrize("block", [256, 8])
def test_same_classes_and_links_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(st, "BLOCK", block)
    texts = corpus(5)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, id int, node string").repartition(4)
    got = {r.doc_id: (r.class_id, r.links) for r in st.similar_texts(docs).collect()}
    assert got == brute_force(texts)


@pytest.mark.parametrize("find", [st.similar_texts, near_copies])
def test_repeated_rows_and_rows_without_id(spark, find):
    texts = corpus(3)
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[75]] * 3 + [rows[0]] * 2 + [(None, texts[76]), (None, texts[77] + " end"), (None, "alone without an id"), (5, "another text under a known id")]
    expected = brute_force([t for _, t in rows])
    ids = {}
    for k, (i, _) in enumerate(rows):
        ids.setdefault(expected[k][0], []).append(i)
    least = {root: min((i for i in own if i is not None), default=None) for root, own in ids.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted(map(tuple, find(docs).collect()), key=str)
    assert got == sorted(((i, least[expected[k][0]], expected[k][1]) for k, (i, _) in enumerate(rows)), key=str)


def test_one_row_of_each_class(spark):
    texts = corpus(3)
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)]
    rows += [rows[0]] * 3 + [(None, "no id but a text", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    first = {root for root, _ in brute_force(texts).values()}
    assert sorted(map(tuple, st.one_of_each(docs).collect()), key=str) == sorted([rows[i] for i in first] + [rows[-1]], key=str)


def test_runs_make_up_for_the_splits(spark, monkeypatch):
    for similarity in (0.3, 0.5, 0.8, 0.95):
        depth = st.depth_for(similarity)
        assert (1 - similarity**depth) ** st.runs_for(depth, similarity) <= 0.001
    monkeypatch.setattr(st, "BLOCK", 4)
    runs = st.runs_for(st.DEPTH)
    rows = [(i, list(range(runs)), bytes(128)) for i in range(6)] + [(i, list(range(runs, 2 * runs)), bytes(128)) for i in (6, 7)]
    found = st.path_buckets(spark.createDataFrame(rows, "id long, starts array<long>, sketch binary")).groupBy("id").count().collect()
    assert {r.id: r["count"] for r in found} == {i: runs for i in range(8)}


@pytest.mark.parametrize("find", [st.similar_texts, near_copies])
@pytest.mark.parametrize("similarity", [0.5, 0.95])
def test_other_similarities(spark, find, similarity):
    rng = random.Random(8)
    texts = corpus(7)
    for _ in range(10):  # pairs that share about half of their shingles
        base = [f"w{rng.randint(0, 3000)}" for _ in range(150)]
        texts += [" ".join(base), " ".join(base[:110] + [f"x{rng.randint(0, 3000)}" for _ in range(20)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.class_id, r.links) for r in find(docs, similarity).collect()} == brute_force(texts, similarity)


def test_buckets_with_the_same_members_are_compared_once(spark):
    rows = [(n, i, 2) for n, ids in enumerate([(1, 2), (2, 1), (1, 3), (1, 2)]) for i in ids]
    assert sorted(map(tuple, st.different(spark.createDataFrame(rows, "node long, id long, n long")).collect())) == [(0, 1, 2), (0, 2, 2), (2, 1, 2), (2, 3, 2)]


def test_each_record_is_joined_with_its_sketch_once(spark):
    records = spark.createDataFrame([(i, bytes([i])) for i in range(4)], "id long, sketch binary")
    members = spark.createDataFrame([(node, i, 10 * node) for node in range(50) for i in range(3)], "node long, id long, n long")
    found = st.with_sketches(members, records)
    assert sorted((r.node, r.id, r.n, bytes(r.sketch)) for r in found.collect()) == [(node, i, 10 * node, bytes([i])) for node in range(50) for i in range(3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join Inner") < plan.index("Aggregate [id")


def test_no_documents(spark):
    assert st.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
