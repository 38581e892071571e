import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from placeflow.llm import packing, subwords
from placeflow.llm.encoded_texts import encode_texts, round_trip
from placeflow.llm.token_counts import commit, signed, totals

ODD = [None, "", " ", "\n", "a", " a  b\t\n c d\x1ce  f", "it's we'll  I'd", "<|endoftext|> x<|endoftext|>y", "ééé ñandú 日本語のテキスト 12345",
       "é Ä", "!!!???...", "tail \n\n ", "\r\nline\r\n", "😀👩‍👩‍👧 ok", "ΑΣ ΑΣ.", "<|startoftext|> go"]


def long_texts(seed=1):
    rng = random.Random(seed)
    letters = "aaabetionsthrée日本"
    return ["".join(rng.choice(letters) for _ in range(9000)), "a" * 5000, "ab" * 3000 + " " + "!?" * 2000, " " * 3000 + "x", "x" + "\n" * 2500,
            "7" * 4001, "".join(rng.choice("abc") for _ in range(3000)) + "<|endoftext|>" + "ing" * 1500, " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 12))) for _ in range(4000))]


@pytest.fixture(scope="module", params=[subwords.BYTE_LEVEL, subwords.LOWER_CASE_WORDS])
def vocabulary(request):
    return subwords.vocabulary_path(request.param)


def encoder(path):
    return (subwords.ByteEncoder if path.endswith(subwords.BYTE_LEVEL) else subwords.WordEncoder)(path)


def test_ids_equal_those_of_the_library(vocabulary):
    texts = [t or "" for t in ODD] + long_texts()
    want = [e.ids for e in subwords.load(vocabulary).encode_batch(texts, add_special_tokens=False)]
    ids, starts = encoder(vocabulary).encode(texts)
    for i, text in enumerate(texts):
        assert ids[starts[i]:starts[i + 1]].tolist() == want[i], text[:50]


def test_tree_equals_whole_for_random_unsplit_text(monkeypatch):
    monkeypatch.setattr(subwords, "LONG", 40)
    monkeypatch.setattr(subwords, "SEAM", 2)
    encoder, rng = subwords.ByteEncoder(subwords.vocabulary_path(subwords.BYTE_LEVEL)), random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["th", "e", "ing", "tion", "s", "é", "ab", "er", "日"]) for _ in range(rng.randint(30, 400)))
        assert encoder.encode_unsplit(text) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip_digests(spark):
    path = subwords.vocabulary_path(subwords.BYTE_LEVEL)
    texts, library = ODD + long_texts(2), subwords.load(path)
    docs = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "doc_id long, ids int, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in round_trip(docs, path).collect()}
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert got == {i: (len(x), sha(",".join(map(str, x))), sha(library.decode(x, skip_special_tokens=False))) for i, x in enumerate(ids)}
    assert {r.doc_id: r.ids for r in encode_texts(docs, path).collect()} == dict(enumerate(ids))


def test_exact_complements_fill_sequences():
    assert packing.plan({6: 2, 4: 2}, 10) == [((6, 4), 2)]
    assert packing.plan({5: 4}, 10) == [((5, 5), 2)]
    assert packing.plan({7: 1, 2: 1, 1: 1}, 10) == [((7, 2, 1), 1)]
    assert packing.plan({4: 1, 3: 1, 2: 1, 1: 1}, 10) == [((4, 3, 2, 1), 1)]
    assert packing.plan({}, 10) == []


@pytest.mark.parametrize("capacity", [16, 100, 4096])
def test_plans_use_every_piece_once(capacity):
    rng = random.Random(capacity)
    counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(200)}
    used = Counter()
    for kind, times in packing.plan(counts, capacity):
        assert sum(kind) <= capacity and times > 0
        for x in kind:
            used[x] += times
    assert used == counts


def test_sequences_of_a_corpus_are_full():
    rng = random.Random(6)
    counts = Counter(min(4096, int(rng.lognormvariate(6.3, 1.1)) + 1) for _ in range(50_000))
    needed = -(-sum(k * n for k, n in counts.items()) // 4096)
    assert sum(times for _, times in packing.plan(counts)) <= needed * 1.001 + 1


def test_words_of_a_corpus_have_the_ids_of_the_library(spark, data_root):
    texts = [r.text or "" for r in spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).collect()]
    for name in (subwords.BYTE_LEVEL, subwords.LOWER_CASE_WORDS):
        path = subwords.vocabulary_path(name)
        want = [e.ids for e in subwords.load(path).encode_batch(texts, add_special_tokens=False)]
        ids, starts = encoder(path).encode(texts)
        assert np.array_equal(starts, np.concatenate([[0], np.cumsum([len(x) for x in want])]))
        assert np.array_equal(ids, np.concatenate([np.array(x, np.uint32) for x in want]))


def test_packed_pieces_are_gapless(spark):
    path = subwords.vocabulary_path(subwords.LOWER_CASE_WORDS)
    texts, library = (ODD + long_texts(3)) * 3, subwords.load(path)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, number int")
    rows = packing.pack(packing.pieces(docs, path)).collect()
    at: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 4096
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(k, a, min(4096, len(ids) - a), zlib.crc32(ids[a:a + 4096])) for k, a in enumerate(range(0, len(ids), 4096))]


def test_packing_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.pieces(docs, subwords.vocabulary_path(subwords.LOWER_CASE_WORDS))).count() == 0


def test_totals_follow_changes_and_replays(spark, tmp_path):
    vocabularies = {"v1": subwords.vocabulary_path(subwords.BYTE_LEVEL), "v2": subwords.vocabulary_path(subwords.BYTE_LEVEL)}
    schema = "old struct<source:string,lang:string,version:string,text:string>, new struct<source:string,lang:string,version:string,text:string>"
    a, b, c = ("web", "en", "v1", "one two three"), ("web", None, "v1", None), ("web", "en", "v1", "four")
    batches = [[(None, a), (None, b), (None, c)], [(c, None), (a, ("web", "en", "v2", "one two"))]]
    for number in (0, 1, 1, 0):
        commit(str(tmp_path), number, signed(spark.createDataFrame(batches[number], schema), vocabularies))
    assert sorted(map(tuple, totals(spark, str(tmp_path)).collect()), key=str) == [("web", "en", "v2", 1, 2), ("web", None, "v1", 1, 0)]
