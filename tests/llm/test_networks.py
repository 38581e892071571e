import random

import numpy as np
import pytest

from placeflow.llm import language, toxicity
from placeflow.llm.recurrent import Layer, states

WORDS = {"aa": ["kala", "moku", "lani", "hale", "wai", "nui"], "bb": ["strk", "prst", "vlk", "brzd", "krk", "zmrz"]}


def text(rng, kind, n):
    return " ".join("".join(rng.choice(WORDS[kind]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_gradient_through_time():
    random_ = np.random.default_rng(0)
    layer = Layer(3, random_)
    layer.recurrent = layer.recurrent.astype(np.float64)
    given, slope = random_.standard_normal((5, 9, 2)), random_.standard_normal((5, 3, 2))

    def value():
        return float((np.asarray(layer.forward(given), np.float64) * slope).sum())

    value()
    inputs, weights = layer.backward(slope)
    for array, gradient in ((given, inputs), (layer.recurrent, weights)):
        for at in [(0,) * array.ndim, tuple(k - 1 for k in array.shape)]:
            array[at] += 1e-3
            up = value()
            array[at] -= 2e-3
            down = value()
            array[at] += 1e-3
            assert (up - down) / 2e-3 == pytest.approx(gradient[at], rel=0.02, abs=2e-3)
    assert np.allclose(states(layer.recurrent, lambda t: given[t], 5, 2), layer.forward(given), atol=1e-5)


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, kind, rng.randint(3, 80)), kind) for i, kind in enumerate(["aa", "bb"] * 40)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, text(rng, kind, 20), kind) for i, kind in enumerate(["aa", "bb"] * 10)] + [(90, None, "x"), (91, "", "x"), (92, "12 !?", "x"), (93, text(rng, "bb", 9000), "bb")]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(spark.createDataFrame(new, "doc_id long, text string, letters string"), model).collect()}
    assert {i: x[0] for i, x in got.items()} == {i: "und" if kind == "x" else kind for i, _, kind in new}
    assert all(0 <= x[1] <= 1 for x in got.values())


def test_each_of_very_many_languages_is_trained():
    names, seen = [f"{k:03}" for k in range(300)], set()
    model = language.Labeller(names)

    class Texts(list):
        def __getitem__(self, k):
            seen.add(k)
            return super().__getitem__(k)

    model.train(Texts(name.encode() * 4 for name in names), np.arange(300), steps=1)
    assert seen == set(range(300))


def test_no_labels_is_no_model(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit(docs)).collect()[0].lang_pred == "und"
    assert toxicity.score(docs, toxicity.fit(docs.withColumn("toxic", docs.doc_id.cast("int")))).collect()[0].score == 0


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    make = lambda toxic, n: " ".join([text(rng, "aa", n), *(["blorgface"] * toxic), text(rng, "aa", n)])  # a made-up insult
    rows = [(i, make(i % 2, rng.randint(5, 100)), i % 2) for i in range(160)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    new = [(i, make(i % 2, 60), i % 2) for i in range(20)] + [(30, None, 0), (31, "", 0), (32, "?!", 0), (33, make(1, 5000), 1)]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string, score int"), model).collect()}
    assert {i: int(x >= 0.5) for i, x in got.items()} == {i: toxic for i, _, toxic in new}
