import hashlib

import numpy as np
import pytest

from placeflow.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def by_hand(rows):
    """Codes, errors and codebooks, comparing every part with every entry in plain Python."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    numbers = [[int(np.floor(4096 * float(np.float32(x)))) for x in r[1]] for r in kept]
    width = len(numbers[0]) // 8
    parts = [[tuple(n[k * width:(k + 1) * width]) for k in range(8)] for n in numbers]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))[:16]
    books = [[parts[i][k] for i in order] for k in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(6):
        for k in range(8):
            held = {}
            for p in parts:
                held.setdefault(nearest(p[k], books[k])[1], []).append(p[k])
            for i, own in held.items():
                books[k][i] = tuple(sum(c) // len(own) for c in zip(*own, strict=True))
    found = [[nearest(p[k], books[k]) for k in range(8)] for p in parts]
    errors = [sum(d for d, _ in f) for f in found]
    labels = {}
    for r, e in zip(kept, errors, strict=True):
        labels[r[2]] = labels.get(r[2], 0) + e
    sha = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((r[0], "".join(f"{i:02x}" for _, i in f), e, labels[r[2]], sha) for r, f, e in zip(kept, found, errors, strict=True))


@pytest.mark.parametrize("spread", [0.01, 1.0, 40.0])
def test_equals_comparing_with_every_entry(spark, spread):
    random = np.random.default_rng(5)
    rows = [(i, (random.standard_normal(24) * spread).astype(np.float32).tolist(), int(i % 3) if i % 5 else None, "") for i in range(150)]
    rows += [rows[3], rows[3], (200, None, 1, ""), (201, [None] + [0.0] * 23, 1, ""), (202, [float("nan")] + [0.0] * 23, 1, ""),
             (203, [float("-inf")] + [0.0] * 23, None, ""), (204, [0.0] * 24, None, "")]
    got = vc.compress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_fewer_vectors_than_entries_and_none(spark):
    rows = [(1, [0.5] * 8, None, ""), (2, [-0.25] * 8, None, "")]
    assert sorted(map(tuple, vc.compress(spark.createDataFrame(rows, SCHEMA)).collect())) == by_hand(rows)
    assert vc.compress(spark.createDataFrame([(1, None, 2, "")], SCHEMA)).collect() == []
    assert vc.compress(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ties_go_to_the_lower_entry_and_shared_hashes_are_harmless():
    book = np.array([[0, 0], [10, 0], [0, 0]])
    cells = vc.Cells(book)
    parts = np.array([[5, 0], [0, 0], [11, 3]])
    assert cells.nearest(parts)[0].tolist() == [0, 0, 1]
    cells.cells[:] = 99  # as if other cells had taken the same hashes
    cells.candidates[:] = False
    assert [x.tolist() for x in cells.nearest(parts)] == [[0, 0, 1], [25, 0, 10]]


def test_unequal_lengths_are_an_error(spark):
    rows = spark.createDataFrame([(1, [0.5] * 9, 1, "")], SCHEMA)
    with pytest.raises(ValueError, match="equal parts"):
        vc.fit(rows)
