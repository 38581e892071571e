import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from placeflow.llm import token_files as tf
from placeflow.llm.subwords import LOWER_CASE_WORDS, vocabulary_path

TEXTS = ["The quick brown fox", "", None, "naïve café 東京 🙂", "word " * 3000, "a", "THE END's \n\t 12345", "x" * 5000]


@pytest.mark.parametrize("values", [
    [], [7], [0, 0, 0], [-2**63, -5, -5, 0, 2**63 - 1], list(range(3000)), [5] * 1500 + [10**12] * 700,
    np.cumsum(np.random.default_rng(1).integers(0, 5000, 4000)).tolist()])
def test_ascending_values_come_back_whole_and_in_part(values):
    stated, arrays = tf.Ascending.of(np.array(values, np.int64)).parts()
    held = tf.Ascending.read(stated, b"".join(arrays))
    assert held.select(0, len(values)).tolist() == values
    for a, b in ((0, 1), (1, 3), (511, 514), (1023, 1024), (700, 2900)):
        assert held.select(min(a, len(values)), min(b, len(values))).tolist() == values[a:b]
    for v in values[::97]:
        assert held.find(v) == values.index(v)
    assert held.find(2**63) == len(values)


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(2).integers(1, 1000, 100_000))
    bits = 8 * sum(map(len, tf.Ascending.of(ends).parts()[1])) / len(ends)
    assert bits < 2.2 + np.log2(ends[-1] / len(ends))


def expected(rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(LOWER_CASE_WORDS))
    out, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("file_tokens", [1, 2000, tf.FILE_TOKENS])
def test_documents_read_back_equal_the_library(spark, tmp_path, file_tokens):
    rows = [(37 * i % 101 - 20, TEXTS[i % len(TEXTS)]) for i in range(100)] + [(200 + i, "long text " * 60_000) for i in range(4)]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, file string, start int").repartition(4)
    held = tf.write(docs, vocabulary_path(LOWER_CASE_WORDS), str(tmp_path / "out"), file_tokens=file_tokens)
    assert sorted(map(tuple, held.documents().collect())) == expected(sorted(rows))
    assert (held.index.count() > 3) == (file_tokens < tf.FILE_TOKENS)


def test_single_documents_are_found_by_id(spark, tmp_path):
    rows = [(None, "nobody"), (3, "three"), (3, "three"), (8, "eight words of text"), (None, None)]
    held = tf.write(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), vocabulary_path(LOWER_CASE_WORDS), str(tmp_path / "out"))
    got = sorted(map(tuple, held.documents().collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == [None, None, 3, 3, 8]
    tokenizer = Tokenizer.from_file(vocabulary_path(LOWER_CASE_WORDS))
    for name, documents in held.index.select("file", "documents").collect():
        file = tf.TokenFile(f"{held.folder}/{name}")
        assert len(file) == documents and file.number(5) is None
        number = file.number(8)
        if number is not None:
            assert file.ids(number).tolist() == [*tokenizer.encode("eight words of text", add_special_tokens=False).ids, 2]


def test_no_documents(spark, tmp_path):
    held = tf.write(spark.createDataFrame([], "doc_id long, text string"), vocabulary_path(LOWER_CASE_WORDS), str(tmp_path / "out"))
    assert held.documents().collect() == []


def test_files_of_lost_tasks_are_not_read(spark, tmp_path):
    held = tf.write(spark.createDataFrame([(1, "one")], "doc_id long, text string"), vocabulary_path(LOWER_CASE_WORDS), str(tmp_path / "out"))
    files, path = fs.FileSystem.from_uri(held.folder)
    with files.open_output_stream(f"{path}/left-behind.ids") as out:
        out.write(b"broken off")
    assert [r.doc_id for r in held.documents().collect()] == [1]
