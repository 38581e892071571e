import random

import corpus_pipeline


def test_repeated_rows_and_rows_without_id_pass_all_stages_once(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(3, 8))) for _ in range(n))
    rows = [(i, prose(60), "aa", 0) for i in range(12)]
    rows = [(i, text, lang, len(text)) for i, text, lang, _ in rows]
    rows += [rows[3]] * 3 + [(None, text := prose(60), "aa", len(text))] * 2 + [(None, text := prose(70), "aa", len(text))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        expected = rows if name in ("language", "toxicity") else set(rows)
        assert sorted(map(tuple, docs.collect()), key=str) == sorted(expected, key=str), name
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in packed), key=str) == sorted((r[0] for r in set(rows)), key=str)


def test_documents_without_language_and_with_columns_of_any_name(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, " ".join(f"{rng.choice('abcdef')}{rng.randint(0, 999)}x" for _ in range(40)), None, "a", 0.9, "b", i, "c") for i in range(8)]
    rows += [(8, " 12 !", None, "a", 0.9, "b", 8, "c"), (9, None, None, "a", 0.9, "b", 9, "c"), (10, "", None, "a", 0.9, "b", 10, "c")]
    schema = "doc_id long, text string, lang string, lang_pred string, score double, row_key string, id long, document string"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), schema)
        kept = sorted(map(tuple, docs.collect()))
        assert set(kept) <= set(rows[:8]) and (name != "language" or kept == rows[:8])


def test_no_documents_pass_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
