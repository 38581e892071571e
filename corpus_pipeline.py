"""Preparation of a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and is written and read
again before the next, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm import language, packing, repeated_bytes, similar_texts, toxicity
from placeflow.llm.subwords import LOWER_CASE_WORDS, vocabulary_path
from placeflow.llm.tables import read
from placeflow.session import shared_dir


def _apart(docs: DataFrame) -> DataFrame:
    """The text and, in one column, everything else, so that no column of ``docs`` meets a stage's own."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _together(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The ``columns`` of documents taken apart, some of them ``changed``."""
    return rows.select(*[changed.get(c, F.col(c if c == "text" else f"document.`{c}`")).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents without a letter; the others get the language that the network reads in them.

    Where no document names its language there is nothing to learn from, and all keep theirs.
    """
    model = language.fit(docs)
    found = language.identify(_apart(docs.where(F.col("text").rlike(r"\p{L}"))), model, ["text", "document"])
    return _together(found, docs.columns, **({} if model is None else {"lang": F.col("lang_pred")}))


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that the toxicity network scores 0.5 or more."""
    labels = read(spark, path, "labels").select("doc_id", "toxic").distinct()
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _together(toxicity.score(_apart(docs), model, ["text", "document"]).where("score < 0.5"), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar texts, once if its row is repeated."""
    return similar_texts.one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cut out strings of 200 bytes that occur more than once; documents with no letter left go.

    No two texts are equal by now, so a text's hash identifies its row, also where doc_id is null.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.xxhash64("text").alias("doc_id"), "text", F.struct(*others).alias("row"))
    rest = repeated_bytes.without_repeated(rows, others=["row"]).where(F.col("text").rlike(r"\p{L}"))
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in others else None
    return rest.select(*(F.col("text") if c == "text" else size.alias(c) if c == "n_chars" else F.col(f"row.{c}") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack(packing.pieces(docs, vocabulary_path(LOWER_CASE_WORDS)))


ROW_GROUP_BYTES = 16 << 20

STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("similar_texts", keep_one_of_similar),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents in ``path``."""
    docs = read(spark, path, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        # Texts are long: a row group is held in memory until it is full.
        stage(spark, docs, path).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
