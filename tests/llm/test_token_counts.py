import pytest

from placeflow.llm.subwords import BYTE_LEVEL, vocabulary_path
from placeflow.llm.token_counts import signed


def test_unknown_tokenizer_version_is_an_error(spark):
    side = "struct<source:string,lang:string,version:string,text:string>"
    changes = spark.createDataFrame([(None, ("web", "en", "1", "a b")), (None, ("web", "en", "3", "c d"))], f"old {side}, new {side}")
    vocabulary = vocabulary_path(BYTE_LEVEL)
    assert [r.documents for r in signed(changes, {"1": vocabulary, "3": vocabulary}).collect()] == [1, 1]
    with pytest.raises(Exception, match="no vocabulary for tokenizer version '3'"):
        signed(changes, {"1": vocabulary}).collect()
