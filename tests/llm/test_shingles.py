import numpy as np
import pyarrow as pa
import pytest

from placeflow.llm import textbytes as tb
from placeflow.llm.fingerprints import signatures


@pytest.mark.parametrize("text", ["one", "one two", "one two three four", "one two three four five six"])
def test_a_text_alone_has_the_shingles_that_it_has_among_others(text):
    alone, starts = tb.shingles(*tb.utf8(pa.array([text])))
    among, first = tb.shingles(*tb.utf8(pa.array([text, "some other words that follow the text"])))
    assert starts.tolist() == first[:2].tolist()
    assert alone.tolist() == among[:first[1]].tolist()


@pytest.mark.parametrize("text", ["one", "one two three four"])
def test_short_text_before_a_very_long_one(text):
    both = signatures(pa.array([text, "word " * 250_000]))
    assert np.array_equal(both[:1], signatures(pa.array([text])))
