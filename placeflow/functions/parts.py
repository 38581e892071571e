"""Long values in small parts.

A batch that reaches Python may hold thousands of documents, and what is parsed from one
takes many times its size. Functions that parse documents go through a batch part by
part, so that only one part's result is in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

#: Characters or bytes that a part may hold, besides its last value.
PART_SIZE = 500_000


def in_parts(batches: Iterator[pd.Series], size: int = PART_SIZE) -> Iterator[pd.Series]:
    """The texts or bytes of ``batches`` in order, in parts of little more than ``size``; nulls have no length."""
    for batch in batches:
        lengths = batch.map(lambda value: len(value) if isinstance(value, (str, bytes)) else 0).astype("int64")
        before = lengths.cumsum() - lengths
        for _, part in batch.groupby((before // size).to_numpy()):
            yield part


# Executors may not have this package installed: its functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
