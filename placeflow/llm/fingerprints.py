"""MinHash fingerprints of texts, and near copies found by them.

A fingerprint holds, for each of 128 universal hash functions, one byte of the
smallest hash among a text's five-word shingles. The share of bytes in which two
fingerprints agree, less what chance gives, estimates the Jaccard similarity of
the texts. Equal texts have equal fingerprints.

``near_copies`` cuts the minima into bands, joins documents that share a band in
Spark and keeps those whose exact Jaccard similarity is 0.8 or more.

Null and empty texts have the fingerprint of no shingles, which is like itself
and (by chance apart) like no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm import textbytes as tb
from placeflow.llm.similar_texts import COORDINATES, RECALL, SIMILARITY, _minima, classes, hashed, records_of, shared
from placeflow.llm.tables import cut

SLICE_BYTES = 200_000
#: Bands of so many minima are told apart by one byte of each.
SKETCHED_BAND = 5
_U = np.uint64


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of bytes per text; texts that occur again are hashed once."""
    coded = texts.fill_null("").dictionary_encode()
    data, offsets = tb.utf8(coded.dictionary)
    parts = [np.zeros((0, COORDINATES), np.uint8)]
    for a, b in tb.slices(offsets, SLICE_BYTES):
        minima = _minima(*tb.shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
        parts.append((tb.mix(minima) & _U(255)).astype(np.uint8))
    return np.concatenate(parts)[coded.indices.to_numpy()]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, row by row."""
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


def compare(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``rows`` with ``<text>_print``, and ``<column>_print`` and its likeness under the given name for the other text columns."""
    columns = [text, *others]
    kept = [c for c in rows.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                n = part.num_rows
                every = signatures(pa.concat_arrays([part[c].cast(pa.large_string()) for c in columns])).reshape(len(columns), n, COORDINATES)
                prints = [pa.array([x.tobytes().hex() for x in side], pa.string()) for side in every]
                alike = [pa.array(likeness(every[0], side)) for side in every[1:]]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *prints, *alike], [*kept, *(f"{c}_print" for c in columns), *others.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema]
    fields += [f"`{c}_print` string" for c in columns] + [f"`{c}` double" for c in others.values()]
    return rows.select(*kept, *columns).mapInArrow(run, ", ".join(fields))


def band_size(similarity: float) -> int:
    """Minima in a band: as many as still bring a share RECALL of the pairs at ``similarity`` together. At 0.8 five miss one pair in twenty thousand."""
    return next((k for k in range(5, 0, -1) if (1 - similarity**k) ** (COORDINATES // k) <= 1 - RECALL), 1)


def _bands(minima: np.ndarray, size: int) -> np.ndarray:
    """One hash for each band of ``size`` minima."""
    count = COORDINATES // size
    bands = np.zeros((len(minima), count), _U)
    for k in range(size):
        bands = tb.mix(bands * _U(3) + minima[:, k * count:(k + 1) * count] + np.arange(count, dtype=_U))
    return bands


def _shared_bands(records: DataFrame, size: int) -> DataFrame:
    """Members of the bands that records share. Long bands are read off the sketch, which has a byte of each minimum."""
    bands = "bands"
    if size >= SKETCHED_BAND:
        bands = F.array(*[F.xxhash64(F.lit(k), F.substring("sketch", k * size + 1, size)) for k in range(COORDINATES // size)])
    return cut(shared(records.select("id", F.explode(bands).alias("node"))))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id and links of every document, as the similarity join gives them, with candidates from shared bands."""
    size = band_size(similarity)
    own = 0 if size >= SKETCHED_BAND else None  # such bands need not be kept beside the sketch
    found = hashed(docs, lambda batches: records_of(batches, "bands", lambda minima: _bands(minima, size)[:, :own]), "doc_id long, row_key binary, first_key long, second_key long, size int, bands array<long>, sketch binary")
    return classes(docs, found, lambda records: _shared_bands(records, size), similarity).select("doc_id", "class_id", "links")
