"""Exact removal of byte strings that occur more than once in a corpus.

Every byte covered by a ``length``-byte string that also starts somewhere else
is removed, as a suffix array of the whole corpus would find it. The work is
split in three:

1. Each string of ``length`` bytes is assigned to its anchor, the position of
   the q-gram in it with the smallest hash. Equal strings have equal anchors, so
   strings can only be equal within the group of an anchor's hash. Consecutive
   strings of one anchor form a stretch; only about one position in 85 is an
   anchor, and only these are shuffled.
2. Stretches that occur twice as a whole are repeated as a whole. The others
   that share their anchor with a different stretch are refined by bucket
   pointers: buckets of short grams are split by the buckets found at later
   offsets, each pass reusing the buckets of the pass before, up to the full length.
3. The repeated strings go back to their documents, where they are merged into
   spans and cut out.

Only exact bytes count; matches never cross documents. Null and empty texts, and
texts shorter than ``length``, lose nothing. Copies are not exempt: if a long text
occurs twice, both lose all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeflow.llm import textbytes as tb
from placeflow.llm.tables import cut, group_starts, read, whole_groups

LENGTH = 200
GRAM = 32
#: Bytes hashed or refined together. Each takes some 50 bytes of working memory; small slices also stay in the processor's cache.
SLICE_BYTES = 200_000
GROUP_ROWS = 1024
#: Stretches of one anchor that a task refines together; larger groups are counted string by string instead.
HOT_STRETCHES = 20_000

_U = np.uint64
_BASE = 0xC2B2AE3D27D4EB4F
_VALUES = tb.mix(np.arange(1, 257, dtype=np.uint64))
_STRETCHES = "doc_id long, n_bytes int, starts array<int>, anchors array<long>, contents array<long>"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on, by doubling the hashed width."""
    h, width, base = _VALUES[data], 1, _BASE
    while width < GRAM:
        h = h[:-width] * _U(base) + h[width:]
        base, width = base * base % 2**64, width * 2
    return tb.mix(h)


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(document, first string, anchor hash, content hash) of every stretch."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    grams = _gram_hashes(data)
    least = (grams >> _U(32) << _U(32)) | np.arange(len(grams), dtype=np.uint64)
    width, most = 1, length - GRAM + 1
    while width < most:
        step = min(width, most - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sizes = np.diff(offsets)
    first = tb.ragged(offsets[:-1], np.maximum(sizes - length + 1, 0))
    if not len(first):
        return none, none, none, none
    anchor = (least[first] & _U(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(first), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)
    at = np.flatnonzero(new)
    start, last = first[at], first[np.append(at[1:], len(first)) - 1]
    scale = tb.powers(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * scale, out=sums[1:])
    back = tb.powers(pow(_BASE, -1, 2**64), len(data))
    content = tb.mix((sums[last + length] - sums[start]) * back[start] + (last - start).astype(np.uint64))
    document = np.searchsorted(offsets, start, side="right") - 1
    return document, start - offsets[document], grams[anchor[at]].view(np.int64), content.view(np.int64)


def _stretch_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.utf8(batch["text"])
            for a, b in tb.slices(offsets, SLICE_BYTES):
                own = offsets[a:b + 1] - offsets[a]
                document, start, anchor, content = _stretches(data[offsets[a]:offsets[b]], own, length)
                ends = pa.array(np.searchsorted(document, np.arange(b - a + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (start.astype(np.int32), anchor, content)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(np.diff(own).astype(np.int32)), *lists],
                    ["doc_id", "n_bytes", "starts", "anchors", "contents"])

    return run


def refine(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the ``length`` bytes from each position on: positions share a bucket if these bytes are equal.

    Buckets of eight-byte grams are refined by the bucket pointers of later
    offsets. A position alone in its bucket is final and skipped from then on.
    Positions without ``length`` bytes after them are not looked at.
    """
    width = min(8, length)
    value = np.zeros(len(data) - width + 1, np.uint64)
    for k in range(width):
        value = (value << _U(8)) | data[k:len(data) - width + 1 + k]
    pointer = np.arange(len(value), dtype=np.uint32)
    active, key = pointer, value
    while True:
        order = np.argsort(key)
        key = key[order]
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        sizes = np.diff(np.append(head, len(key)))
        members = active[order]
        del order, key
        pointer = pointer.copy()
        pointer[members] = np.repeat(members[head], sizes)
        if width == length:
            return pointer[:len(data) - length + 1]
        step = min(width, length - width)
        shared = members[np.repeat(sizes > 1, sizes)]
        active = np.sort(shared[shared + np.uint32(step) < len(pointer)])
        key = pointer[active].astype(_U) << _U(32) | pointer[active + np.uint32(step)]
        width += step


def _refined(length: int):
    """Within whole groups of an anchor: which strings of each stretch occur elsewhere, as pairs (first, past the last)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for several in whole_groups(batches, ["anchor"], GROUP_ROWS):
            for table in _few_groups(several):
                data, offsets = tb.utf8(table["bytes"])
                pointer = refine(data, length)
                count = np.diff(offsets) - length + 1
                first = tb.ragged(offsets[:-1], count)
                owner = np.repeat(np.arange(len(count)), count)
                seen = np.bincount(pointer[first], weights=table["copies"].to_numpy()[owner], minlength=len(data))
                yield _runs(table, owner, first - offsets[owner], seen[pointer[first]] > 1)

    return run


def _few_groups(table: pa.Table) -> Iterator[pa.Table]:
    """Parts of about SLICE_BYTES that hold whole groups of an anchor; a larger group is a part of its own."""
    starts = np.append(group_starts(table, ["anchor"]), table.num_rows)
    offsets = tb.utf8(table["bytes"])[1][starts]
    for a, b in tb.slices(offsets, SLICE_BYTES):
        yield table.slice(starts[a], starts[b] - starts[a])


def _runs(table: pa.Table, owner: np.ndarray, at: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    edge = np.ones(len(at) + 1, bool)
    edge[1:-1] = (again[1:] != again[:-1]) | (owner[1:] != owner[:-1])
    cuts = np.flatnonzero(edge)
    keep = again[cuts[:-1]]
    a, b = cuts[:-1][keep], cuts[1:][keep] - 1
    rows = pa.array(owner[a])
    return pa.RecordBatch.from_arrays(
        [table["anchor"].combine_chunks().take(rows), table["content"].combine_chunks().take(rows),
         pa.array(at[a].astype(np.int32)), pa.array((at[b] + 1).astype(np.int32))], ["anchor", "content", "a", "b"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that each document was asked for."""
    for batch in batches:
        data, offsets = tb.utf8(batch["text"])
        wanted = batch["wanted"]
        owner = np.repeat(np.arange(batch.num_rows), pa.compute.fill_null(pa.compute.list_value_length(wanted), 0).to_numpy(zero_copy_only=False))
        asked = wanted.flatten()
        start, size = (asked.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "size"))
        # A few thousand stretches at a time, so that one long document does not fill a batch.
        for k in range(0, len(start), GROUP_ROWS):
            part = slice(k, k + GROUP_ROWS)
            taken = data[tb.ragged(offsets[owner[part]] + start[part], size[part])]
            ends = np.concatenate([[0], np.cumsum(size[part])]).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(taken)])
            yield pa.RecordBatch.from_arrays(
                [asked.field(k).slice(part.start, len(ends) - 1) for k in ("anchor", "content", "copies")] + [binary],
                ["anchor", "content", "copies", "bytes"])


def _strings(length: int):
    """One row per string of a stretch, for anchors whose group is too large for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.utf8(batch["bytes"])
            for i in range(batch.num_rows):
                text = data[offsets[i]:offsets[i + 1]].tobytes()
                n = len(text) - length + 1
                digests = [hashlib.blake2b(text[k:k + length], digest_size=16).digest() for k in range(n)]
                columns = [pa.array(np.full(n, batch[c][i].as_py())) for c in ("anchor", "content", "copies")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(n, dtype=np.int32)), pa.array(digests, pa.binary())],
                                                 ["anchor", "content", "copies", "a", "digest"])

    return run


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined; both results are sorted."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    at = np.flatnonzero(new)
    return start[at], end[np.append(at[1:], len(end)) - 1]


def repeated_spans(docs: DataFrame, texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, end) of repeated strings, not merged; ``texts`` is ``docs`` spread by doc_id."""
    found = docs.select("doc_id", "text").mapInArrow(_stretch_batches(length), _STRETCHES)
    found = cut(found.where(F.size("starts") > 0))
    # Stretches of a document follow one another, so each ends where the next starts.
    rows = found.select("doc_id", "n_bytes", "starts", F.posexplode("anchors").alias("i", "anchor"), "contents").select(
        "doc_id", "anchor", F.expr("contents[i]").alias("content"), F.expr("starts[i]").alias("start"),
        F.expr(f"coalesce(try_element_at(starts, i + 2), n_bytes - {length - 1}) - starts[i]").alias("strings"))
    shared = found.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where("count > 1").select("anchor")
    rows = cut(rows.join(shared, "anchor", "left_semi"))
    stretches = rows.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min_by("start", "doc_id").alias("start"), F.first("strings").alias("strings"), F.min("doc_id").alias("doc_id"))
    groups = stretches.groupBy("anchor").agg(F.count("*").alias("stretches"), F.min("copies").alias("fewest")).where("stretches > 1 and fewest = 1")
    stretches = cut(stretches.join(groups.select("anchor", "stretches"), "anchor", "left"))
    whole = stretches.where("copies > 1").select("anchor", "content", F.lit(0).alias("a"), F.col("strings").alias("b"))
    wanted = stretches.where("stretches is not null").groupBy("doc_id").agg(F.collect_list(F.struct(
        "anchor", "content", "copies", "start", (F.col("strings") + length - 1).alias("size"), "stretches")).alias("wanted"))

    def taken(hot: bool) -> DataFrame:
        asked = wanted.select("doc_id", F.filter("wanted", lambda x: (x["stretches"] > HOT_STRETCHES) == F.lit(hot)).alias("wanted"))
        asked = asked.where(F.size("wanted") > 0)
        # All columns of the texts are read, so that they are shuffled once for this and for what is left of them.
        return texts.join(asked, "doc_id").select(*texts.columns, "wanted").mapInArrow(_cut_out, "anchor long, content long, copies long, bytes binary")

    few = taken(False).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_refined(length), "anchor long, content long, a int, b int")
    parts = [whole, few]
    if stretches.where(F.col("stretches") > HOT_STRETCHES).limit(1).count():
        strings = cut(taken(True).mapInArrow(_strings(length), "anchor long, content long, copies long, a int, digest binary"))
        again = strings.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
        parts.append(strings.join(again, "digest", "left_semi").select("anchor", "content", "a", (F.col("a") + 1).alias("b")))
    repeated = parts[0]
    for part in parts[1:]:
        repeated = repeated.union(part)
    return rows.join(repeated, ["anchor", "content"]).select(
        "doc_id", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b") + (length - 1)).alias("end"))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tb.utf8(batch["text"])
        removed, spans, kept = [], [], []
        for i, found in enumerate(batch["spans"]):
            text = data[offsets[i]:offsets[i + 1]]
            if found.is_valid and len(found.values):
                start, end = (found.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "end"))
                start, end = merge_spans(start, end)
                keep = np.ones(len(text), bool)
                keep[tb.ragged(start, end - start)] = False
                removed.append(int((end - start).sum()))
                spans.append(len(start))
                text = text[keep]
            else:
                removed.append(0)
                spans.append(0)
            kept.append(text.tobytes())
        others = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in others), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            [*others, "n_bytes", "n_removed", "n_spans", "kept"])


def _as_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([x.as_py().decode(errors="ignore") for x in batch["kept"]], pa.string())
        others = [c for c in batch.schema.names if c != "kept"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), texts], [*others, "text"])


def without_repeated(docs: DataFrame, length: int = LENGTH, others: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns ``others`` and the text left of every document; characters that a removed string cut in two are dropped."""
    schema = _measured(docs, others).add("text", "string")
    return _with_spans(docs, length, others).mapInArrow(lambda batches: _as_text(_kept(batches)), schema).select("doc_id", *others, "text")


def remove_repeated(docs: DataFrame, length: int = LENGTH, others: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns ``others``, n_bytes, n_removed, n_spans and ``kept`` (the bytes left, which may cut a character) of every document.

    ``docs`` has a unique long ``doc_id`` and ``text``; columns that are not named are ignored.
    """
    return _with_spans(docs, length, others).mapInArrow(_kept, _measured(docs, others).add("kept", "binary"))


def _with_spans(docs: DataFrame, length: int, others: Sequence[str]) -> DataFrame:
    texts = docs.select("doc_id", *others, "text").repartition("doc_id")
    spans = repeated_spans(docs, texts, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", *others, "text", "spans")


def _measured(docs: DataFrame, others: Sequence[str]) -> StructType:
    schema = docs.select("doc_id", *others).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return schema


def repeated_bytes_job(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without repeated 200-byte strings, as a digest."""
    return remove_repeated(read(spark, path, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
