"""Removing passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import pieces
from salesmart.llm.words import (
    Words, find_words, per_text, ranges, sliding_minimum, text_bytes, window_hashes, window_starts, word_hashes,
)

WINDOW = 13
#: Words whose fingerprint picks a window's bucket.
MINIMISER = 3
#: Text of the documents for each bucket; a bucket's task holds about ten times as much.
BUCKET_BYTES = 8 << 20
#: Windows that a bucket's task holds at a time, about 100 bytes each while they are sorted.
MOST_WINDOWS = 3_000_000
#: Words whose bytes are copied at a time.
SPELT_AT_ONCE = 100_000
_LAST = (1 << 63) - 1
_RUN = np.dtype([("id", "<i8"), ("copy", "<i4"), ("first", "<i4"), ("words", "<i4")])
_SECOND_BASE = 0xA0761D6478BD642F


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every passage that a document with a smaller id already holds.

    A passage is `window` or more consecutive words, whatever white space lies between
    them. Each word goes that lies in a window whose words also occur in a row with
    a smaller id, as the texts were given; the white space after it goes too.

    Consecutive windows of a document that share a minimiser (the least fingerprint of
    three words in the window) travel as one packed string to the minimiser's bucket. There
    windows are sorted by their 128-bit fingerprints, so equal ones meet.

    No task holds all copies of a passage. Of those in one slice of the documents only the copy
    with the smallest id goes to the bucket, and the bucket's task drops the others as they come. If the
    different windows of a bucket are too many for its memory, Spark compares what is left of them.

    The text column is replaced, and `n_words` (before) and `n_removed` are added. Null
    texts stay null and have no words. A null id counts as larger than any
    other. Rows that share an id take nothing from each other.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length(text)).alias("bytes")).first()["bytes"] or 0
    buckets = max(size // BUCKET_BYTES, spark.sparkContext.defaultParallelism)
    keyed = documents.withColumns({
        "_id": F.coalesce(F.col(id).cast("long"), F.lit(_LAST)), "_copy": F.hash(text)})
    packed = keyed.select("_id", "_copy", text).mapInArrow(
        lambda batches: _pack(batches, window, buckets), "bucket int, runs binary, words binary")
    most = MOST_WINDOWS
    least = F.min("_id").over(Window.partitionBy("settled", "one", "two"))
    spans = (packed.repartitionById(buckets, F.col("bucket"))
             .mapInArrow(lambda batches: _repeated(batches, window, most),
                         "settled boolean, one long, two long, _id long, _copy int, first int, last int")
             .withColumn("least", least).where(F.col("settled") | (F.col("least") < F.col("_id")))
             .groupBy("_id", "_copy").agg(F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last")))
    return _cut(keyed.join(spans, ["_id", "_copy"], "left"), text).select(
        *[c for c in documents.columns if c.lower() not in ("n_words", "n_removed")], "n_words", "n_removed")


def _pack(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=3).compress
    for piece in pieces(batches, 2):
        words = find_words(piece.column(2))
        starts = window_starts(words, window)
        if not len(starts):
            continue
        hashes = word_hashes(words)
        owner = np.searchsorted(words.first, starts, side="right") - 1
        id, copy = piece.column(0).to_numpy()[owner], piece.column(1).to_numpy()[owner]
        later = _later(window_hashes(hashes, window)[starts], window_hashes(hashes, window, _SECOND_BASE)[starts], id)
        if later.any():
            spans = _spans(id[later], copy[later], (starts - words.first[owner])[later], window)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(spans["id"][0] % buckets)], pa.int32()), pa.array([compress(_columns(spans))], pa.binary()),
                 pa.array([None], pa.binary())], names=["bucket", "runs", "words"])
            starts = starts[~later]
        least = sliding_minimum(window_hashes(hashes, MINIMISER), window - MINIMISER + 1)[starts]
        begins = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (least[1:] != least[:-1])])
        windows = np.diff(np.r_[begins, len(starts)])
        bucket = (least[begins] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        runs = np.zeros(len(order), _RUN)
        first = starts[begins][order]
        owner = np.searchsorted(words.first, first, side="right") - 1
        runs["id"] = piece.column(0).to_numpy()[owner]
        runs["copy"] = piece.column(1).to_numpy()[owner]
        runs["first"] = first - words.first[owner]
        runs["words"] = windows[order] + window - 1
        spelt, ends = _spell(words, ranges(first, runs["words"].astype(np.int64)))
        cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True])
        word_cuts = np.r_[0, np.cumsum(runs["words"], dtype=np.int64)][cuts]
        byte_cuts = np.r_[0, ends][word_cuts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[order][cuts[:-1]].astype(np.int32)),
             pa.array([compress(_columns(runs[a:b])) for a, b in zip(cuts, cuts[1:])], pa.binary()),
             pa.array([compress(spelt[a:b].tobytes()) for a, b in zip(byte_cuts, byte_cuts[1:])], pa.binary())],
            names=["bucket", "runs", "words"])


def _spell(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words, a space after each, and where each ends."""
    length = (words.end - words.start)[which] + 1
    ends = np.cumsum(length)
    data, spelt = np.append(words.data, np.uint8(32)), np.empty(ends[-1] if len(ends) else 0, np.uint8)
    # In parts, as the place of each byte takes far more memory than the byte.
    for a in range(0, len(which), SPELT_AT_ONCE):
        part = slice(a, a + SPELT_AT_ONCE)
        first = ends[a] - length[a]
        taken = data[ranges(words.start[which[part]], length[part])]
        spelt[first : first + len(taken)] = taken
    spelt[ends - 1] = 32
    return spelt, ends


def _columns(runs: np.ndarray) -> bytes:
    """Field by field, which compresses better than row by row."""
    return b"".join(runs[name].tobytes() for name in _RUN.names)


def _rows(content: bytes) -> np.ndarray:
    n = len(content) // _RUN.itemsize
    runs, at = np.zeros(n, _RUN), 0
    for name in _RUN.names:
        runs[name] = np.frombuffer(content, _RUN[name], n, at)
        at += n * _RUN[name].itemsize
    return runs


def _repeated(batches: Iterator[pa.RecordBatch], window: int, most: int) -> Iterator[pa.RecordBatch]:
    """Stretches of words whose windows also occur under a smaller id, for all runs of a bucket.

    Those are settled. If more than half of `most` windows are left that have no smaller id so far, they are
    passed on one by one with their fingerprints, and so are all that are left at the end.
    """
    expand = zstandard.ZstdDecompressor().decompress
    held, size, passed_on = [], 0, False
    for batch in batches:
        for runs, spelt in zip(batch.column(1), batch.column(2)):
            runs = _rows(expand(runs.as_py()))
            if not spelt.is_valid:
                yield from _settled(runs)
                continue
            held.append(_windows(runs, expand(spelt.as_py()), window))
            size += len(held[-1][0])
            if size > most:
                spans, left = _settle(held, window)
                yield from _settled(spans)
                held, size = [left], len(left[0])
                if size > most // 2:
                    yield from _open(left, window)
                    held, size, passed_on = [], 0, True
    if held:
        spans, left = _settle(held, window)
        yield from _settled(spans)
        if passed_on:
            yield from _open(left, window)


def _windows(runs: np.ndarray, spelt: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Two fingerprints, id, copy and place of each window of some runs."""
    hashes = word_hashes(find_words(pa.array([spelt], pa.binary())))
    count = runs["words"].astype(np.int64) - window + 1
    at = ranges(np.cumsum(runs["words"], dtype=np.int64) - runs["words"], count)
    own = np.repeat(np.arange(len(runs)), count)
    place = runs["first"][own] + ranges(np.zeros(len(runs), np.int64), count)
    return (window_hashes(hashes, window)[at], window_hashes(hashes, window, _SECOND_BASE)[at],
            runs["id"][own], runs["copy"][own], place.astype(np.int32))


def _later(one: np.ndarray, two: np.ndarray, id: np.ndarray) -> np.ndarray:
    """Which windows also occur under a smaller id."""
    order = np.argsort(one)
    same = one[order][1:] == one[order][:-1]
    if (same & (two[order][1:] != two[order][:-1])).any():
        order = np.lexsort((two, one))
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
    groups = np.flatnonzero(np.r_[True, ~same])
    smallest = np.repeat(np.minimum.reduceat(id[order], groups), np.diff(np.r_[groups, len(order)]))
    later = np.zeros(len(id), bool)
    later[order] = smallest < id[order]
    return later


def _settle(held: list[tuple[np.ndarray, ...]], window: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """The stretches that windows with a smaller id elsewhere make up, and the other windows."""
    columns = tuple(np.concatenate(x) for x in zip(*held))
    held.clear()
    later = _later(*columns[:3])
    return _spans(*(x[later] for x in columns[2:]), window), tuple(x[~later] for x in columns)


def _spans(id: np.ndarray, copy: np.ndarray, place: np.ndarray, window: int) -> np.ndarray:
    """Windows that follow one another in a document, as one stretch."""
    begins = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (id[1:] != id[:-1]) | (copy[1:] != copy[:-1])][: len(id)])
    spans = np.zeros(len(begins), _RUN)
    spans["id"], spans["copy"], spans["first"] = id[begins], copy[begins], place[begins]
    if len(begins):
        spans["words"] = place[np.r_[begins[1:], len(place)] - 1] + window - place[begins]
    return spans


def _settled(spans: np.ndarray) -> Iterator[pa.RecordBatch]:
    # Their fingerprints only spread them over the tasks.
    return _stretches(True, spans["id"] ^ spans["copy"], spans["first"].astype(np.int64), spans["id"], spans["copy"], spans["first"],
                      spans["first"] + spans["words"])


def _open(windows: tuple[np.ndarray, ...], window: int) -> Iterator[pa.RecordBatch]:
    one, two, id, copy, place = windows
    return _stretches(False, one.view(np.int64), two.view(np.int64), id, copy, place, place + np.int32(window))


def _stretches(settled: bool, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(columns[0]), 100_000):
        part = [pa.array(np.ascontiguousarray(x[i : i + 100_000])) for x in columns]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(part[0]), settled)), *part], names=["settled", "one", "two", "_id", "_copy", "first", "last"])


def _cut(documents: DataFrame, text: str) -> DataFrame:
    at = [documents.columns.index(c) for c in ("_first", "_last")]
    names = documents.columns
    text_at = [c.lower() for c in names].index(text.lower())
    kept = [i for i, c in enumerate(names) if c.lower() not in ("n_words", "n_removed") and i not in at]
    schema = documents.select(*[names[i] for i in kept]).schema.add("n_words", "long").add("n_removed", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_at):
            column = piece.column(text_at)
            words = find_words(column)
            gone = np.zeros(len(words.start) + 1, np.int64)
            counts = np.array([len(x) if x.is_valid else 0 for x in piece.column(at[0])], np.int64)
            base = np.repeat(words.first[:-1], counts)
            np.add.at(gone, base + piece.column(at[0]).flatten().to_numpy(), 1)
            np.add.at(gone, base + piece.column(at[1]).flatten().to_numpy(), -1)
            removed = np.cumsum(gone[:-1]) > 0
            arrays = [_without(column, words, removed) if i == text_at else piece.column(i) for i in kept]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(words.count), pa.array(per_text(words, removed))], names=schema.names)

    return documents.mapInArrow(run, schema)


def _without(column: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without some words and the white space after each."""
    _, bounds = text_bytes(column)
    following = np.r_[words.start[1:], len(words.data)]
    ends = words.first[1:][words.count > 0] - 1
    following[ends] = bounds[1:][words.count > 0]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.start[removed]] += 1
    np.subtract.at(change, following[removed], 1)
    keep = np.cumsum(change[:-1], dtype=np.int32) == 0
    offsets = np.r_[0, np.cumsum(keep, dtype=np.int64)][bounds]
    texts = pa.Array.from_buffers(
        pa.large_string(), len(column), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(words.data[keep].tobytes())])
    return pc.if_else(column.is_valid(), texts, None).cast(pa.string())
