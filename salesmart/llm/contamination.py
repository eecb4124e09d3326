"""Removing documents that contain passages of evaluation benchmarks."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import add_columns, lists, pieces
from salesmart.llm.words import (
    ALPHANUMERIC, Words, covered, find_words, per_text, window_hashes, window_starts, word_hashes,
)

WINDOW = 13
#: Benchmark windows sent to the executors at once; about 100 bytes each.
BLOCK_WINDOWS = 200_000


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, block: int = BLOCK_WINDOWS) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark.

    Words are runs of letters and digits, compared without ASCII case. A passage
    is `window` consecutive words of one benchmark item, or the whole item if it
    is shorter. Its fingerprints are looked up for every run of words of every
    document, and each match is confirmed on the words themselves.

    Adds `n_words`, `n_hit` (words inside a passage), `hit_spans` (first word and
    the word after the last, for each stretch of hit words) and `hit_items` (ids of the
    items found, in order, each once). Null and empty texts have no words and no hits. Items
    without words match nothing; items with a null id mark words but are not listed.

    The benchmark goes to the executors in blocks of at most `block` windows,
    and all blocks are applied in one pass over the documents.
    """
    spark = documents.sparkSession
    windows = _item_windows(benchmark, item, item_text, window)
    blocks = max(1, math.ceil(windows.count() / block))
    found = documents
    for k in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == k).toArrow()
        table = spark.sparkContext.broadcast(_by_length(rows))
        found = _scan(found, table, text, first=k == 0)
    return found


def contaminated(share: float = 0.05) -> Column:
    """Whether at least `share` of a document's words, and at least one, lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share))


def _item_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1):
            words = find_words(piece.column(1), ALPHANUMERIC, lower=True)
            ids, lengths, passages = [], [], []
            for t, name in enumerate(piece.column(0).to_pylist()):
                own = _spell(words, words.first[t], words.first[t + 1])
                for i in range(max(1, len(own) - window + 1) if own else 0):
                    ids.append(name)
                    lengths.append(min(window, len(own)))
                    passages.append(b" ".join(own[i : i + window]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int32()), pa.array(passages, pa.binary())],
                names=["item", "length", "passage"])

    return benchmark.select(F.col(item).cast("long"), text).mapInArrow(run, "item long, length int, passage binary")


def _spell(words: Words, first: int, last: int) -> list[bytes]:
    return [words.data[a:b].tobytes() for a, b in zip(words.start[first:last], words.end[first:last])]


def _by_length(windows: pa.Table) -> dict[int, tuple[np.ndarray, dict[bytes, list[int]]]]:
    """For each length in words: sorted fingerprints of the passages, and each passage's items."""
    items: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
    for name, length, passage in zip(*(windows.column(i).to_pylist() for i in range(3))):
        items[length][passage] += [name] * (name is not None)
    table = {}
    for length, passages in items.items():
        hashes = word_hashes(find_words(pa.array(passages, pa.binary())))
        table[length] = np.unique(window_hashes(hashes, length)[::length]), dict(passages)
    return table


def _scan(documents: DataFrame, table, text: str, first: bool) -> DataFrame:
    added = "n_words long, n_hit long, hit_spans array<struct<first:int,last:int>>, hit_items array<long>"
    if first:
        return add_columns(documents, added, lambda column: _hits(column, table.value), text)
    earlier = documents.withColumnsRenamed({"hit_spans": "_spans", "hit_items": "_items"})
    found = add_columns(earlier, added, lambda column: _hits(column, table.value), text)
    spans = F.array_sort(F.concat("_spans", "hit_spans"))
    merged = F.aggregate(spans, F.array().cast("array<struct<first:int,last:int>>"), _join_span)
    return (found.withColumns({"hit_spans": merged, "hit_items": F.array_sort(F.array_union("_items", "hit_items"))})
            .withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("long"),
                                             lambda n, s: n + (s["last"] - s["first"]).cast("long")))
            .drop("_spans", "_items"))


def _join_span(done: Column, span: Column) -> Column:
    """Append a span, or lengthen the last one if they touch."""
    last = F.element_at(done, -1)
    longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
    return (F.when(F.size(done) == 0, F.array(span))
            .when(last["last"] >= span["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
            .otherwise(F.concat(done, F.array(span))))


def _hits(column: pa.Array, table: dict) -> list:
    words = find_words(column, ALPHANUMERIC, lower=True)
    hashes = word_hashes(words)
    hit = np.zeros(len(hashes), dtype=bool)
    items: dict[int, set[int]] = defaultdict(set)
    for length, (known, passages) in table.items():
        starts = window_starts(words, length)
        seen = window_hashes(hashes, length)[starts] if len(starts) else np.zeros(0, np.uint64)
        at = np.minimum(np.searchsorted(known, seen), len(known) - 1)
        starts = starts[known[at] == seen]
        texts = np.searchsorted(words.first, starts, side="right") - 1
        true = np.zeros(len(starts), dtype=bool)
        for i, (start, t) in enumerate(zip(starts, texts)):
            found = passages.get(b" ".join(_spell(words, start, start + length)))
            if found is not None:
                true[i] = True
                items[t].update(found)
        hit |= covered(starts[true], length, len(hit))
    begins = hit.copy()
    begins[1:] &= ~hit[:-1]
    edges = words.first[:-1][words.count > 0]
    begins[edges] = hit[edges]
    first = np.flatnonzero(begins)
    ends = hit.copy()
    ends[:-1] &= ~hit[1:] | np.isin(np.arange(1, len(hit)), edges)
    last = np.flatnonzero(ends) + 1
    base = words.first[np.searchsorted(words.first, first, side="right") - 1]
    spans = pa.StructArray.from_arrays(
        [pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32))], names=["first", "last"])
    return [words.count, per_text(words, hit), lists(spans, per_text(words, begins)),
            pa.array([sorted(items.get(t, ())) for t in range(len(column))], pa.list_(pa.int64()))]
