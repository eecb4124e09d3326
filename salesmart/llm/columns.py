"""Running numpy and Arrow code over the text column of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], text: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with at most `limit` bytes of text each; a longer text is a slice of its own."""
    for batch in batches:
        column = batch.column(text)
        measure = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        sizes = pc.fill_null(measure(column), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(frame: DataFrame, added: str, compute: Callable[[pa.Array], list], text: str = "text") -> DataFrame:
    """The frame with the columns that `compute` derives from its text column.

    `added` declares the new columns as a DDL string and `compute` returns one
    array or list for each. Columns of the frame that bear such a name are replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    at = [c.lower() for c in frame.columns].index(text.lower())
    kept = [i for i, f in enumerate(frame.schema) if f.name.lower() not in names]
    schema = StructType([frame.schema[i] for i in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, at):
            arrays = [piece.column(i) for i in kept]
            arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(piece.column(at))]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return frame.mapInArrow(run, schema)


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """List column whose rows take the next `counts` values each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
