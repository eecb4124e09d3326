"""Stored tables in buckets of their keys, so that a small change rewrites only the buckets it falls into.

A manifest lists the files of each bucket. Changed buckets are written to new files, and the last step publishes a new
manifest, which switches them all at once. A run that stops before that leaves the table as it was and is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.plans.storage import Warehouse

_MANIFEST_SCHEMA = "bucket int, path string, buckets int, watermark timestamp"
#: Rows for each bucket at the first build, and the fewest buckets.
BUCKET_ROWS, FEWEST_BUCKETS = 2_000_000, 16


def buckets_for(rows: int) -> int:
    return max(FEWEST_BUCKETS, rows // BUCKET_ROWS)


@dataclass(frozen=True)
class BucketedTable:
    """A table as its manifest gives it: files by bucket, the number of buckets, and a time up to which its sources were read."""

    name: str
    keys: tuple[str, ...]
    paths: dict[int, str]
    buckets: int
    watermark: dt.datetime | None = None

    @classmethod
    def current(cls, wh: Warehouse, name: str, keys: Sequence[str]) -> "BucketedTable | None":
        if not wh.exists(f"{name}_manifest"):
            return None
        rows = wh.read(f"{name}_manifest").collect()
        return cls(name, tuple(keys), {r.bucket: r.path for r in rows if r.path}, rows[0].buckets, rows[0].watermark)

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def read(self, wh: Warehouse, schema: StructType, buckets: set[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        paths = [wh.path(p) for b, p in self.paths.items() if buckets is None or b in buckets]
        return wh.spark.read.schema(schema).parquet(*paths) if paths else wh.spark.createDataFrame([], schema)

    def replace(self, wh: Warehouse, rows: DataFrame, buckets: set[int], watermark: dt.datetime | None = None) -> "BucketedTable":
        """Publish the table with these rows in place of some buckets, and return it."""
        folder = f"{self.name}/{uuid.uuid4().hex}"
        # Large buckets are split over tasks, and small ones get few files.
        laid = rows.withColumn("bucket", self.bucket()).hint("rebalance", F.col("bucket"))
        laid.write.partitionBy("bucket").parquet(wh.path(folder))
        written = wh.spark.read.schema("bucket int").parquet(wh.path(folder)).distinct().collect()
        paths = {b: p for b, p in self.paths.items() if b not in buckets} | {r.bucket: f"{folder}/bucket={r.bucket}" for r in written}
        manifest = [(b, p, self.buckets, watermark) for b, p in paths.items()] or [(None, None, self.buckets, watermark)]
        wh.publish(wh.spark.createDataFrame(manifest, _MANIFEST_SCHEMA).coalesce(1), f"{self.name}_manifest")
        return BucketedTable(self.name, self.keys, paths, self.buckets, watermark)
