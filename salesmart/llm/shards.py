"""Files that tasks write to a folder which all executors share."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.storage import checkpoint_dir

#: Sampled keys for each range; more make the ranges more even.
SAMPLE_PER_RANGE = 50


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder not yet in use, inside the session's shared checkpoint location."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when it ends, rather than when the session's memory is next cleaned.

    For jobs in many steps that write what a later step reads.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder or file given as a path or URI."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@contextmanager
def committed(path: str) -> Iterator[pa.NativeFile]:
    """A file that appears under its name only when it is complete.

    A lost or repeated task leaves at most a temporary file, which no manifest
    lists; a repeated task that succeeds puts the same bytes in the same place.
    """
    store, name = file_system(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    temporary = f"{name}.{uuid.uuid4().hex}.tmp"
    try:
        with store.open_output_stream(temporary, compression=None) as out:
            yield out
        store.move(temporary, name)
    except BaseException:
        if store.get_file_info(temporary).type == fs.FileType.File:
            store.delete_file(temporary)
        raise


def write_manifest(folder: str, files: list[dict]) -> None:
    """List a finished set of files; readers take only what is listed."""
    with committed(f"{folder}/manifest.json") as out:
        out.write(json.dumps({"files": files}, indent=1).encode())


def read_manifest(folder: str) -> list[dict]:
    store, name = file_system(f"{folder}/manifest.json")
    with store.open_input_stream(name) as f:
        return json.loads(f.read())["files"]


def range_bounds(frame: DataFrame, key: str, ranges: int) -> np.ndarray:
    """Up to `ranges - 1` keys that cut the frame into ranges with about as many rows each.

    The keys come from those rows whose keys have the smallest hashes, so the same rows always
    give the same ranges, however they are partitioned.
    """
    sample = (frame.select(F.col(key).cast("long").alias("key")).where("key is not null").distinct()
              .orderBy(F.xxhash64("key"), "key").limit(ranges * SAMPLE_PER_RANGE).toArrow())
    keys = np.sort(sample.column(0).to_numpy())
    if ranges < 2 or not len(keys):
        return np.zeros(0, np.int64)
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges])
