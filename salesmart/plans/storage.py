"""Where stored tables live and how they are written.

Stored tables are Parquet folders under one warehouse root. The root is the
session setting `salesmart.warehouse.dir`, or else a folder inside the shared
checkpoint location the cluster names in `spark.checkpoint.dir`. Only a local
session without either setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "salesmart.warehouse.dir"
#: Start of the folder names of table versions; a number follows.
VERSION = "version-"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions only if unset."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(d)
        return d
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    d = tempfile.mkdtemp(prefix="salesmart-checkpoint-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/salesmart-warehouse"


def dataset_tag(source_folder: str) -> str:
    """A stable folder name for the tables built from one source folder."""
    base = os.path.basename(source_folder.rstrip("/")) or "data"
    digest = hashlib.sha1(source_folder.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in store.listStatus(p) if s.isDirectory()] if store.exists(p) else []


class Warehouse:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    @classmethod
    def for_source(cls, spark: SparkSession, source_folder: str) -> "Warehouse":
        return cls(spark, f"{warehouse_root(spark)}/{dataset_tag(source_folder)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> tuple[list[str], list[str]] | None:
        """All version folders of a table, and those written to the end; None if there is no such table."""
        to_path = self._to_path
        folder = to_path(self.path(name))
        store = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not store.exists(folder):
            return None
        found = sorted(s.getPath().getName() for s in store.listStatus(folder) if s.getPath().getName().startswith(VERSION))
        return found, [v for v in found if store.exists(to_path(f"{self.path(name)}/{v}/_SUCCESS"))]

    def current(self, name: str) -> str | None:
        """The folder that holds the table's rows now: its latest whole version, or else its own folder if rows were written there."""
        versions = self._versions(name)
        if versions is None:
            return None
        found, whole = versions
        if whole:
            return f"{self.path(name)}/{whole[-1]}"
        return self.path(name) if not found or self._versions(f"{name}/_SUCCESS") is not None else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name) or self.path(name))

    def publish(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> int:
        """Replace the table, schema included, by a new version beside the current one; returns the rows written.

        Readers see the new version once it is whole, so a write that fails or stops leaves the table as it
        was, and the frame may read the table itself. Earlier versions stay for readers that still use them.
        """
        return self._write(df, self._next_version(name), "errorifexists", partition_by)

    def publish_files(self, folder: str, name: str) -> None:
        """Replace the table by the files of a folder under the same root, which moves; readers see it once it is whole."""
        to_path = self._to_path
        version = self.path(self._next_version(name))
        store = to_path(version).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        store.mkdirs(to_path(version).getParent())
        if not store.rename(to_path(folder), to_path(version)):
            raise OSError(f"could not move {folder} to {version}")
        store.create(to_path(f"{version}/_SUCCESS")).close()

    def _next_version(self, name: str) -> str:
        found, _ = self._versions(name) or ([], [])
        number = int(found[-1].removeprefix(VERSION)) + 1 if found else 1
        return f"{name}/{VERSION}{number:08d}"

    def _write(self, df: DataFrame, name: str, mode: str, partition_by: tuple[str, ...] = ()) -> int:
        obs = Observation(f"rows_{name}_{mode}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return int(obs.get["rows"])

    def overwrite(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> int:
        """Replace the table, schema included; returns the rows written."""
        return self._write(df, name, "overwrite", partition_by)

    def append(self, df: DataFrame, name: str) -> int:
        return self._write(df, name, "append")
