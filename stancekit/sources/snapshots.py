"""Keyed tables kept as numbered Parquet snapshots.

Without a table format that supports MERGE, an upsert reads the latest
snapshot, merges a batch into it by key, and writes the result as the next
snapshot folder ``v=<number>``.  A snapshot counts only once its ``_SUCCESS``
marker exists, so a crash mid-write leaves the previous one current.  Merges
are written as functions that are idempotent on replay, so re-running a
batch (for example after a stream restart) yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any Hadoop-compatible file system."""
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


class SnapshotTable:
    """A keyed table at ``path`` whose versions are ``path/v=<n>`` folders.

    With a ``schema`` no snapshot is opened just to learn its columns.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _dir(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        fs, p = hadoop_fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest committed snapshot (older than ``before`` when given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self._dir(vs[-1])) if vs else None

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as snapshot ``version`` (default: the next one) and return it."""
        if version is None:
            vs = self.versions()
            version = (vs[-1] + 1) if vs else 1
        df.write.mode("overwrite").parquet(self._dir(version))
        return version
