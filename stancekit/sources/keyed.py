"""Keyed tables that grow by appending and are resolved when they are read.

A merge appends the batch, reduced to one row per key; files that are already
there stay as they are.  Reading applies the same rule over all files.  The rule
is a maximum per key, so repeated, late or replayed batches change nothing.
``compact`` writes the resolved rows to another path, once reading slows down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stancekit.sources.snapshots import path_exists


class KeyedTable:
    """A Parquet table at ``path`` of which ``rule`` keeps one row per key.

    ``rule`` must accept its own result as input, and give the same rows whatever the order and repetition of its input.
    """

    def __init__(self, spark: SparkSession, path: str, rule: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rule = rule

    def merge(self, batch: DataFrame) -> None:
        """Add the rows of ``batch`` that its keys keep."""
        self.rule(batch).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame | None:
        """One row per key, or None before the first merge."""
        return self.rule(self.spark.read.parquet(self.path)) if path_exists(self.spark, self.path) else None

    def compact(self, path: str) -> KeyedTable:
        """The same table with one row per key on disk, at a new ``path``; this one stays until its owner drops it."""
        self.read().write.parquet(path)
        return KeyedTable(self.spark, path, self.rule)
