"""Hourly note counts from a stream of notes.

Late notes must count in their own hour however late they arrive, and copies
must count once even when they arrive in different micro-batches.  A
watermark would bound streaming state but drop rows older than it, so the
job keeps the distinct notes it has seen in a Parquet table partitioned by
calendar month instead.  Each micro-batch:

1. reduces its rows to distinct (noteId, hour) and removes notes already in
   the seen table, reading only the month partitions the batch touches;
2. appends the new notes to the seen table;
3. recounts the hours of those months from the seen table and replaces them
   in the counts snapshot.

A replayed batch finds its notes already seen and appends nothing, so the
counts come out the same.  Work per batch grows with the months it
touches (a few, when lateness is bounded), not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.operators.notes import month_of
from stancekit.schemas import NOTES
from stancekit.sources.snapshots import SnapshotTable, path_exists

SEEN = "noteId bigint, hour timestamp, month string"
COUNTS = "hour timestamp, notes bigint"


def note_hours(notes: DataFrame) -> DataFrame:
    """Distinct (noteId, hour, month) of a batch of notes; hours and months are UTC."""
    millis = F.col("createdAtMillis")
    hour = F.timestamp_millis(millis - F.pmod(millis, F.lit(3_600_000)))
    # Of numbers alone Spark keeps one row per note without sorting; the month is a text.
    once = notes.select("noteId", "createdAtMillis").dropDuplicates(["noteId"])
    return once.select("noteId", hour.alias("hour"), month_of().alias("month"))


def merge_note_batch(spark: SparkSession, batch: DataFrame, seen_path: str, counts: SnapshotTable, version: int) -> None:
    """Add a batch of notes to the seen table and refresh the counts of the hours it touches."""
    # Calendar months of one batch: bounded by the span of time it covers.
    months = [r["month"] for r in batch.select(month_of().alias("month")).distinct().collect()]
    previous = counts.read(before=version)
    if not months:
        if previous is not None:
            counts.commit(previous, version)
        return
    # A note without a time has no month, and no hour to count in.
    in_months = F.col("month").isin([m for m in months if m is not None])
    new = note_hours(batch)
    if path_exists(spark, seen_path):
        seen = spark.read.schema(SEEN).parquet(seen_path).where(in_months).select("month", "noteId")
        new = new.join(seen, on=["month", "noteId"], how="left_anti")
    new.write.mode("append").partitionBy("month").parquet(seen_path)

    touched = spark.read.schema(SEEN).parquet(seen_path).where(in_months)
    fresh = touched.groupBy("hour").agg(F.count(F.lit(1)).alias("notes"))
    if previous is not None:
        # All hours of these months are counted anew, so the others stay as they are.
        dated = previous.withColumn("millis", F.unix_millis("hour")).withColumn("month", month_of("millis"))
        fresh = dated.where(~in_months).select("hour", "notes").unionByName(fresh)
    counts.commit(fresh, version)


def stream_note_counts_hourly(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep ``<table_path>/counts`` (hour, notes) up to date from notes arriving as Parquet files.

    ``<table_path>/seen`` holds the distinct notes by month.  Runs until the
    files present are processed (``availableNow``) and returns the counts.
    """
    seen_path = f"{table_path.rstrip('/')}/seen"
    counts = SnapshotTable(spark, f"{table_path.rstrip('/')}/counts", COUNTS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_note_batch(spark, batch, seen_path, counts, batch_id + 1)

    reader = spark.readStream.schema(NOTES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = counts.read()
    if result is None:
        return spark.createDataFrame([], COUNTS)
    return result.select("hour", "notes")
