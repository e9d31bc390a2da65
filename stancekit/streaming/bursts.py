"""Bursts of notes on posts while the notes arrive.

A late note can join two bursts into one however late it comes, so no watermark
may drop it.  The stream keeps the few columns that bursts need in a table that
only grows, and bursts are read from it: always those of all notes so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancekit.operators.bursts import BURST_COLUMNS, note_bursts
from stancekit.operators.notes import distinct_notes
from stancekit.schemas import NOTES
from stancekit.sources.keyed import KeyedTable


def seen_notes(spark: SparkSession, table_path: str) -> KeyedTable:
    """The notes met so far, one row each however often they were delivered."""
    return KeyedTable(spark, table_path, lambda notes: distinct_notes(notes, BURST_COLUMNS))


def stream_note_bursts(spark: SparkSession, source: str, table_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in the notes that have arrived as Parquet files since the last run, and return the bursts of all notes so far.

    ``checkpoint`` keeps the progress: a restart goes on where the last run stopped, and a batch that is replayed
    changes nothing, since notes are told apart by their id.
    """
    table = seen_notes(spark, table_path)
    reader = spark.readStream.schema(NOTES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda batch, _: table.merge(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    seen = table.read()
    return note_bursts(spark.createDataFrame([], NOTES) if seen is None else seen)
