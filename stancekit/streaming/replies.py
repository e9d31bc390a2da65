"""Maintaining the current-reply table from a stream of model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancekit.operators.replies import current_replies
from stancekit.schemas import CURRENT_REPLY_COLUMNS, REPLIES
from stancekit.sources.keyed import KeyedTable


def stream_current_replies(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert replies arriving as Parquet files into the current-reply table.

    Each micro-batch appends its current replies to the table, which is resolved
    by (post_id, prompt_id) when it is read (``stancekit.sources.keyed``).  The
    current reply is a maximum per key, so a batch replayed after a restart,
    or late and repeated rows, never lose or double anything.  Runs until the
    files present are processed (``availableNow``) and returns the table.
    """
    table = KeyedTable(spark, table_path, current_replies)
    reader = spark.readStream.schema(REPLIES)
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
    current = table.read()
    if current is None:
        return spark.createDataFrame([], REPLIES).select(*CURRENT_REPLY_COLUMNS)
    return current
