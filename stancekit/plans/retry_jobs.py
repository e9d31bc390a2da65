"""Re-requesting model calls that failed.

A (post, prompt) is pending when none of its calls returned text and its
last attempt is below the limit.  Each round renders the pending prompts,
calls the model once per pending pair (a failure is recorded as a failed
call, not retried inside the round), writes the new call rows and derives
the next pending set from what was written.  Rounds stop when nothing is
pending.  All rounds are Spark jobs; only the loop runs on the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.operators.labelling import ClientFactory
from stancekit.session import work_dir
from stancekit.sources.tables import read_table

CALL_COLUMNS = ["reply_id", "post_id", "prompt_id", "model", "attempt", "requested_at", "received_at", "reply", "error"]


#: Calls that one task has under way at a time.
CONCURRENCY = 8


def pending_calls(replies: DataFrame, max_attempt: int) -> DataFrame:
    """Per (post, prompt) without any reply: its last attempt and model, when below ``max_attempt``."""
    state = replies.groupBy("post_id", "prompt_id").agg(
        F.max("attempt").alias("attempt"),
        F.max("model").alias("model"),
        F.count(F.col("reply")).alias("answered"),
    )
    return state.where((F.col("answered") == 0) & (F.col("attempt") < max_attempt)).drop("answered")


def _call_rows(client_factory: ClientFactory):
    def run(batches):
        import pyarrow as pa

        call = client_factory()

        def one(prompt):
            sent = datetime.now(timezone.utc)
            try:
                reply = call(prompt)
                return sent, datetime.now(timezone.utc), reply, None
            except Exception as exc:  # recorded as a failed call, never as a label
                return sent, None, None, type(exc).__name__

        for batch in batches:
            with ThreadPoolExecutor(max_workers=CONCURRENCY) as pool:
                sent, got, replies, errors = zip(*pool.map(one, batch.column("prompt").to_pylist())) if batch.num_rows else ([],) * 4
            cols = {n: batch.column(n) for n in batch.schema.names if n != "prompt"}
            cols.update(
                requested_at=pa.array(sent, type=pa.timestamp("us", tz="UTC")),
                received_at=pa.array(got, type=pa.timestamp("us", tz="UTC")),
                reply=pa.array(replies, type=pa.string()),
                error=pa.array(errors, type=pa.string()),
            )
            yield pa.RecordBatch.from_pydict(cols)

    return run


def retry_failed_calls(
    spark: SparkSession,
    tables_dir: str,
    client_factory: ClientFactory,
    max_attempt: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """New call rows for failed (post, prompt) pairs, round by round, up to ``max_attempt``.

    New reply ids are derived from (post, prompt, attempt) so a re-run round
    writes the same ids.  Returns every call row written by all rounds.
    """
    out_dir = out_dir or work_dir(spark, "retried-calls")
    replies = read_table(spark, tables_dir, "replies").select(*CALL_COLUMNS)
    posts = read_table(spark, tables_dir, "annotations").groupBy("post_id").agg(F.max("tweet").alias("tweet")).where(F.col("tweet").isNotNull())
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "template")
    out_schema = T.StructType(
        [
            T.StructField("reply_id", T.LongType()),
            T.StructField("post_id", T.LongType()),
            T.StructField("prompt_id", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("reply", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    )
    history = replies
    written: list[str] = []
    for round_no in range(1, max_attempt + 1):
        pending = pending_calls(history, max_attempt)
        todo = (
            pending.join(posts, on="post_id", how="inner")
            .join(prompts, on="prompt_id", how="inner")
            .select(
                F.xxhash64("post_id", "prompt_id", F.col("attempt") + 1).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("reply_id"),
                "post_id",
                "prompt_id",
                "model",
                (F.col("attempt") + 1).cast("int").alias("attempt"),
                F.replace(F.col("template"), F.lit("{tweet}"), F.col("tweet")).alias("prompt"),
            )
        )
        path = f"{out_dir}/round={round_no}"
        todo.mapInArrow(_call_rows(client_factory), out_schema).write.mode("overwrite").parquet(path)
        new_rows = spark.read.parquet(path)
        written.append(path)
        if new_rows.limit(1).count() == 0:
            break
        history = history.unionByName(new_rows)
    return spark.read.parquet(*written).select(*CALL_COLUMNS)
