"""Model replies: retries, double deliveries, compliance and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions import extract_tagged
from stancekit.schemas import CURRENT_REPLY_COLUMNS


def current_replies(replies: DataFrame) -> DataFrame:
    """One current reply per (post_id, prompt_id) among calls that returned text.

    The current reply has the greatest attempt, then the latest received_at
    (a null time loses), then the greatest reply_id.  It is a single
    aggregate of ``max(struct(...))``: struct order compares fields left to
    right with null lowest, and copies of one reply_id are identical, so they
    need no separate de-duplication.  Partial maxima are taken on every task
    before the shuffle, so a hot post costs nothing extra.
    """
    best = F.max(
        F.struct(
            F.col("attempt"),
            F.col("received_at"),
            F.col("reply_id"),
            F.col("model"),
            F.col("reply"),
        )
    ).alias("best")
    return (
        replies.where(F.col("reply").isNotNull())
        .groupBy("post_id", "prompt_id")
        .agg(best)
        .select(
            "post_id",
            "prompt_id",
            "best.reply_id",
            "best.model",
            "best.attempt",
            "best.received_at",
            "best.reply",
        )
    )


def merge_replies(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw replies into a current-reply table.

    The choice of current reply is a maximum, so merging is associative and
    idempotent: replaying a batch, or merging batches in any order, gives the
    same table as ``current_replies`` over all rows.
    """
    rows = batch.select(*CURRENT_REPLY_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_REPLY_COLUMNS).unionByName(rows)
    return current_replies(rows)


def reply_call_summary(replies: DataFrame) -> DataFrame:
    """Per prompt: calls, failed calls, retries, repeated deliveries and posts answered.

    Copies of a call are identical, so calls are combined by grouping on all
    the columns used, counting copies.  Call counts are then taken per
    (prompt, model) and answered posts per prompt, both as hash aggregates
    with map-side partial counts; only the final step, over one row per
    (prompt, model), picks the prompt's model.
    """
    calls = replies.groupBy(
        "prompt_id", "reply_id", "model", "post_id", "attempt", F.col("reply").isNotNull().alias("answered")
    ).agg(F.count(F.lit(1)).alias("copies"))
    per_model = calls.groupBy("prompt_id", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(~F.col("answered"), 1)).alias("failed"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
    )
    per_prompt = per_model.groupBy("prompt_id").agg(
        F.max("model").alias("model"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["calls", "failed", "retries", "duplicate_rows"]],
    )
    answered = (
        calls.where(F.col("answered"))
        .select("prompt_id", "post_id")
        .distinct()
        .groupBy("prompt_id")
        .agg(F.count(F.lit(1)).alias("posts_answered"))
    )
    return per_prompt.join(answered, on="prompt_id", how="left").select(
        "prompt_id",
        "model",
        "calls",
        "failed",
        "retries",
        "duplicate_rows",
        F.coalesce("posts_answered", F.lit(0)).cast("bigint").alias("posts_answered"),
    )


def answers(current: DataFrame, prompts: DataFrame) -> DataFrame:
    """Attach the prompt kind and vocabulary and derive each answer.

    Reasoned prompts answer inside an output tag, direct prompts with the raw
    reply.  ``prompts`` is a small configuration table; Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    p = prompts.select("prompt_id", "kind", F.col("labels").alias("vocabulary"))
    joined = current.join(p, on="prompt_id", how="inner")
    return joined.withColumn(
        "answer",
        F.when(F.col("kind") == "reasoned", extract_tagged("reply")).otherwise(F.col("reply")),
    )


def vocabulary_compliance(current: DataFrame, prompts: DataFrame) -> DataFrame:
    """Per prompt: answers, answers exactly inside the prompt's vocabulary, and their share."""
    a = answers(current, prompts)
    return a.groupBy("prompt_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(F.array_contains("vocabulary", F.col("answer")), 1)).alias("in_vocabulary"),
    ).withColumn("share", F.col("in_vocabulary") / F.col("answers"))


def latency_quantiles(replies: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per model: answered calls and approximate latency quantiles in seconds.

    ``percentile_approx`` keeps a mergeable sketch per task; relative rank
    error is about ``1 / accuracy``.  Copies of a call are combined first.
    """
    # Copies of a call are identical, so a distinct over the projected columns combines them.
    calls = (
        replies.where(F.col("reply").isNotNull() & F.col("received_at").isNotNull())
        .select(
            "reply_id",
            "model",
            ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)).alias("latency"),
        )
        .distinct()
    )
    q = F.percentile_approx("latency", list(quantiles), accuracy)
    out = calls.groupBy("model").agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("model", "calls", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
