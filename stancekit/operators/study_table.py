"""All that is known about each post, as the one table that an analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions import extract_tagged
from stancekit.operators.annotations import post_consensus
from stancekit.operators.notes import distinct_notes
from stancekit.operators.reliability import valid_judgements
from stancekit.operators.replies import current_replies
from stancekit.schemas import DIRECT_LABELS, MISLEADING


def study_table(annotations: DataFrame, human_labels: DataFrame, replies: DataFrame, notes: DataFrame, reasoned: int, direct: list[int]) -> DataFrame:
    """One row per post that any of the tables names: texts, lean, judgements, current answers and notes.

    ``answer_<prompt>`` is the answer extracted from the ``reasoned`` prompt's reply, and the reply itself of each ``direct`` prompt.
    Each table is reduced to one row per post first; these rows are then put together by a single aggregate, so posts may be
    missing from any table and a post with very many notes costs no more than others.
    """
    listed = [F.array_sort(F.collect_set(c)).alias(name) for c, name in (("topic", "topics"), ("tweet", "tweets"))]
    texts = annotations.select("post_id", "topic", "tweet").distinct().groupBy("post_id").agg(*listed)
    judged = [F.count_if(F.col("label") == k).alias(f"judged_{k.lower()}") for k in sorted(DIRECT_LABELS)]
    prompts = [reasoned, *direct]
    reply = F.when(F.col("prompt_id") == reasoned, extract_tagged("reply")).otherwise(F.col("reply"))
    answers = current_replies(replies.where(F.col("prompt_id").isin(prompts) & F.col("reply").isNotNull()).withColumn("reply", reply))
    about = distinct_notes(notes, ["tweetId", "classification"]).groupBy(F.col("tweetId").alias("post_id"))
    parts = [
        texts,
        post_consensus(annotations).select("post_id", "partisan_lean"),
        human_labels.select("post_id").distinct(),  # posts may be named by judgements that say nothing
        valid_judgements(human_labels).groupBy("post_id").agg(*judged),
        replies.select("post_id").distinct(),
        answers.groupBy("post_id").agg(*[F.max(F.when(F.col("prompt_id") == p, F.col("reply"))).alias(f"answer_{p}") for p in prompts]),
        about.agg(F.count("*").alias("notes"), F.count_if(F.col("classification") == MISLEADING).alias("misleading_notes")),
    ]
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part, allowMissingColumns=True)
    columns = [c for c in known.columns if c != "post_id"]
    merged = known.groupBy("post_id").agg(*[F.max(c).alias(c) for c in columns])
    missing = {"array<string>": F.array().cast("array<string>"), "bigint": F.lit(0)}
    return merged.select("post_id", *[F.coalesce(c, missing[kind]).alias(c) if kind in missing else c for c, kind in merged.dtypes if c != "post_id"])
