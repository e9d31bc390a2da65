"""Choosing the posts that human coders should judge next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions import extract_tagged, strip_text
from stancekit.operators.annotations import collapse_labels, post_consensus
from stancekit.operators.replies import current_replies
from stancekit.operators.sampling import weighted_sample_n
from stancekit.schemas import DIRECT_LABELS

TO_NEUTRAL = {"CENTER": "NEUTRAL", "MIXED": "NEUTRAL", "NONE": "NEUTRAL"}


def labels_given(annotations: DataFrame, replies: DataFrame, reasoned: list[int], direct: list[int]) -> DataFrame:
    """Per post the different labels, sorted, that its annotations and the models' current answers give it.

    Only the answers leave the scan, not the replies that they stand in.  Answers outside the common vocabulary don't count.
    """
    answer = F.when(F.col("prompt_id").isin(reasoned), extract_tagged("reply")).otherwise(F.upper(strip_text("reply")))
    asked = replies.where(F.col("prompt_id").isin(reasoned + direct) & F.col("reply").isNotNull())
    answers = current_replies(asked.withColumn("reply", answer)).select("post_id", F.col("reply").alias("label"))
    leans = post_consensus(annotations).select("post_id", F.col("partisan_lean").alias("label"))
    common = collapse_labels(leans.unionByName(answers), "label", TO_NEUTRAL, out="label").where(F.col("label").isin(DIRECT_LABELS))
    return common.groupBy("post_id").agg(F.array_sort(F.collect_set("label")).alias("labels"))


def posts_to_judge(annotations: DataFrame, human_labels: DataFrame, labels: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` posts with text that no coder has judged, drawn with weights that grow with the square of the number of ``labels``."""
    with_text = annotations.where(strip_text("tweet") != "").select("post_id").distinct()
    candidates = with_text.join(human_labels.select("post_id"), "post_id", "left_anti").join(labels, "post_id", "left")
    weighed = candidates.select("post_id", F.coalesce("labels", F.array().cast("array<string>")).alias("labels"))
    weighed = weighed.withColumn("weight", F.greatest(F.size("labels") * F.size("labels"), F.lit(1)))
    return weighted_sample_n(weighed, n, seed, "post_id", "weight").select("post_id", "labels")
