"""Jobs that score model labels against human judgements and consensus leans.

A scored pair is one human judgement (distinct label_id, non-null label) of
a post that has a current reply to the chosen prompt; truth is the human
label and prediction the raw reply, both compared as exact strings.  The
pairs come from one join on post_id between de-duplicated judgements and
current replies (each at most one row per post and prompt); every metric is
then derived from the small table of pair counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions import extract_tagged
from stancekit.operators import evaluation as ev
from stancekit.operators.annotations import collapse_labels, post_consensus, post_topic_lean
from stancekit.operators import human_labels as hl
from stancekit.operators.human_labels import distinct_judgements
from stancekit.operators.replies import current_replies
from stancekit.schemas import DIRECT_LABELS, REASONED_LABELS
from stancekit.sources.tables import read_table

DIRECT_PROMPT = 2
REASONED_PROMPT = 1


def scored_pairs(human_labels: DataFrame, replies: DataFrame, prompt_ids: list[int] | None = None) -> DataFrame:
    """``prompt_id, post_id, label_id, truth, prediction`` for the given prompts.

    The prompt filter sits on a grouping key of ``current_replies``, so
    Catalyst pushes it below the aggregate into the Parquet scan.
    """
    judged = distinct_judgements(human_labels.where(F.col("human_label").isNotNull()), ["post_id", "human_label"])
    current = current_replies(replies)
    if prompt_ids is not None:
        current = current.where(F.col("prompt_id").isin(prompt_ids))
    return judged.join(current.select("post_id", "prompt_id", "reply"), on="post_id", how="inner").select(
        "prompt_id", "post_id", "label_id", F.col("human_label").alias("truth"), F.col("reply").alias("prediction")
    )


def direct_pair_counts(spark: SparkSession, tables_dir: str, prompt_id: int = DIRECT_PROMPT) -> DataFrame:
    """Pair counts of human labels against the direct prompt's current replies."""
    pairs = scored_pairs(read_table(spark, tables_dir, "human_labels"), read_table(spark, tables_dir, "replies"), [prompt_id])
    return ev.pair_counts(pairs)


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored pairs per observed (human label, model label)."""
    return direct_pair_counts(spark, tables_dir)


def pivot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts pivoted to one column per direct-prompt label."""
    return ev.pivot_counts(direct_pair_counts(spark, tables_dir), DIRECT_LABELS)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square, zero-filled confusion matrix over the label set, long form."""
    return ev.confusion_matrix(direct_pair_counts(spark, tables_dir))


def per_label_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: tp, support, predicted and accuracy (recall)."""
    return ev.per_label_accuracy(direct_pair_counts(spark, tables_dir)).select(
        "label", "tp", "support", "predicted", "accuracy"
    )


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and the share with prediction equal to truth."""
    return ev.accuracy(direct_pair_counts(spark, tables_dir))


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision."""
    return ev.weighted_precision(direct_pair_counts(spark, tables_dir))


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted recall (equals accuracy)."""
    return ev.weighted_recall(direct_pair_counts(spark, tables_dir))


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted per-label F1."""
    return ev.weighted_f1(direct_pair_counts(spark, tables_dir))


def per_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label accuracy as one line of percentages in label order."""
    return ev.per_label_summary(direct_pair_counts(spark, tables_dir))


def label_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label seen as truth or prediction, sorted by code point."""
    return ev.label_set(direct_pair_counts(spark, tables_dir))


def metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted scores for every direct prompt and its model."""
    prompts = read_table(spark, tables_dir, "prompts").where(F.col("kind") == "direct").select("prompt_id", "model")
    replies = read_table(spark, tables_dir, "replies").join(prompts.select("prompt_id"), "prompt_id", "left_semi")
    pairs = scored_pairs(read_table(spark, tables_dir, "human_labels"), replies)
    s = ev.scores(ev.pair_counts(pairs, by=["prompt_id"]), by=["prompt_id"])
    return prompts.join(s, on="prompt_id", how="left").select(
        "prompt_id",
        "model",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]],
    )


def reasoned_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reasoned-prompt replies with the extracted prediction per post."""
    replies = read_table(spark, tables_dir, "replies").where((F.col("prompt_id") == REASONED_PROMPT) & F.col("reply").isNotNull())
    # Only the extracted answer is shuffled, not the reply that it stands in.
    current = current_replies(replies.withColumn("reply", extract_tagged("reply")))
    return current.select("post_id", F.col("reply").alias("prediction"))


def lean_prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per consensus lean and reasoned prediction."""
    leans = post_consensus(read_table(spark, tables_dir, "annotations")).where(F.col("partisan_lean").isNotNull())
    pairs = leans.join(reasoned_predictions(spark, tables_dir), on="post_id", how="inner")
    return ev.pair_counts(pairs, truth="partisan_lean", pred="prediction")


def confusion_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reasoned predictions against each post's consensus lean, pivoted with prefixes."""
    return ev.confusion_table(lean_prediction_counts(spark, tables_dir), REASONED_LABELS)


def observed_confusion_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion table with every answer seen, off-vocabulary ones included, as one row per lean and answer.

    Free prose makes for as many answers as replies, so they are rows here; ``evaluation.confusion_table`` without a list of
    values turns such counts into one column for each answer.
    """
    return lean_prediction_counts(spark, tables_dir).select(
        F.concat(F.lit("actually_"), F.col("truth")).alias("actual_label"), F.concat(F.lit("predicted_"), F.col("prediction")).alias("predicted_label"), "n"
    )


def labeller_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formatted report rows against human labels, one for each model's answers to a direct prompt and one for annotations.

    Each labeller is scored on all judgements of the posts that it labelled itself, so a labeller with few posts costs the
    others none.  A model that two prompts use has two rows.
    """
    human_labels, replies = read_table(spark, tables_dir, "human_labels"), read_table(spark, tables_dir, "replies")
    # The prompts are a short table of settings.
    prompts = read_table(spark, tables_dir, "prompts").where(F.col("kind") == "direct").select("prompt_id", "model").orderBy("prompt_id").collect()
    judged = distinct_judgements(human_labels.where(F.col("human_label").isNotNull()), ["post_id", "human_label"])
    leans = collapse_labels(post_consensus(read_table(spark, tables_dir, "annotations")), "partisan_lean", out="prediction").where("prediction is not null")
    annotated = judged.join(leans, "post_id").select(F.col("human_label").alias("truth"), "prediction")
    reports = [ev.metrics_report(ev.pair_counts(scored_pairs(human_labels, replies, [p["prompt_id"]])), p["model"]) for p in prompts]
    return ev.stack_reports(*reports, ev.metrics_report(ev.pair_counts(annotated), "Partisan Lean"))


def coder_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each two human coders agree beyond chance."""
    return hl.coder_agreement(read_table(spark, tables_dir, "human_labels"))


def metrics_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: posts with a reasoned prediction, correct ones and their share."""
    posts = post_topic_lean(read_table(spark, tables_dir, "annotations")).where(
        F.col("single_topic") & F.col("partisan_lean").isNotNull()
    )
    joined = posts.join(reasoned_predictions(spark, tables_dir), on="post_id", how="inner")
    return joined.groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("prediction") == F.col("partisan_lean"), 1)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("posts"))


def compare_labellers(labelled: DataFrame, truth: str = "human_label", formatted: bool = True) -> DataFrame:
    """Report rows for the model label and the collapsed consensus lean, both against ``truth``.

    ``labelled`` holds ``truth``, ``llm_label`` and ``partisan_lean``.  The two
    labellers are unpivoted into one column so one aggregation scores both.
    """
    collapsed = collapse_labels(labelled, "partisan_lean", out="_collapsed")
    long = collapsed.select(
        F.col(truth).alias("truth"),
        F.explode(
            F.array(
                F.struct(F.lit("LLM Label").alias("labeller"), F.col("llm_label").alias("prediction")),
                F.struct(F.lit("Partisan Lean").alias("labeller"), F.col("_collapsed").alias("prediction")),
            )
        ).alias("p"),
    ).select("truth", "p.labeller", "p.prediction")
    counts = ev.pair_counts(long, by=["labeller"])
    report = ev.metrics_report(counts, name="", formatted=formatted, by=["labeller"])
    return report.withColumn("Model", F.col("labeller")).drop("labeller").orderBy("Model")


def compare_labellers_job(spark: SparkSession, tables_dir: str, formatted: bool = True) -> DataFrame:
    """Report rows for the direct prompt's label and the collapsed post lean, against human labels.

    Each scored pair of the direct prompt also carries the post's consensus
    lean (posts whose annotation rows disagree have none and are left out).
    """
    pairs = scored_pairs(read_table(spark, tables_dir, "human_labels"), read_table(spark, tables_dir, "replies"), [DIRECT_PROMPT])
    leans = post_consensus(read_table(spark, tables_dir, "annotations")).where(F.col("partisan_lean").isNotNull())
    labelled = pairs.join(leans.select("post_id", "partisan_lean"), on="post_id", how="inner").select(
        F.col("truth").alias("human_label"), F.col("prediction").alias("llm_label"), "partisan_lean"
    )
    return compare_labellers(labelled, formatted=formatted)
