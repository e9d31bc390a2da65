"""Human judgements: normalisation, disagreement and latest-per-coder merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions import strip_text
from stancekit.schemas import DIRECT_LABELS


def distinct_judgements(labels: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per label_id (rows equal in label_id are copies).

    With ``cols``, only ``label_id`` and those columns are kept and whole rows
    are de-duplicated, which Spark runs as a hash aggregate even for text.
    """
    if cols is None:
        return labels.dropDuplicates(["label_id"])
    return labels.select("label_id", *[c for c in cols if c != "label_id"]).distinct()


def normalise_labels(labels: DataFrame, vocabulary: Sequence[str] = DIRECT_LABELS) -> DataFrame:
    """Per judgement: ``raw_label``, the normalised ``label`` (or null) and ``valid``.

    A label is normalised by stripping outer white space and upper-casing; it
    is valid only when that yields exactly one of ``vocabulary``.
    """
    cleaned = F.upper(strip_text("human_label"))
    label = F.when(cleaned.isin(list(vocabulary)), cleaned)
    return distinct_judgements(labels, ["post_id", "human_label"]).select(
        "label_id",
        "post_id",
        F.col("human_label").alias("raw_label"),
        label.alias("label"),
        label.isNotNull().alias("valid"),
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Posts whose non-null judgements carry two or more different labels.

    ``labels`` lists the distinct values in code-point order.  Copies of a
    judgement are combined by label_id first; then one partial aggregate per
    post keeps the set of values seen, which is bounded by the label variants,
    not the number of judgements.
    """
    judged = distinct_judgements(labels.where(F.col("human_label").isNotNull()), ["post_id", "human_label"])
    per_post = judged.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("judgements"),
        F.array_sort(F.collect_set("human_label")).alias("labels"),
    )
    return per_post.where(F.size("labels") >= 2)


LATEST_COLUMNS = ["post_id", "annotator", "label_id", "human_label", "labelled_at"]


def latest_per_coder(labels: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Latest judgement per (post_id, annotator), merging into ``current`` when given.

    Latest means greatest labelled_at, then greatest label_id.  The choice is a
    maximum, so merging a batch twice, or in any order, changes nothing.
    """
    rows = labels.select(*LATEST_COLUMNS)
    if current is not None:
        rows = current.select(*LATEST_COLUMNS).unionByName(rows)
    best = F.max(F.struct("labelled_at", "label_id", "human_label")).alias("best")
    return rows.groupBy("post_id", "annotator").agg(best).select(
        "post_id", "annotator", "best.label_id", "best.human_label", "best.labelled_at"
    )


def coder_agreement(labels: DataFrame, vocabulary: Sequence[str] = DIRECT_LABELS) -> DataFrame:
    """Agreement beyond chance (Cohen's kappa) of each two coders on the posts that both judged.

    A coder's latest judgement of a post counts, if it is one of ``vocabulary`` once normalised.  Chance agreement
    comes from how often each of the two gave each label on these posts; kappa is null where only chance is possible.
    """
    label = F.upper(strip_text("human_label"))
    judged = latest_per_coder(labels).select("post_id", "annotator", label.alias("label")).where(F.col("label").isin(list(vocabulary)))
    first = judged.select("post_id", F.col("annotator").alias("coder_a"), F.col("label").alias("a"))
    second = judged.select("post_id", F.col("annotator").alias("coder_b"), F.col("label").alias("b"))
    both = first.join(second, "post_id").where("coder_a < coder_b").groupBy("coder_a", "coder_b")
    by_chance = sum((F.count_if(F.col("a") == v) * F.count_if(F.col("b") == v) for v in vocabulary), F.lit(0))
    counted = both.agg(F.count("*").alias("posts"), F.count_if(F.col("a") == F.col("b")).alias("agreeing"), by_chance.alias("chance"))
    possible = F.col("posts") * F.col("posts") - F.col("chance")
    kappa = F.when(possible != 0, (F.col("posts") * F.col("agreeing") - F.col("chance")) / possible)
    return counted.select("coder_a", "coder_b", "posts", "agreeing", kappa.alias("kappa"))
