"""One label per post from several coders, each trusted as far as their judgements agree with the others'.

Coders and posts re-weigh each other in rounds: what a coder tends to say about
posts of each label follows from the posts' present probabilities, and those
follow from what their coders said (expectation maximisation).  The judgements
are laid out by post once.  A round reads them there, and only its table of
coders and labels, a few rows for each coder, is shuffled and written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancekit.functions import strip_text
from stancekit.operators.human_labels import latest_per_coder
from stancekit.schemas import DIRECT_LABELS
from stancekit.session import work_dir


def valid_judgements(labels: DataFrame, vocabulary: Sequence[str] = DIRECT_LABELS) -> DataFrame:
    """``post_id, annotator, label``: each coder's latest judgement of each post, if it normalises to a known label."""
    label = F.upper(strip_text("human_label"))
    return latest_per_coder(labels).select("post_id", "annotator", label.alias("label")).where(F.col("label").isin(list(vocabulary)))


def weigh_judgements(judged: DataFrame, vocabulary: Sequence[str] = DIRECT_LABELS, rounds: int = 20) -> DataFrame:
    """Per post its number of judgements, the probability ``p_<label>`` of each label, and the likeliest label.

    Probabilities start as the shares of the post's judgements.  In each round a coder's chance of saying ``l`` about a
    post of label ``k`` is estimated from the present probabilities, with 4 imagined judgements that are right and one for
    each way of being wrong; the posts' probabilities then follow from these chances and from how common each label is.
    """
    labels = sorted(vocabulary)
    p = [f"p_{k.lower()}" for k in labels]
    post = Window.partitionBy("post_id")
    # Besides its judgements each post has a row without a coder, which carries how common the labels are.
    no_coder = judged.select("post_id").distinct().select("post_id", F.lit(None).cast("string").alias("annotator"), F.lit("").alias("label"))
    rows = judged.select("post_id", "annotator", "label").unionByName(no_coder).repartition("post_id").sortWithinPartitions("post_id").persist()
    try:
        share = lambda k: F.count_if(F.col("label") == k).over(post) / (F.count("*").over(post) - 1)
        present = rows.select("*", *[share(k).alias(name) for k, name in zip(labels, p)])
        for _ in range(rounds):
            path = work_dir(rows.sparkSession, "coder-chances")
            _chances(present, labels, p).write.parquet(path)
            present = _probabilities(rows, rows.sparkSession.read.parquet(path), p)
        out = work_dir(rows.sparkSession, "weighed-labels")
        likeliest = F.array_max(F.array(*[F.struct(F.col(name).alias("p"), F.lit(k).alias("label")) for k, name in zip(labels, p)]))["label"]
        final = present.where("label = ''").join(judged.groupBy("post_id").agg(F.count("*").alias("judgements")), "post_id")
        final.select("post_id", "judgements", *p, likeliest.alias("label")).write.parquet(out)
        return rows.sparkSession.read.parquet(out)
    finally:
        rows.unpersist()


def _chances(present: DataFrame, labels: list[str], p: list[str]) -> DataFrame:
    """For each coder and label given, the logarithm of its chance on posts of each label; for no coder, how common each is."""
    sums = present.groupBy("annotator", "label").agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in p])
    coder = Window.partitionBy("annotator", F.col("label") == "")

    def chance(k: str, name: str) -> Column:
        imagined = F.when(F.col("label") == k, 4).otherwise(1)
        said = (imagined + F.col(name)) / (len(labels) + 3 + F.sum(name).over(coder))
        # A label that nobody gave is impossible; the bound keeps its logarithm finite.
        return F.log(F.greatest(F.when(F.col("label") == "", F.col(name) / F.col("n")).otherwise(said), F.lit(1e-300)))

    return sums.select(F.col("annotator").alias("coder"), F.col("label").alias("said"), *[chance(k, name).alias(name) for k, name in zip(labels, p)])


def _probabilities(rows: DataFrame, chances: DataFrame, p: list[str]) -> DataFrame:
    """``rows`` with the probability of each label of their post."""
    post = Window.partitionBy("post_id")
    matched = rows.join(chances, F.col("annotator").eqNullSafe(F.col("coder")) & (F.col("label") == F.col("said")))
    summed = matched.select("post_id", "annotator", "label", *[F.sum(name).over(post).alias(name) for name in p])
    odds = {name: F.exp(F.col(name) - F.greatest(*p)) for name in p}
    return summed.withColumns(odds).withColumns({name: F.col(name) / sum(map(F.col, p[1:]), F.col(p[0])) for name in p})
