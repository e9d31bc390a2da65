"""Labels for posts that no model was asked about, learnt from the words of those that one labelled.

The trained model is a table of words, one row for each word that says something
about the label, so it is written, read and joined like any other table.  All
evidence is kept in whole numbers: the same posts give the same labels however
they are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancekit.functions import strip_text
from stancekit.operators.words import post_words
from stancekit.schemas import DIRECT_LABELS

#: A run of letters, combining marks, digits and underscores.
TERMS = r"[\p{L}\p{M}\p{N}_]+"
#: Words kept in a model; the table stays small enough to be sent to every task.
MODEL_WORDS = 100_000
#: Evidence is counted in millionths of a natural logarithm.
_UNIT = 1_000_000


def learn_labels(posts: DataFrame, labelled: DataFrame, vocabulary: Sequence[str] = DIRECT_LABELS, least_g: float = 13.8) -> DataFrame:
    """A table of words with the evidence that each gives for every label; the row with a null word says how common labels are.

    ``posts`` holds ``post_id`` and texts (``tweet``), ``labelled`` one ``label`` for each post; posts without words teach how
    common their label is.  A word is kept if its presence depends on the label (likelihood ratio statistic of at least ``least_g``,
    which chance passes about once in 1,000 words for three labels), up to ``MODEL_WORDS`` of the most telling.
    """
    labels = sorted(vocabulary)
    counts = [F.count_if(F.col("label") == k).alias(k) for k in labels]
    known = labelled.where(F.col("label").isin(labels)).select("post_id", "label")
    words = post_words(posts.select("post_id", "tweet").join(known, "post_id"), pattern=TERMS).groupBy("word").agg(*counts)
    totals = posts.where(_has_text()).select("post_id").distinct().join(known, "post_id").agg(*counts)
    all_posts = totals.select(*[F.col(k).alias(f"all_{k}") for k in labels])
    total = lambda prefix="": sum((F.col(f"{prefix}{k}") for k in labels), F.lit(0))

    def g_part(count: Column, row: Column, k: str) -> Column:
        expected = row * F.col(f"all_{k}") / total("all_")
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0)

    with_word = sum((g_part(F.col(k), total(), k) for k in labels), F.lit(0.0))
    without = sum((g_part(F.col(f"all_{k}") - F.col(k), total("all_") - total(), k) for k in labels), F.lit(0.0))
    telling = (
        words.join(F.broadcast(all_posts))  # a single row
        .withColumn("g", F.round(2 * (with_word + without), 6))
        .where(F.col("g") >= least_g)
        .orderBy(F.desc("g"), "word")
        .limit(MODEL_WORDS)
    )
    evidence = lambda share: F.round(F.log(share) * _UNIT).cast("bigint")
    of_words = telling.select("word", *[evidence((F.col(k) + 0.5) / (F.col(f"all_{k}") + 1)).alias(k) for k in labels])
    common = totals.where(total() > 0).select(F.lit(None).cast("string").alias("word"), *[evidence((F.col(k) + 1e-6) / (total() + 1e-6)).alias(k) for k in labels])
    return common.unionByName(of_words)


def apply_labels(posts: DataFrame, model: DataFrame) -> DataFrame:
    """``post_id, label, confidence`` for each post: the label that its words speak for most, and its probability.

    Both are null for posts whose texts are all null or blank, and if the model has learnt nothing.
    ``model`` should come from files.  It has at most ``MODEL_WORDS`` rows of a few numbers.
    """
    labels = [c for c in model.columns if c != "word"]
    evidence = [F.sum(k).alias(k) for k in labels]
    heard = post_words(posts.select("post_id", "tweet"), pattern=TERMS).join(F.broadcast(model.where("word is not null")), "word").groupBy("post_id").agg(*evidence)
    with_text = posts.groupBy("post_id").agg(F.coalesce(F.bool_or(_has_text()), F.lit(False)).alias("has_text"))
    common = model.where("word is null").select(*[F.col(k).alias(f"common_{k}") for k in labels])
    every = with_text.join(heard, "post_id", "left").join(F.broadcast(common), how="left")  # a single row, or none
    scores = {k: F.when(F.col("has_text"), F.coalesce(k, F.lit(0)) + F.col(f"common_{k}")) for k in labels}
    best = F.array_max(F.array(*[F.struct(F.col(k).alias("score"), F.lit(k).alias("label")) for k in labels]))
    odds = sum((F.exp((F.col(k) - F.col("best.score")) / _UNIT) for k in labels), F.lit(0.0))
    told = F.col("best.score").isNotNull()
    return every.withColumns(scores).withColumn("best", best).select(
        "post_id", F.when(told, F.col("best.label")).alias("label"), F.when(told, 1 / odds).alias("confidence")
    )


def held_out_accuracy(posts: DataFrame, labelled: DataFrame, learn_from: DataFrame, model: DataFrame) -> DataFrame:
    """How many labelled posts outside ``learn_from`` the model was tried on, how many it got right, and how often guessing
    the most common label would have been right."""
    tried = labelled.join(learn_from.select("post_id"), "post_id", "left_anti")
    told = apply_labels(posts.join(tried.select("post_id"), "post_id", "left_semi"), model).where("label is not null")
    per_label = told.withColumnRenamed("label", "told").join(tried, "post_id").groupBy("label").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == F.col("told")).alias("right")
    )
    posts_tried = F.sum("n")
    return per_label.agg(
        F.coalesce(posts_tried, F.lit(0)).alias("posts"), (F.sum("right") / posts_tried).alias("accuracy"), (F.max("n") / posts_tried).alias("guessing")
    )


def _has_text() -> Column:
    return strip_text("tweet") != ""
