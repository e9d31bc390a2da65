"""Which way note authors lean, month by month, judged by the posts that they call misleading.

Notes are counted per (post, author, month) before they meet the leans of the
posts, and every window runs over one row per author and month, so neither a
post that holds a tenth of all notes nor a busy author fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancekit.operators.notes import distinct_notes, month_of
from stancekit.schemas import MISLEADING

AUTHOR = "noteAuthorParticipantId"


def monthly_calls(notes: DataFrame, post_leans: DataFrame) -> DataFrame:
    """Per author and UTC month, how many notes call left-leaning and right-leaning posts misleading.

    ``post_leans`` holds ``post_id`` and ``partisan_lean``; posts of any other lean, or none, don't count.
    Months without such a note have no row.
    """
    calls = distinct_notes(notes.where(F.col("classification") == MISLEADING), [AUTHOR, "tweetId", "createdAtMillis"])
    per_post = calls.groupBy("tweetId", AUTHOR, month_of().alias("month")).agg(F.count("*").alias("n"))
    leans = post_leans.where(F.col("partisan_lean").isin("LEFT", "RIGHT"))
    called = per_post.join(leans.select(F.col("post_id").alias("tweetId"), "partisan_lean"), "tweetId")
    on = lambda lean: F.sum(F.when(F.col("partisan_lean") == lean, F.col("n")).otherwise(0))
    return called.groupBy(AUTHOR, "month").agg(on("LEFT").alias("left_notes"), on("RIGHT").alias("right_notes"))


def lean_trajectory(notes: DataFrame, post_leans: DataFrame) -> DataFrame:
    """``monthly_calls`` with each author's totals so far and their balance.

    The balance runs from -1, when the author has called only left-leaning posts misleading so far, to 1, when only
    right-leaning ones.
    """
    so_far = Window.partitionBy(AUTHOR).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    left, right = F.col("left_total"), F.col("right_total")
    return (
        monthly_calls(notes, post_leans)
        .withColumns({"left_total": F.sum("left_notes").over(so_far), "right_total": F.sum("right_notes").over(so_far)})
        .withColumn("balance", (right - left) / (right + left))
    )


def turning_points(notes: DataFrame, post_leans: DataFrame) -> DataFrame:
    """The month in which each author's choice of posts to call misleading changed most.

    Each month after an author's first splits their notes into before and after.  With ``l`` and ``r`` notes on left-leaning
    and right-leaning posts, a split weighs (l_before * r_after - l_after * r_before)^2 / (n_before * n_after), which is
    in proportion to the chi-square statistic of the split.  The heaviest split wins, the earliest among equal ones;
    authors without a change have no row.  ``shift`` is how much the share of notes on right-leaning posts rose.
    """
    author = Window.partitionBy(AUTHOR)
    earlier = author.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    splits = monthly_calls(notes, post_leans).select(
        AUTHOR,
        "month",
        *[F.sum(f"{side}_notes").over(earlier).alias(f"{side}_before") for side in ("left", "right")],
        *[F.sum(f"{side}_notes").over(author).alias(f"{side}_all") for side in ("left", "right")],
    ).where(F.col("left_before").isNotNull())
    exact = {c: F.col(c).cast("decimal(10,0)") for c in ("left_before", "right_before", "left_all", "right_all")}
    before = exact["left_before"] + exact["right_before"]
    after = exact["left_all"] + exact["right_all"] - before
    # The same as l_before * r_after - l_after * r_before.
    change = exact["left_before"] * exact["right_all"] - exact["right_before"] * exact["left_all"]
    heaviest = F.min(
        F.struct(
            *[(-part).alias(name) for name, part in zip(("whole", "rest"), _exact_ratio(change * change, before * after))],
            "month",
            "left_before",
            "right_before",
            (F.col("left_all") - F.col("left_before")).alias("left_after"),
            (F.col("right_all") - F.col("right_before")).alias("right_after"),
        )
    ).alias("turn")
    turns = splits.where(change != 0).groupBy(AUTHOR).agg(heaviest).select(
        AUTHOR, *[f"turn.{c}" for c in ("month", "left_before", "right_before", "left_after", "right_after")]
    )
    share = lambda when: F.col(f"right_{when}") / (F.col(f"left_{when}") + F.col(f"right_{when}"))
    return turns.withColumn("shift", share("after") - share("before"))


def _exact_ratio(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    """Two numbers that order whole-number ratios exactly as they are, equal ones included.

    The rest is scaled so far up that two different ratios with denominators below 3e11 (a million notes) differ in it.
    """
    rest = numerator % denominator
    return (numerator - rest) / denominator, rest * F.lit(f"{10**23}").cast("decimal(24,0)") / denominator
