"""The words of posts, and those that set two groups of posts apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A letter with all letters and combining marks that follow it.
LETTERS = r"\p{L}[\p{L}\p{M}]*"


def words_of(text: Column | str, pattern: str = LETTERS) -> Column:
    """The different words of a text in lower case; null for a null text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lower))


def post_words(posts: DataFrame, text: str = "tweet", pattern: str = LETTERS) -> DataFrame:
    """Each word of each post once, from all its texts; the other columns of ``posts`` must be the same on all rows of a post.

    Repeated rows are dropped before their texts are taken apart.
    """
    keep = [c for c in posts.columns if c != text]
    return posts.distinct().select(*keep, F.explode(words_of(text, pattern)).alias("word")).distinct()


def distinctive_words(posts: DataFrame, post_leans: DataFrame, text: str = "tweet") -> DataFrame:
    """In how many left-leaning and right-leaning posts each word stands, and how strongly it marks either side.

    ``posts`` holds ``post_id`` and texts, ``post_leans`` one ``partisan_lean`` for each post.  ``ratio`` compares the shares
    of both sides' posts that hold the word, each with one post added that holds it and one that doesn't: above 1 the
    word marks the left, below 1 the right.  Posts without text count in the shares.
    """
    sided = post_leans.where(F.col("partisan_lean").isin("LEFT", "RIGHT")).select("post_id", "partisan_lean")
    per_side = lambda: [F.count_if(F.col("partisan_lean") == side).alias(f"{side.lower()}_posts") for side in ("LEFT", "RIGHT")]
    words = post_words(posts.select("post_id", text).join(sided, "post_id"), text).groupBy("word").agg(*per_side())
    totals = sided.agg(*per_side()).toDF("all_left", "all_right")
    share = lambda side: (F.col(f"{side}_posts") + 1) / (F.col(f"all_{side}") + 2)
    # The totals are a single row.
    return words.join(F.broadcast(totals)).select("word", "left_posts", "right_posts", (share("left") / share("right")).alias("ratio"))
