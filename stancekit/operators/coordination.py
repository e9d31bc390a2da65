"""Groups of note authors who keep writing about the same posts at the same time.

Two authors meet on a post when notes of theirs about it lie less than a day apart, and are linked once they have met on two
posts.  Pairs of authors are never listed for a post that draws everybody: two authors who met on two posts also met on one that
is not the busiest post of either, so pairs are found there, and the busiest posts only confirm pairs that are known by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.session import work_dir

AUTHOR = "noteAuthorParticipantId"
DAY = 86_400_000


def author_days(notes: DataFrame) -> DataFrame:
    """``author, post, day, first, last``: an author's first and last note about a post on each day, in milliseconds.

    That is enough to tell who meets: authors who write on the same day do, and of two days in a row only the last note of
    the one and the first note of the other count.  Notes without author, post or time meet no one.  ``busiest`` tells
    whether the post is the one with most rows here among all that the author wrote about.
    """
    at = F.col("createdAtMillis")
    found = notes.where(F.col(AUTHOR).isNotNull() & F.col("tweetId").isNotNull() & at.isNotNull())
    days = found.groupBy(F.col(AUTHOR).alias("author"), F.col("tweetId").alias("post"), (at - F.pmod(at, F.lit(DAY))).alias("day"))
    days = days.agg(F.min(at).alias("first"), F.max(at).alias("last"))
    days = days.join(days.groupBy("post").agg(F.count("*").alias("rows")), "post")
    most = days.groupBy("author").agg(F.max(F.struct("rows", "post")).alias("most"))
    return days.join(most, "author").select("author", "post", "day", "first", "last", (F.col("post") == F.col("most.post")).alias("busiest"))


def _met(some: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``some`` with each row of ``others`` (as ``other``) on the same post, and equal ``keys``, less than a day away."""
    near = some.withColumn("near", F.explode(F.array(*[F.col("day") + F.lit(d * DAY) for d in (-1, 0, 1)])))
    others = others.select(F.col("author").alias("other"), "post", F.col("day").alias("near"), F.col("first").alias("from"), F.col("last").alias("to"))
    return near.join(others, ["post", "near", *keys]).where((F.col("from") - F.col("last") < DAY) & (F.col("first") - F.col("to") < DAY))


def author_links(notes: DataFrame) -> DataFrame:
    """``author, other``: each pair of authors, the first by code point in front, who met on at least two posts."""
    spark, work = notes.sparkSession, work_dir(notes.sparkSession, "author-links")
    author_days(notes).write.parquet(f"{work}/days")
    days = spark.read.parquet(f"{work}/days")
    quiet = days.where(~F.col("busiest"))
    pairs = _met(quiet, quiet).where(F.col("author") < F.col("other")).groupBy("author", "other")
    pairs.agg((F.min("post") != F.max("post")).alias("linked")).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")

    once = pairs.where(~F.col("linked")).select("author", "other")
    either = once.union(once.select("other", "author"))
    again = _met(days.where("busiest").join(either, "author"), days, "other")
    ordered = again.select(F.least("author", "other").alias("author"), F.greatest("author", "other").alias("other"))
    return pairs.where("linked").select("author", "other").union(ordered.distinct())


def connected(links: DataFrame, work: str) -> DataFrame:
    """``node, root``: each node of ``links`` (two columns) and the least node that it is connected with.

    Each round ties every node's larger neighbours, then its smaller ones, to its least neighbour, until all hang on the
    least node of their group.  Rounds are few even for long chains, and each is written below ``work`` before the next.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().write.parquet(f"{work}/0")
    number, before = 0, None
    while True:
        edges = spark.read.parquet(f"{work}/{number}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            break
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        smaller.where("node != root").distinct().write.parquet(f"{work}/{number + 1}")
        number, before = number + 1, state
    return edges.union(edges.select("root", "root").distinct())


def authors_acting_together(notes: DataFrame) -> DataFrame:
    """One row per linked author: the group's first author, its size, and with how many authors this one is linked directly."""
    spark, work = notes.sparkSession, work_dir(notes.sparkSession, "author-groups")
    author_links(notes).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    partners = links.select(F.explode(F.array("author", "other")).alias("node")).groupBy("node").agg(F.count("*").alias("partners"))
    groups = connected(links, f"{work}/rounds")
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    found = groups.join(sizes, "root").join(partners, "node")
    return found.select(F.col("node").alias(AUTHOR), F.col("root").alias("group_id"), "group_size", "partners")
