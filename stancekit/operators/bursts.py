"""Bursts of notes: when a post draws a crowd, and how it judges.

Two notes less than the gap apart belong together, so all notes on a post within one slot of that length do.
Each slot is summed up in one row before any ordering, and a post has at most one row for each slot of time, however
many notes it draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancekit.operators.notes import distinct_notes
from stancekit.operators.trajectories import AUTHOR
from stancekit.schemas import MISLEADING

BURST_COLUMNS = ["tweetId", "createdAtMillis", AUTHOR, "classification"]


def note_bursts(notes: DataFrame, gap_hours: int = 6, least: int = 2) -> DataFrame:
    """Runs of at least ``least`` notes on one post, each created less than ``gap_hours`` after the one before.

    Gives per run its first and last time (UTC), its notes, their different authors and how many call the post misleading.
    """
    gap = gap_hours * 3_600_000
    slot = F.floor(F.col("createdAtMillis") / gap)
    # A note without a post or a time is in no burst. Both summaries below start from the same rows and count them, so
    # that Spark reads and de-duplicates the notes once for the two.
    placed = distinct_notes(notes, BURST_COLUMNS).withColumn("slot", slot).where(F.col("tweetId").isNotNull() & F.col("slot").isNotNull())
    per_author = placed.groupBy("tweetId", "slot", AUTHOR).agg(
        F.max("createdAtMillis").alias("last"),
        F.count("*").alias("notes"),
        F.count_if(F.col("classification") == MISLEADING).alias("misleading"),
    )
    slots = placed.groupBy("tweetId", "slot").agg(
        F.min("createdAtMillis").alias("first"), F.max("createdAtMillis").alias("last"), F.count("*").alias("notes")
    )
    in_order = Window.partitionBy("tweetId").orderBy("slot")
    apart = F.col("first") - F.lag("last").over(in_order) >= gap
    # A burst is named by the time of its first note.
    started = slots.withColumn("start", F.when(F.coalesce(apart, F.lit(True)), F.col("first")))
    named = started.withColumn("start", F.last("start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    # Runs that are too short go before their authors are looked up.
    in_run = F.sum("notes").over(Window.partitionBy("tweetId", "start"))
    long_enough = named.withColumn("in_run", in_run).where(F.col("in_run") >= least).select("tweetId", "slot", "start")
    of_author = per_author.join(long_enough, ["tweetId", "slot"]).groupBy("tweetId", "start", AUTHOR).agg(
        F.max("last").alias("last"), F.sum("notes").alias("notes"), F.sum("misleading").alias("misleading")
    )
    bursts = of_author.groupBy("tweetId", "start").agg(
        F.max("last").alias("last"), F.sum("notes").alias("notes"), F.count("*").alias("authors"), F.sum("misleading").alias("misleading_notes")
    )
    return bursts.select(
        "tweetId", F.timestamp_millis("start").alias("first_at"), F.timestamp_millis("last").alias("last_at"), "notes", "authors", "misleading_notes"
    )
