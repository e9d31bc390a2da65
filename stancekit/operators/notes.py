"""Fact-check notes: de-duplication, consistency checks and activity metrics.

Exports overlap, so a note can appear more than once; every metric counts a
note once.  ``distinct_notes`` shuffles on noteId (with the few columns a
metric needs), which is close to unique and therefore evenly spread.  Counts per post or author are taken after it
with map-side partial aggregation, so a post holding a tenth of all notes
never lands on a single task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancekit.schemas import MISLEADING, MISLEADING_FLAGS, NOT_MISLEADING, NOT_MISLEADING_FLAGS


def distinct_notes(notes: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per noteId; rows equal in noteId are identical copies.

    With ``cols`` only ``noteId`` and those columns are kept, and the rows are
    de-duplicated as a whole: copies agree on every column, so this is the
    same set of notes, and a distinct over the projected columns stays a hash
    aggregate.  (Keeping any other columns of one row per ``noteId`` needs
    ``first()``, which for text columns Spark runs as a sort-based aggregate.)
    """
    if cols is None:
        return notes.dropDuplicates(["noteId"])
    return notes.select("noteId", *[c for c in cols if c != "noteId"]).distinct()


def created_at(col: str = "createdAtMillis") -> Column:
    """Epoch milliseconds as a timestamp (UTC when the session zone is UTC)."""
    return F.timestamp_millis(F.col(col))


def day_of(col: str = "createdAtMillis") -> Column:
    """UTC date of an epoch-milliseconds column, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(col) / 86_400_000).cast("int"))


def month_of(col: str = "createdAtMillis") -> Column:
    """UTC calendar month ``yyyy-MM`` of an epoch-milliseconds column, whatever the session time zone."""
    return F.date_format(day_of(col), "yyyy-MM")


def flag_issues(notes: DataFrame) -> DataFrame:
    """Notes whose reason flags contradict their classification.

    One row per (note, issue): ``opposite_flags`` when a flag of the other
    side is set, ``no_reason`` when no flag of its own side is set, and
    ``unknown_classification`` for any other classification.
    """
    any_mis = F.greatest(*[F.col(c) == 1 for c in MISLEADING_FLAGS])
    any_not = F.greatest(*[F.col(c) == 1 for c in NOT_MISLEADING_FLAGS])
    cls = F.col("classification")
    is_mis, is_not = cls == MISLEADING, cls == NOT_MISLEADING
    known = is_mis | is_not
    issues = F.array(
        F.when((is_mis & any_not) | (is_not & any_mis), F.lit("opposite_flags")),
        F.when((is_mis & ~any_mis) | (is_not & ~any_not), F.lit("no_reason")),
        F.when(cls.isNull() | ~known, F.lit("unknown_classification")),
    )
    return (
        distinct_notes(notes, ["classification", *MISLEADING_FLAGS, *NOT_MISLEADING_FLAGS])
        .select("noteId", "classification", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    )


def notes_by_month(notes: DataFrame) -> DataFrame:
    """Distinct notes per (UTC month, classification)."""
    return (
        distinct_notes(notes, ["createdAtMillis", "classification"])
        .groupBy(month_of().alias("month"), "classification")
        .agg(F.count(F.lit(1)).alias("notes"))
    )


def reason_totals(notes: DataFrame) -> DataFrame:
    """Per (flag, classification): distinct notes of that classification setting the flag.

    One aggregate per classification with a conditional count per flag, then
    an unpivot; every classification present gets a row for every flag.
    """
    flags = MISLEADING_FLAGS + NOT_MISLEADING_FLAGS
    wide = distinct_notes(notes, ["classification", *flags]).groupBy("classification").agg(
        *[F.count(F.when(F.col(f) == 1, 1)).alias(f) for f in flags]
    )
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("notes")) for f in flags])
    return wide.select("classification", F.inline(rows)).select("flag", "classification", "notes")


def notes_per_post(notes: DataFrame) -> DataFrame:
    """Distinct notes per tweetId."""
    return distinct_notes(notes, ["tweetId"]).groupBy("tweetId").agg(F.count(F.lit(1)).alias("notes"))


def top_posts(notes: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` posts with the most notes, ties to the smaller tweetId, ranked 1..n.

    ``orderBy().limit()`` keeps a bounded top-n per task; the rank is numbered
    over those ``n`` rows only.
    """
    top = notes_per_post(notes).orderBy(F.desc("notes"), F.asc("tweetId")).limit(n)
    w = Window.orderBy(F.desc("notes"), F.asc("tweetId"))
    return top.withColumn("rank", F.row_number().over(w))


def author_activity(notes: DataFrame) -> DataFrame:
    """Per author: notes, first and last note time, active UTC days, misleading share."""
    d = distinct_notes(notes, ["noteAuthorParticipantId", "createdAtMillis", "classification"])
    per_day = d.groupBy("noteAuthorParticipantId", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("notes"),
        F.min("createdAtMillis").alias("first_ms"),
        F.max("createdAtMillis").alias("last_ms"),
        F.count(F.when(F.col("classification") == MISLEADING, 1)).alias("misleading"),
    )
    per_author = per_day.groupBy("noteAuthorParticipantId").agg(
        F.sum("notes").cast("bigint").alias("notes"),
        F.timestamp_millis(F.min("first_ms")).alias("first_at"),
        F.timestamp_millis(F.max("last_ms")).alias("last_at"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("misleading").alias("misleading"),
    )
    return per_author.select(
        "noteAuthorParticipantId",
        "notes",
        "first_at",
        "last_at",
        "active_days",
        (F.col("misleading") / F.col("notes")).alias("share_misleading"),
    )


def author_trajectory(notes: DataFrame) -> DataFrame:
    """Per author and active month: notes, running total, months since the first month.

    The window runs over one row per (author, month), so even the busiest
    author's partition holds only a few dozen rows.
    """
    monthly = distinct_notes(notes, ["noteAuthorParticipantId", "createdAtMillis"]).groupBy(
        "noteAuthorParticipantId", F.trunc(day_of(), "month").alias("m")
    ).agg(F.count(F.lit(1)).alias("notes"))
    w = Window.partitionBy("noteAuthorParticipantId").orderBy("m")
    first = F.min("m").over(Window.partitionBy("noteAuthorParticipantId"))
    return monthly.select(
        "noteAuthorParticipantId",
        F.date_format("m", "yyyy-MM").alias("month"),
        "notes",
        F.sum("notes").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative_notes"),
        F.months_between("m", first).cast("int").alias("months_since_first"),
    )


def authors_per_month(notes: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per month: exact distinct notes and an approximate count of distinct authors.

    The author count uses HyperLogLog sketches of 2^``lg_k`` cells merged across
    tasks: exact or nearly so for small months, within about 1.5% for large ones.
    """
    return (
        distinct_notes(notes, ["createdAtMillis", "noteAuthorParticipantId"])
        .groupBy(month_of().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("notes"),
            F.hll_sketch_estimate(F.hll_sketch_agg("noteAuthorParticipantId", lg_k)).cast("double").alias("authors"),
        )
    )


def notes_by_lean(notes: DataFrame, post_leans: DataFrame) -> DataFrame:
    """Notes and noted posts per (post lean, note classification).

    Notes are first reduced to one row per (post, classification) with its
    note count, so the join with the per-post leans sees at most a couple of
    rows per post even when one post holds a large share of all notes.
    """
    per_post = (
        distinct_notes(notes, ["tweetId", "classification"])
        .groupBy("tweetId", "classification")
        .agg(F.count(F.lit(1)).alias("notes"))
    )
    leans = post_leans.where(F.col("partisan_lean").isNotNull()).select(
        F.col("post_id").alias("tweetId"), "partisan_lean"
    )
    return (
        per_post.join(leans, on="tweetId", how="inner")
        .groupBy("partisan_lean", "classification")
        .agg(F.sum("notes").cast("bigint").alias("notes"), F.count(F.lit(1)).alias("posts"))
    )


def lean_misleading_share(notes: DataFrame, post_leans: DataFrame) -> DataFrame:
    """Per post lean: notes, noted posts, misleading notes, their share, and the mean share per post.

    ``share_misleading`` pools all notes of a lean, so a post holding many
    notes weighs heavily; ``mean_post_share`` averages each noted post's own
    misleading share, so every post counts once.  Notes are reduced to one
    row per post before the join, as in ``notes_by_lean``.
    """
    per_post = distinct_notes(notes, ["tweetId", "classification"]).groupBy("tweetId").agg(
        F.count(F.lit(1)).alias("notes"),
        F.count(F.when(F.col("classification") == MISLEADING, 1)).alias("misleading"),
    )
    leans = post_leans.where(F.col("partisan_lean").isNotNull()).select(
        F.col("post_id").alias("tweetId"), "partisan_lean"
    )
    return (
        per_post.join(leans, on="tweetId", how="inner")
        .groupBy("partisan_lean")
        .agg(
            F.sum("notes").cast("bigint").alias("notes"),
            F.count(F.lit(1)).alias("posts"),
            F.sum("misleading").cast("bigint").alias("misleading"),
            F.avg(F.col("misleading") / F.col("notes")).alias("mean_post_share"),
        )
        .select(
            "partisan_lean",
            "notes",
            "posts",
            "misleading",
            (F.col("misleading") / F.col("notes")).alias("share_misleading"),
            "mean_post_share",
        )
    )


def cited_sites(notes: DataFrame) -> DataFrame:
    """Per website that notes link to: the notes, their authors and posts, and the share that call the post misleading.

    Links inside other links, as in archive addresses, count too; a note counts once for each site.
    """
    hosts = F.regexp_extract_all("summary", F.lit("(?i)(?=https?://([\\p{L}\\p{Nd}.-]*))"), F.lit(1))
    site = lambda host: F.regexp_replace(F.regexp_replace(F.lower(host), "\\.+$", ""), "^www\\.", "")
    sites = F.array_distinct(F.filter(F.transform(hosts, site), lambda s: s.contains(".")))
    cited = notes.select("noteId", "noteAuthorParticipantId", "tweetId", "classification", F.explode(sites).alias("site")).distinct()
    return cited.groupBy("site").agg(
        F.count("*").alias("notes"),
        F.countDistinct("noteAuthorParticipantId").alias("authors"),
        F.countDistinct("tweetId").alias("posts"),
        (F.count_if(F.col("classification") == MISLEADING) / F.count("*")).alias("share_misleading"),
    )
