"""Jobs over the fact-check notes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stancekit.operators import notes as nt
from stancekit.operators.annotations import post_consensus
from stancekit.operators.sampling import head
from stancekit.session import work_dir
from stancekit.sources.notes_export import load_with_quarantine, read_tsv, row_count, write_tsv
from stancekit.sources.tables import read_table


def notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "notes")


def dedupe_notes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per note, written and read back."""
    out_dir = out_dir or work_dir(spark, "notes-deduped")
    nt.distinct_notes(notes(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def notes_flag_consistency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Notes whose reason flags contradict their classification, written to a quarantine."""
    out_dir = out_dir or work_dir(spark, "notes-flag-issues")
    nt.flag_issues(notes(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def notes_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five notes with the smallest noteId."""
    return head(notes(spark, tables_dir), 5, order_by="noteId")


def notes_by_month_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct notes per UTC month and classification."""
    return nt.notes_by_month(notes(spark, tables_dir))


def misleading_reason_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reason flag and classification: notes setting the flag."""
    return nt.reason_totals(notes(spark, tables_dir))


def top_noted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 posts with the most notes, ranked."""
    return nt.top_posts(notes(spark, tables_dir), 100)


def author_note_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: notes, first and last activity, active days, misleading share."""
    return nt.author_activity(notes(spark, tables_dir))


def author_monthly_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author and month: notes, running total and months since the first note."""
    return nt.author_trajectory(notes(spark, tables_dir))


def distinct_note_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: exact notes and approximate distinct authors."""
    return nt.authors_per_month(notes(spark, tables_dir))


def noted_posts_lean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes and noted posts per post lean and note classification."""
    leans = post_consensus(read_table(spark, tables_dir, "annotations"))
    return nt.notes_by_lean(notes(spark, tables_dir), leans)


def notes_lean_misleading_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post lean: how much of the notes on its posts call them misleading, pooled and per post."""
    leans = post_consensus(read_table(spark, tables_dir, "annotations"))
    return nt.lean_misleading_share(notes(spark, tables_dir), leans)


def count_note_records(spark: SparkSession, export_path: str) -> DataFrame:
    """Records of a tab-separated notes export, parsed with the declared schema."""
    return row_count(read_tsv(spark, export_path))


def load_notes_export(spark: SparkSession, shards: str, out_dir: str | None = None) -> DataFrame:
    """Typed notes from tab-separated shards; malformed records go to a quarantine.

    ``<out_dir>/notes`` holds the typed table and ``<out_dir>/quarantine`` the
    rejected raw records with their file name.  Returns the typed table.
    """
    out_dir = out_dir or work_dir(spark, "notes-load")
    spoilt = Observation()
    good, bad = load_with_quarantine(spark, shards, spoilt=spoilt)
    good.write.mode("overwrite").parquet(f"{out_dir}/notes")
    # Sound shards hold nothing for the quarantine, and are not parsed a second time.
    bad.where(F.col("file").isin(spoilt.get["files"])).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/notes")


def export_notes(spark: SparkSession, tables_dir: str, out_path: str, single_file: bool = False) -> None:
    """Write the notes table as a headered tab-separated export."""
    write_tsv(notes(spark, tables_dir), out_path, single_file=single_file)


def note_cited_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which websites notes cite as evidence, how widely, and how often against posts called misleading."""
    return nt.cited_sites(notes(spark, tables_dir))
