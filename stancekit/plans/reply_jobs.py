"""Jobs over model replies and human judgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions import extract_tagged
from stancekit.operators import human_labels as hl
from stancekit.operators import replies as rp
from stancekit.session import work_dir
from stancekit.sources.keyed import KeyedTable
from stancekit.sources.tables import read_table


def current_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current reply per (post, prompt) after retries and double deliveries."""
    return rp.current_replies(read_table(spark, tables_dir, "replies"))


def reply_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current-reply table at ``path``, keyed by (post_id, prompt_id)."""
    return KeyedTable(spark, path, rp.current_replies)


def merge_reply_batch(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw replies into the current-reply table and return the table; replaying a batch changes nothing."""
    table.merge(batch)
    return table.read()


def reply_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prompt: calls, failures, retries, repeated deliveries, posts answered."""
    return rp.reply_call_summary(read_table(spark, tables_dir, "replies"))


def prediction_vocabulary_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prompt: current answers inside the prompt's label vocabulary."""
    current = rp.current_replies(read_table(spark, tables_dir, "replies"))
    return rp.vocabulary_compliance(current, read_table(spark, tables_dir, "prompts"))


def extract_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged answer of every reply row, upper-cased."""
    r = read_table(spark, tables_dir, "replies")
    return r.select("reply_id", "post_id", "prompt_id", extract_tagged("reply").alias("prediction"))


def model_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: answered calls and approximate p50, p90, p99 latency in seconds."""
    return rp.latency_quantiles(read_table(spark, tables_dir, "replies"))


def human_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose human judgements disagree, with the labels they received."""
    return hl.label_conflicts(read_table(spark, tables_dir, "human_labels"))


def validate_human_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised judgements; valid ones and quarantined ones are written apart."""
    out_dir = out_dir or work_dir(spark, "human-labels")
    checked = hl.normalise_labels(read_table(spark, tables_dir, "human_labels"))
    checked.write.mode("overwrite").parquet(f"{out_dir}/checked")
    written = spark.read.parquet(f"{out_dir}/checked")
    written.where(F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/valid")
    written.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return written


def label_table(spark: SparkSession, path: str) -> KeyedTable:
    """The latest-judgement table at ``path``, keyed by (post_id, annotator)."""
    return KeyedTable(spark, path, hl.latest_per_coder)


def upsert_human_labels(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Merge a batch of judgements into the latest-per-coder table and return the table."""
    table.merge(batch)
    return table.read()
