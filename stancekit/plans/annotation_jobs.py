"""Jobs over the annotations table.

Each job takes a session and the folder holding the tables (``<name>.parquet``)
and returns a DataFrame; jobs that must write take an output folder, which
defaults to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.operators import annotations as ann
from stancekit.operators.sampling import head, sample_n
from stancekit.plans.prepare import export_sample, prepare_annotations
from stancekit.schemas import CODE_COLUMNS, READABLE_NAMES, TEXT_COLUMNS
from stancekit.session import work_dir
from stancekit.sources.csv import read_csv, write_csv
from stancekit.sources.tables import read_table

SAMPLE_SIZE = 100
SAMPLE_SEED = 195724


def annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "annotations")


def lean_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation rows per (topic, consensus lean), every row counted as delivered."""
    return ann.lean_by_topic(annotations(spark, tables_dir)).select("topic", "partisan_lean", "n")


def consensus_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unanimity lean of every annotation row."""
    return ann.consensus_label(annotations(spark, tables_dir)).select("post_id", "partisan_lean")


def consensus_label_not_political(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unanimity lean where rows with no annotated facet are NOT POLITICAL."""
    df = ann.consensus_label(annotations(spark, tables_dir), no_facet_label="NOT POLITICAL")
    return df.select("post_id", "partisan_lean")


def facet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facets coded left, center and right per annotation row."""
    return ann.facet_counts(annotations(spark, tables_dir)).select("post_id", "num_left", "num_center", "num_right")


def facet_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated facets per annotation row."""
    return ann.facet_coverage(annotations(spark, tables_dir)).select("post_id", "num_non_null")


def facet_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left, center and right shares of the annotated facets per row."""
    return ann.facet_shares(annotations(spark, tables_dir)).select("post_id", "pct_left", "pct_center", "pct_right")


def decode_annotation_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes replaced by words under readable column names."""
    df = ann.rename_columns(annotations(spark, tables_dir))
    decoded = ann.decode_values(df, ann.code_meanings(readable=True))
    return decoded.select("post_id", *[READABLE_NAMES[c] for c in CODE_COLUMNS])


def rename_annotation_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code columns under readable names, values unchanged."""
    df = ann.rename_columns(annotations(spark, tables_dir))
    return df.select(*TEXT_COLUMNS, *[READABLE_NAMES[c] for c in CODE_COLUMNS])


def select_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """post_id, topic and tweet, failing early on a missing column."""
    return ann.select_columns(annotations(spark, tables_dir), TEXT_COLUMNS)


def prepare_annotations_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded annotations with one consensus lean per row, written as Parquet and read back."""
    out_dir = out_dir or work_dir(spark, "prepared-annotations")
    prepare_annotations(annotations(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def facet_lean_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ideology facet: rows coding it left, center, right, not annotated, unknown."""
    return ann.facet_lean_distribution(annotations(spark, tables_dir))


def domain_relevance_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy domain: related, unrelated and missing marks and the related share."""
    return ann.domain_relevance_rates(annotations(spark, tables_dir))


def validate_annotation_codes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offending code cells; clean rows and quarantined rows are written apart.

    ``<out_dir>/clean`` and ``<out_dir>/quarantine`` together hold every input
    row exactly once.  Returns one row per (row, offending cell).
    """
    out_dir = out_dir or work_dir(spark, "annotation-codes")
    df = annotations(spark, tables_dir)
    flagged = ann.flag_invalid_codes(df, "_invalid")
    flagged.where(~F.col("_invalid")).drop("_invalid").write.mode("overwrite").parquet(f"{out_dir}/clean")
    flagged.where(F.col("_invalid")).drop("_invalid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return ann.invalid_code_cells(spark.read.parquet(f"{out_dir}/quarantine"))


def annotation_relevance_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facets whose relevance mark contradicts their ideology code."""
    return ann.relevance_conflicts(annotations(spark, tables_dir))


def dedupe_annotations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct annotation rows with a flag for posts that keep conflicting rows; written and read back."""
    out_dir = out_dir or work_dir(spark, "deduped-annotations")
    ann.dedupe_rows(annotations(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def post_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lean per post, null where its distinct rows disagree."""
    return ann.post_consensus(annotations(spark, tables_dir)).select("post_id", "n_rows", "partisan_lean")


def collapse_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-post lean with CENTER and MIXED collapsed to NEUTRAL."""
    leans = ann.post_consensus(annotations(spark, tables_dir))
    return ann.collapse_labels(leans).select("post_id", "partisan_lean", "collapsed")


def sample_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 100-row sample keyed by post_id."""
    return sample_n(annotations(spark, tables_dir), SAMPLE_SIZE, SAMPLE_SEED, key="post_id")


def head_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five annotation rows with the smallest post_id."""
    return head(annotations(spark, tables_dir), 5, order_by="post_id")


def annotations_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post texts written as headered CSV and read back with a declared schema, losslessly."""
    out_dir = out_dir or work_dir(spark, "annotations-csv")
    texts = annotations(spark, tables_dir).select(*TEXT_COLUMNS)
    write_csv(texts, out_dir)
    return read_csv(spark, out_dir, schema=texts.schema)


def export_annotation_sample(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared annotations sampled once and written with all aspects and with three columns."""
    out_dir = out_dir or work_dir(spark, "annotation-sample")
    prepared = prepare_annotations(annotations(spark, tables_dir))
    return export_sample(spark, prepared, out_dir, SAMPLE_SIZE, SAMPLE_SEED, key="post_id")
