"""Preparing raw annotations and exporting a repeatable sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.operators.annotations import (
    code_meanings,
    consensus_label,
    decode_values,
    null_sentinel,
    rename_columns,
    require_columns,
    select_columns,
)
from stancekit.operators.sampling import sample_n
from stancekit.schemas import CODE_COLUMNS, IDEOLOGY_COLUMNS, READABLE_NAMES
from stancekit.sources.csv import read_csv, write_csv

PREPARED_COLUMNS = ["topic", "tweet", *[READABLE_NAMES[c] for c in CODE_COLUMNS], "partisan_lean"]
SAMPLE_COLUMNS = ["topic", "tweet", "partisan_lean"]


def prepare_annotations(raw: DataFrame, key: str | None = "post_id") -> DataFrame:
    """Raw coded annotations to the decoded table with one consensus lean per row.

    The sentinel -1 and null both mean not annotated.  Columns get readable
    names, codes become words (unknown codes null) and ``partisan_lean`` is
    the unanimity label.  It is one projection over the scan: no shuffle.
    """
    require_columns(raw, ["topic", "tweet", *CODE_COLUMNS] + ([key] if key else []))
    leaned = consensus_label(null_sentinel(raw), IDEOLOGY_COLUMNS)
    decoded = decode_values(rename_columns(leaned), code_meanings(readable=True))
    return select_columns(decoded, ([key] if key else []) + PREPARED_COLUMNS)


def export_sample(
    spark: SparkSession,
    prepared: DataFrame,
    out_dir: str,
    n: int = 100,
    seed: int = 195724,
    key: str = "post_id",
) -> DataFrame:
    """Sample ``n`` prepared rows once and write them twice as headered CSV.

    ``<out_dir>/all_aspects`` holds every column and ``<out_dir>/sample`` only
    topic, tweet and partisan_lean.  The second file is projected from the
    first file as written, so both hold the same rows and the sample is drawn
    a single time.  Returns the sampled rows as read back.
    """
    full_path, short_path = f"{out_dir}/all_aspects", f"{out_dir}/sample"
    sampled = sample_n(prepared, n, seed, key)
    write_csv(sampled, full_path, single_file=True)
    written = read_csv(spark, full_path, schema=prepared.schema)
    write_csv(written.select(*SAMPLE_COLUMNS), short_path, single_file=True)
    return written
