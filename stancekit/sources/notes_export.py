"""Tab-separated fact-check notes exports.

An export is one or more headered shards with 24 columns.  Fields holding a
tab, newline or quote are quoted with doubled quotes; a null is an empty
field and an empty text is ``""``.  Records are counted as parsed records, lines as physical lines; the
two differ when fields hold newlines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.schemas import NOTES
from stancekit.sources.csv import EMPTY_SENTINEL, RECORDS_PER_FILE, restore_empty, without_empty_marker

# Columns a well-formed notes record always fills.
REQUIRED_NOTE_COLUMNS = [
    f.name for f in NOTES.fields if f.name not in ("believable", "harmful", "validationDifficulty", "summary")
]

_TSV = {
    "header": True,
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = NOTES,
    multi_line: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read tab-separated shards (a folder or glob) with a declared schema.

    The header must name the schema's columns in order.  ``multi_line`` allows
    newlines inside quoted fields but makes each file one split.
    """
    return restore_empty(
        spark.read.options(**_TSV)
        .options(multiLine=multi_line, mode=mode, enforceSchema=False, emptyValue=EMPTY_SENTINEL)
        .schema(schema)
        .csv(path)
    )


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headered tab-separated export, replacing the target; fails on a text that would read back changed.

    Unless it is to be a ``single_file``, no shard gets more than ``RECORDS_PER_FILE`` rows.
    """
    df = without_empty_marker(df)
    if single_file:
        df = df.coalesce(1)
    most = 0 if single_file else RECORDS_PER_FILE
    df.write.mode("overwrite").options(**_TSV).options(nullValue="", emptyValue='""', maxRecordsPerFile=most).csv(path)


def row_count(df: DataFrame) -> DataFrame:
    """Number of records, as one row ``records``.

    Every column is referenced, so each record is fully parsed and a
    fail-fast reader fails on a bad one; a bare ``count()`` would prune the
    columns away and never parse them.
    """
    return df.agg(F.count(F.struct(*[F.col(c) for c in df.columns])).alias("records"))


def line_count(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines minus one header per file, as one row ``lines``.

    A line ends at each newline; a last line without one still counts.  Lines
    are counted per file in parallel and summed.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("f"))
    per_file = lines.groupBy("f").agg((F.count(F.lit(1)) - 1).alias("n"))
    return per_file.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"))


def load_with_quarantine(
    spark: SparkSession,
    path: str,
    schema: T.StructType = NOTES,
    required: Sequence[str] = REQUIRED_NOTE_COLUMNS,
    spoilt: Observation | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse shards into (typed records, quarantined raw records with file name).

    A record is quarantined when it does not parse under the schema (wrong
    field count, text in a numeric field) or leaves a required field empty.

    Once the typed records are written, ``spoilt`` holds as ``files`` the shards with
    quarantined records, so that no other shard has to be parsed again for them.
    """
    corrupt = "_corrupt_record"
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt, T.StringType())])
    parsed = (
        spark.read.options(**_TSV)
        .options(
            multiLine=True,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=corrupt,
            enforceSchema=False,
            emptyValue=EMPTY_SENTINEL,
        )
        .schema(with_corrupt)
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    parsed = restore_empty(parsed, [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)])
    bad = F.col(corrupt).isNotNull()
    for c in required:
        bad = bad | F.col(c).isNull()
    flagged = parsed.withColumn("_bad", bad)
    noted = flagged.observe(spoilt, F.collect_set(F.when(F.col("_bad"), F.col("_file"))).alias("files")) if spoilt else flagged
    good = noted.where(~F.col("_bad")).select(*[f.name for f in schema.fields])
    quarantine = flagged.where(F.col("_bad")).select(
        F.col("_file").alias("file"),
        F.coalesce(F.col(corrupt), F.to_json(F.struct(*[f.name for f in schema.fields]))).alias("record"),
    )
    return good, quarantine
