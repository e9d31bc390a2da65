"""Headered CSV in the dialect of spreadsheet exports.

Fields may span lines, quotes are doubled inside quoted fields, and outer
white space is data.  Spark's defaults (backslash escapes, trimmed spaces, a
quoted empty string read as null) would corrupt such text, so every option is
set explicitly.  An empty string is written as ``""`` and a null as an empty
unquoted field; on reading, a NUL sentinel stands in for the quoted empty
value and is turned back into ``""``, which keeps the two apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.operators.annotations import cast_codes, null_sentinel, require_columns
from stancekit.schemas import CODE_COLUMNS, NOT_ANNOTATED

#: Files whose fields may span lines are read by one task each, so they get at most so many records.
RECORDS_PER_FILE = 250_000
# Stands for a quoted empty field while reading; no text may equal it.
EMPTY_SENTINEL = "\u0000"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def restore_empty(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn the quoted-empty sentinel back into an empty string in text columns."""
    strings = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == EMPTY_SENTINEL, F.lit("")).otherwise(F.col(c)) for c in strings}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    multi_line: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read headered CSV; with a schema, the header must name its columns in order.

    Multi-line files cannot be split, so large ones are best converted to
    Parquet once.  ``FAILFAST`` makes a malformed record fail the job.
    """
    reader = spark.read.options(**_COMMON).options(
        sep=sep, multiLine=multi_line, mode=mode, emptyValue=EMPTY_SENTINEL
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return restore_empty(reader.csv(path))


def read_coded_csv(
    spark: SparkSession,
    path: str,
    text_columns: Sequence[str] = ("post_id", "topic", "tweet"),
    code_columns: Sequence[str] = CODE_COLUMNS,
    null_value: int = NOT_ANNOTATED,
    key_type: str = "bigint",
) -> DataFrame:
    """Read a raw annotation export in which ``null_value`` means missing.

    Columns are found by header name, not position.  Codes are cast strictly
    to SMALLINT (a non-integer fails the job) and the sentinel becomes null.
    """
    raw = read_csv(spark, path)
    require_columns(raw, [*text_columns, *code_columns])
    typed = cast_codes(raw.select(*text_columns, *code_columns), code_columns)
    key = text_columns[0]
    typed = typed.withColumn(key, F.col(key).cast(key_type))
    return null_sentinel(typed, code_columns, null_value)


def without_empty_marker(df: DataFrame) -> DataFrame:
    """``df``, failing on a text that readers would take for an empty one."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    message = lambda c: F.raise_error(F.lit(f"column {c} holds a NUL-only text"))
    return df.withColumns({c: F.when(F.col(c) == EMPTY_SENTINEL, message(c)).otherwise(F.col(c)) for c in strings})


def fits_one_file(df: DataFrame) -> bool:
    """Whether ``df`` is small enough for an export in a single file."""
    return df.count() <= RECORDS_PER_FILE


def write_csv(df: DataFrame, path: str, single_file: bool = False, sep: str = ",") -> None:
    """Write headered CSV, replacing the target folder.

    A text equal to the reading sentinel fails the write instead of coming
    back changed.  ``single_file`` funnels the rows through one task and is
    meant for small outputs such as samples; otherwise no file gets more than
    ``RECORDS_PER_FILE`` rows.
    """
    guarded = without_empty_marker(df)
    if single_file:
        guarded = guarded.coalesce(1)
    most = 0 if single_file else RECORDS_PER_FILE
    guarded.write.mode("overwrite").options(**_COMMON).options(sep=sep, emptyValue='""', nullValue="", maxRecordsPerFile=most).csv(path)
