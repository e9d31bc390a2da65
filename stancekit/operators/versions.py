"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row for each key that is not the same in both versions: ``status`` and the sorted ``changed_columns``.

    The status is ``added``, ``removed`` or ``changed``; null equals null and text is compared exactly.  Both versions need
    the same columns.  Rows that both hold fall out in a first hash aggregate that also combines repeated rows, so
    only the differences are matched by key.  Should a version hold different rows for one key, the greatest counts.
    """
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(f"columns of one version only: {sorted(set(old.columns) ^ set(new.columns))}")
    columns = [c for c in old.columns if c != key]
    row = F.struct(*[F.col(f"row.{_quoted(c)}").alias(c) for c in columns])
    tagged = [df.select(F.struct(*map(_quoted, old.columns)).alias("row"), F.lit(i).alias("version")) for i, df in enumerate((old, new))]
    seen = tagged[0].unionAll(tagged[1]).groupBy("row").agg(F.min("version").alias("first"), F.max("version").alias("last"))
    in_version = lambda i: F.max(F.when(F.col("first") == i, row))
    pairs = seen.where("first = last").groupBy(F.col(f"row.{_quoted(key)}").alias(key)).agg(in_version(0).alias("was"), in_version(1).alias("is"))
    differing = [F.when(~F.col(f"was.{_quoted(c)}").eqNullSafe(F.col(f"is.{_quoted(c)}")), F.lit(c)) for c in sorted(columns)]
    status = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("changed")
    changed = F.when(status == "changed", F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    return pairs.select(key, status.alias("status"), changed.alias("changed_columns"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
