"""Operators over coded annotations.

Every operator here is a narrow, row-local projection (no shuffle) except the
deduplication and per-post consensus, which group by key with map-side
partial aggregation so that one hot post cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions import (
    consensus_expr,
    count_code_expr,
    coverage_expr,
    decode_expr,
    outside_codes_sql,
    quote,
    sql_string,
    strict_integer,
)
from stancekit.schemas import (
    CODE_COLUMNS,
    DOMAIN_RELEVANCE_COLUMNS,
    DOMAINS,
    FACET_RELEVANCE_COLUMNS,
    IDEOLOGY_CODES,
    IDEOLOGY_COLUMNS,
    NOT_ANNOTATED,
    READABLE_NAMES,
    RELEVANCE_CODES,
)


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise ``ValueError`` naming every column of ``cols`` that ``df`` lacks."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ordered projection that fails clearly, before reading data, on a missing column."""
    require_columns(df, cols)
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = READABLE_NAMES) -> DataFrame:
    """Rename columns by ``mapping``; unlike Spark's rename, a missing source column is an error."""
    require_columns(df, list(mapping))
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, cols: Sequence[str], dtype: str = "short") -> DataFrame:
    """Strictly cast text columns to an integer type; any non-integer text fails the job."""
    require_columns(df, cols)
    return df.withColumns({c: strict_integer(c, dtype) for c in cols})


def cast_codes(df: DataFrame, cols: Sequence[str] = CODE_COLUMNS) -> DataFrame:
    """Strictly cast text code columns to SMALLINT."""
    return cast_columns(df, cols, "smallint")


def null_sentinel(df: DataFrame, cols: Sequence[str] = CODE_COLUMNS, sentinel: int = NOT_ANNOTATED) -> DataFrame:
    """Turn the not-annotated sentinel into SQL null in ``cols``."""
    return df.withColumns({c: F.expr(f"CASE WHEN {quote(c)} <> {int(sentinel)} THEN {quote(c)} END") for c in cols})


def facet_counts(df: DataFrame, cols: Sequence[str] = IDEOLOGY_COLUMNS) -> DataFrame:
    """Add ``num_left``, ``num_center``, ``num_right``: facets coded 0, 1 and 2."""
    return df.withColumns(
        {
            "num_left": count_code_expr(cols, 0),
            "num_center": count_code_expr(cols, 1),
            "num_right": count_code_expr(cols, 2),
        }
    )


def facet_coverage(df: DataFrame, cols: Sequence[str] = IDEOLOGY_COLUMNS) -> DataFrame:
    """Add ``num_non_null``: facets that are annotated (unknown codes included)."""
    return df.withColumn("num_non_null", coverage_expr(cols))


def facet_shares(df: DataFrame, cols: Sequence[str] = IDEOLOGY_COLUMNS, scale: int = 2) -> DataFrame:
    """Add ``pct_left``, ``pct_center``, ``pct_right``: counts over coverage.

    Rounded half-even to ``scale`` decimals; a row with no annotated facet gets
    0.0 for all three instead of a division by zero.
    """
    n = coverage_expr(cols)

    def share(code: int):
        return F.coalesce(F.bround(F.try_divide(count_code_expr(cols, code), n), scale), F.lit(0.0)).cast("double")

    # n is shared by the three shares; Catalyst evaluates it once per row.

    return df.withColumns({"pct_left": share(0), "pct_center": share(1), "pct_right": share(2)})


def consensus_label(
    df: DataFrame,
    cols: Sequence[str] = IDEOLOGY_COLUMNS,
    out: str = "partisan_lean",
    no_facet_label: str = "MIXED",
) -> DataFrame:
    """Add one partisan lean per row by unanimity of the annotated facets.

    LEFT, CENTER or RIGHT when every annotated facet carries that code,
    otherwise MIXED.  ``no_facet_label`` names rows with no annotated facet
    (MIXED by default, or for example ``"NOT POLITICAL"``).
    """
    return df.withColumn(out, consensus_expr(cols, no_facet_label=no_facet_label))


def decode_values(df: DataFrame, mapping: Mapping[str, Mapping[int, str]]) -> DataFrame:
    """Replace codes with words per column; unmapped codes and the sentinel become null."""
    require_columns(df, list(mapping))
    return df.withColumns({c: decode_expr(c, m) for c, m in mapping.items()})


def code_meanings(readable: bool = True) -> dict[str, dict[int, str]]:
    """The per-column code mapping, keyed by readable or raw column name."""
    out: dict[str, dict[int, str]] = {}
    for c in CODE_COLUMNS:
        key = READABLE_NAMES[c] if readable else c
        out[key] = IDEOLOGY_CODES if c in IDEOLOGY_COLUMNS else RELEVANCE_CODES
    return out


def collapse_labels(
    df: DataFrame,
    col: str = "partisan_lean",
    mapping: Mapping[str, str] | None = None,
    out: str = "collapsed",
) -> DataFrame:
    """Copy ``col`` to ``out`` with some labels merged (CENTER and MIXED to NEUTRAL).

    Values not in ``mapping`` pass through unchanged, null included.
    """
    mapping = dict(mapping or {"CENTER": "NEUTRAL", "MIXED": "NEUTRAL"})
    expr = F.col(col)
    for src, dst in mapping.items():
        expr = F.when(F.col(col) == src, F.lit(dst)).otherwise(expr)
    return df.withColumn(out, expr)


def valid_code_sets() -> dict[str, list[int]]:
    """Allowed codes per raw column: ideology -1..2, relevance -1..1."""
    return {
        c: ([NOT_ANNOTATED, *IDEOLOGY_CODES] if c in IDEOLOGY_COLUMNS else [NOT_ANNOTATED, *RELEVANCE_CODES])
        for c in CODE_COLUMNS
    }


def _bad_cells(valid: Mapping[str, Sequence[int]]) -> str:
    cells = ", ".join(
        f"CASE WHEN {outside_codes_sql(c, codes)} THEN named_struct('code_column', {sql_string(c)}, "
        f"'code', CAST({quote(c)} AS SMALLINT)) END"
        for c, codes in valid.items()
    )
    return f"filter(array({cells}), x -> x IS NOT NULL)"


def invalid_code_cells(df: DataFrame, key: str = "post_id", valid: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """One row per (row, cell) whose code lies outside its column's code set.

    Null is valid everywhere.  Repeated input rows give repeated output rows.
    """
    valid = valid or valid_code_sets()
    return df.select(key, F.explode(F.expr(_bad_cells(valid))).alias("cell")).select(
        key, "cell.code_column", "cell.code"
    )


def flag_invalid_codes(df: DataFrame, out: str = "has_invalid_code", valid: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """Add a boolean that is true when any code cell of the row is invalid."""
    valid = valid or valid_code_sets()
    return df.withColumn(out, F.expr(" OR ".join(outside_codes_sql(c, codes) for c, codes in valid.items())))


def relevance_conflicts(df: DataFrame, key: str = "post_id") -> DataFrame:
    """Rows whose facet relevance contradicts the facet's ideology code.

    An ideology code 0/1/2 with relevance 0, or ideology -1 with relevance 1,
    is a conflict; nulls and unknown codes never conflict.  One output row per
    (row, conflicting facet).
    """
    cells = ", ".join(
        f"CASE WHEN ({quote(i)} IN (0, 1, 2) AND {quote(r)} = 0) OR ({quote(i)} = {NOT_ANNOTATED} AND {quote(r)} = 1) "
        f"THEN named_struct('facet', {sql_string(READABLE_NAMES[i])}, 'ideology_code', CAST({quote(i)} AS SMALLINT), "
        f"'relevance_code', CAST({quote(r)} AS SMALLINT)) END"
        for i, r in zip(IDEOLOGY_COLUMNS, FACET_RELEVANCE_COLUMNS)
    )
    found = F.expr(f"filter(array({cells}), x -> x IS NOT NULL)")
    return df.select(key, F.explode(found).alias("p")).select(key, "p.facet", "p.ideology_code", "p.relevance_code")


def facet_lean_distribution(df: DataFrame) -> DataFrame:
    """Per ideology facet: rows coding it left, center, right, not annotated, unknown.

    One pass with 60 conditional sums (partial aggregation on every task), then
    an unpivot of the single result row into 12 rows.
    """
    classes = {
        "n_left": "{c} = 0",
        "n_center": "{c} = 1",
        "n_right": "{c} = 2",
        "n_unannotated": "{c} IS NULL OR {c} = -1",
        "n_unknown": "{c} IS NOT NULL AND {c} NOT IN (-1, 0, 1, 2)",
    }
    aggs = [
        F.expr(f"count(CASE WHEN {cond.format(c=quote(c))} THEN 1 END)").alias(f"{c}__{name}")
        for c in IDEOLOGY_COLUMNS
        for name, cond in classes.items()
    ]
    rows = ", ".join(
        f"named_struct('facet', {sql_string(READABLE_NAMES[c])}, "
        + ", ".join(f"'{name}', {quote(c + '__' + name)}" for name in classes)
        + ")"
        for c in IDEOLOGY_COLUMNS
    )
    return df.agg(*aggs).select(F.inline(F.expr(f"array({rows})")))


def domain_relevance_rates(df: DataFrame) -> DataFrame:
    """Per policy domain: rows marking it related, unrelated or missing, and the related share."""
    classes = {"n_related": "{c} = 1", "n_unrelated": "{c} = 0", "n_missing": "{c} IS NULL OR {c} NOT IN (0, 1)"}
    aggs = [
        F.expr(f"count(CASE WHEN {cond.format(c=quote(c))} THEN 1 END)").alias(f"{c}__{name}")
        for c in DOMAIN_RELEVANCE_COLUMNS
        for name, cond in classes.items()
    ]
    rows = ", ".join(
        f"named_struct('domain', {sql_string(d)}, "
        + ", ".join(f"'{name}', {quote(c + '__' + name)}" for name in classes)
        + f", 'share_related', try_divide(CAST({quote(c + '__n_related')} AS DOUBLE), "
        f"CAST({quote(c + '__n_related')} + {quote(c + '__n_unrelated')} AS DOUBLE)))"
        for c, d in zip(DOMAIN_RELEVANCE_COLUMNS, DOMAINS)
    )
    return df.agg(*aggs).select(F.inline(F.expr(f"array({rows})")))


def dedupe_rows(df: DataFrame, key: str = "post_id", flag: str = "conflicting") -> DataFrame:
    """Drop exact repeated rows and flag keys that still have several distinct rows.

    ``distinct`` combines copies map-side before its shuffle.  The per-key row
    count is a second partial aggregation joined back on the key, which AQE
    can split when one key is hot; no task ever holds a whole key group.
    """
    distinct = df.distinct()
    multi = (
        distinct.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(key, F.lit(True).alias(flag))
    )
    return distinct.join(multi, on=key, how="left").select(
        *df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )


def post_consensus(
    df: DataFrame,
    key: str = "post_id",
    cols: Sequence[str] = IDEOLOGY_COLUMNS,
    out: str = "partisan_lean",
    no_facet_label: str = "MIXED",
) -> DataFrame:
    """One lean per key: the rows' consensus when all distinct rows agree, else null.

    ``n_rows`` counts distinct rows.  Exact repeats collapse first, then one
    partial aggregation per key keeps min and max lean, so agreement is
    ``min == max`` without gathering any group.  The lean is aggregated as its
    position in the label list, a number, so Spark can use a hash aggregate
    rather than sorting every row by key.
    """
    labels = F.array(*[F.lit(x) for x in ("LEFT", "CENTER", "RIGHT", "MIXED", no_facet_label)])
    leans = consensus_label(df.distinct(), cols, out="_lean", no_facet_label=no_facet_label)
    coded = leans.withColumn("_code", F.array_position(labels, F.col("_lean")).cast("tinyint"))
    return coded.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when(F.min("_code") == F.max("_code"), F.element_at(labels, F.min("_code").cast("int"))).alias(out),
    )


def lean_by_topic(df: DataFrame, topic: str = "topic", lean: str = "partisan_lean") -> DataFrame:
    """Rows per (topic, consensus lean), topic taken exactly as stored."""
    if lean not in df.columns:
        df = consensus_label(df, out=lean)
    return df.groupBy(topic, lean).agg(F.count(F.lit(1)).alias("n"))


def post_topic_lean(df: DataFrame, key: str = "post_id", topic: str = "topic") -> DataFrame:
    """Per key: the shared topic and consensus lean of its rows.

    ``single_topic`` is true when all rows carry the same topic (all
    null counts as the same); ``partisan_lean`` is null when the rows disagree.
    One partial aggregation per key, no group is gathered; repeated rows change
    none of these values, so they need no removal.
    """
    leans = consensus_label(df, out="_lean")
    per = leans.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.col(topic)).alias("_with_topic"),
        F.min(topic).alias("_tmin"),
        F.max(topic).alias("_tmax"),
        F.when(F.min("_lean") == F.max("_lean"), F.min("_lean")).alias("partisan_lean"),
    )
    single = (F.col("_with_topic") == 0) | (
        (F.col("_with_topic") == F.col("_rows")) & (F.col("_tmin") == F.col("_tmax"))
    )
    return per.select(key, single.alias("single_topic"), F.col("_tmin").alias(topic), "partisan_lean")
