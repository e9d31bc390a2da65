"""Expressions over annotation code columns.

These expressions span many columns, so they are written as SQL text and
parsed once on the JVM (``F.expr``) instead of being assembled from hundreds
of Python ``Column`` calls; the plans are the same.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stancekit.schemas import NOT_ANNOTATED


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def count_code_sql(cols: Sequence[str], code: int) -> str:
    # Each term is 0 or 1 and never null, so the sum never turns null.
    return "(" + " + ".join(f"CASE WHEN {quote(c)} = {int(code)} THEN 1 ELSE 0 END" for c in cols) + ")"


def coverage_sql(cols: Sequence[str], missing: int = NOT_ANNOTATED) -> str:
    return "(" + " + ".join(
        f"CASE WHEN {quote(c)} IS NOT NULL AND {quote(c)} <> {int(missing)} THEN 1 ELSE 0 END" for c in cols
    ) + ")"


def count_code_expr(cols: Sequence[str], code: int) -> Column:
    """How many of ``cols`` equal ``code``; nulls add nothing."""
    return F.expr(f"CAST({count_code_sql(cols, code)} AS INT)")


def coverage_expr(cols: Sequence[str], missing: int = NOT_ANNOTATED) -> Column:
    """How many of ``cols`` are annotated: neither null nor the missing sentinel."""
    return F.expr(f"CAST({coverage_sql(cols, missing)} AS INT)")


def consensus_sql(
    cols: Sequence[str],
    labels: Mapping[int, str] | None = None,
    mixed_label: str = "MIXED",
    no_facet_label: str = "MIXED",
) -> str:
    labels = labels or {0: "LEFT", 1: "CENTER", 2: "RIGHT"}
    n = coverage_sql(cols)
    branches = [f"WHEN {n} = 0 THEN {sql_string(no_facet_label)}"]
    branches += [f"WHEN {count_code_sql(cols, code)} = {n} THEN {sql_string(label)}" for code, label in labels.items()]
    return "CASE " + " ".join(branches) + f" ELSE {sql_string(mixed_label)} END"


def consensus_expr(
    cols: Sequence[str],
    labels: Mapping[int, str] | None = None,
    mixed_label: str = "MIXED",
    no_facet_label: str = "MIXED",
) -> Column:
    """One lean per row: a direction only when every annotated facet agrees.

    ``labels`` maps a code to its lean (default 0 LEFT, 1 CENTER, 2 RIGHT).  A
    row whose annotated facets all carry the same known code gets that lean;
    any disagreement, or an unknown code, gives ``mixed_label``; a row with no
    annotated facet gives ``no_facet_label``.
    """
    return F.expr(consensus_sql(cols, labels, mixed_label, no_facet_label))


def decode_expr(c: str, mapping: Mapping[int, str]) -> Column:
    """Code to word; the sentinel, null and any unmapped code become null."""
    whens = " ".join(f"WHEN {int(k)} THEN {sql_string(v)}" for k, v in mapping.items())
    return F.expr(f"CAST(CASE {quote(c)} {whens} END AS STRING)")


_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def strict_integer(c: str, dtype: str = "smallint") -> Column:
    """Cast text to an integer type, failing the job on anything that is not one.

    Surrounding spaces, decimals and out-of-range values raise an error rather
    than turning into null, whatever the session's ANSI setting.
    """
    dtype = {"short": "smallint", "integer": "int", "long": "bigint", "byte": "tinyint"}.get(dtype, dtype)
    if dtype not in _INTEGER_TYPES:
        raise ValueError(f"not an integer type: {dtype}")
    t = dtype.upper()
    q = f"CAST({quote(c)} AS STRING)"
    value = f"try_cast({q} AS {t})"
    message = sql_string(f"column {c}: not a {t} value: ")
    return F.expr(
        f"CASE WHEN {q} IS NULL THEN CAST(NULL AS {t}) "
        f"WHEN {q} RLIKE '^[+-]?[0-9]+\\\\z' AND {value} IS NOT NULL THEN {value} "
        f"ELSE CAST(raise_error(concat({message}, {q})) AS {t}) END"
    )


def strict_smallint(c: str) -> Column:
    """Cast text to SMALLINT strictly (see ``strict_integer``)."""
    return strict_integer(c, "smallint")


def outside_codes_sql(c: str, codes: Sequence[int]) -> str:
    """SQL condition: the cell holds a code not in ``codes`` (null is never outside)."""
    return f"({quote(c)} IS NOT NULL AND {quote(c)} NOT IN ({', '.join(str(int(x)) for x in codes)}))"
