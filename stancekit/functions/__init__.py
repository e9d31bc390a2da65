"""Column expressions shared by the operators; all run inside the JVM."""

from stancekit.functions.text import extract_tagged, percent_text, strip_text
from stancekit.functions.codes import (
    consensus_expr,
    count_code_expr,
    coverage_expr,
    decode_expr,
    outside_codes_sql,
    quote,
    sql_string,
    strict_integer,
    strict_smallint,
)

__all__ = [
    "consensus_expr",
    "count_code_expr",
    "coverage_expr",
    "decode_expr",
    "extract_tagged",
    "outside_codes_sql",
    "quote",
    "sql_string",
    "percent_text",
    "strict_integer",
    "strict_smallint",
    "strip_text",
]
