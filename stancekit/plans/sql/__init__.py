"""Equivalent SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name
over the tables registered as views under their own names.  Tests run both
and compare the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> equivalent SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
