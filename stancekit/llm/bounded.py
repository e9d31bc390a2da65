"""Small helpers for joins: broadcasting only what is known to be small, and names that no table has yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that may be sent to every executor, some megabytes.
BROADCAST_ROWS = 100_000


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, marked for a broadcast join if there are at most ``limit``.

    They are counted first, so they should come from files or a checkpoint.
    """
    return F.broadcast(rows) if rows.limit(limit + 1).count() <= limit else rows


def free_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``table`` is called that in any case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
