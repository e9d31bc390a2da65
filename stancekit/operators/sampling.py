"""Repeatable fixed-size samples and ordered heads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_hash(df: DataFrame) -> Column:
    # A total tie-break over every column, so ties are broken the same way
    # whatever the partitioning; rows equal in all columns are interchangeable.
    return F.xxhash64(*[F.col(c) for c in df.columns])


def sample_n(df: DataFrame, n: int, seed: int, key: str | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same seed.

    Rows are ranked by a seeded MD5 of the key (or of the whole row when no key
    is given), then by the key and a whole-row hash.  The rank depends only on
    row values, never on partitioning or file splits, and ``orderBy().limit()``
    plans as a per-partition bounded top-n, so no full sort or shuffle of the
    table happens.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    basis = F.col(key).cast("string") if key else F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    rank = F.md5(F.concat_ws(":", F.lit(str(seed)), basis))
    order = [rank] + ([F.col(key)] if key else []) + [_row_hash(df)]
    return df.orderBy(*order).limit(n)


def weighted_sample_n(df: DataFrame, n: int, seed: int, key: str, weight: str) -> DataFrame:
    """``min(n, rows)`` rows as if drawn one after another, each draw with chances in proportion to the weights of those left.

    ``key`` must be unique and weights positive.  Each row waits an exponential time that its weight shortens, taken from a
    seeded MD5 of its key, and the first ``n`` are chosen: a bounded top-n per partition, the same for the same seed however
    the rows are spread.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    digits = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))), 1, 13)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(16**13)
    return df.orderBy(-F.log(even) / F.col(weight), key).limit(n)


def head(df: DataFrame, n: int = 5, order_by: Sequence[str] | str | None = None) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a bounded top-n, no full sort).

    Without an order Spark returns any ``n`` rows.  Ties on the order columns
    are broken by a whole-row hash so the answer is repeatable.
    """
    if order_by is None:
        return df.limit(n)
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[F.col(c) for c in cols], _row_hash(df)).limit(n)
