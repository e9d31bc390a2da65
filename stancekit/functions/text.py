"""Text expressions: white-space stripping, tagged-answer extraction, percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_STRIP_PATTERN = r"(?U)\A[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, including newlines and U+0085.

    ``trim`` only removes spaces, so a regular expression does the work.
    """
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def extract_tagged(c: Column | str, tag: str = "output") -> Column:
    """The answer inside the first ``<tag>...</tag>`` block, else the whole text.

    Tags match in any letter case and the block may span lines.  The result is
    stripped and upper-cased; a null text gives ``""``.  An empty block gives
    ``""`` and never falls back to the whole text, so presence is tested
    separately from the captured group.
    """
    text = F.coalesce(_col(c), F.lit(""))
    pattern = f"(?is)<{tag}>(.*?)</{tag}>"
    body = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1)).otherwise(text)
    return F.upper(strip_text(body))


def percent_text(ratio: Column | str, decimals: int = 2) -> Column:
    """Format a 0-1 ratio as a percentage with fixed decimals, e.g. ``66.67%``.

    ``format_number`` rounds the exact double value, as Python's ``%.2f`` does.
    """
    return F.concat(F.format_number(_col(ratio) * 100, decimals), F.lit("%"))
