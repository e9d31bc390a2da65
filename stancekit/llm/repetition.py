"""Quality rules for texts that repeat themselves, from the suffix array of each text's words.

``repetition_rules`` looks at every whole text.  The longest common prefixes of
neighbours in the suffix array give, for each word, the longest run of words
from there that also begins elsewhere in the same text.  The union of the runs
of at least ``min_run`` words is the repeated part.  A text is rejected if that
part covers too much of it or if one run is too long, or if it fails the base
rules (too few words, or mostly repeated three-word windows).

A null or white-space text has no words and is rejected.  Rows equal in every
column, null ids and any further columns are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stancekit.llm.encoding import text_slices
from stancekit.llm.worker_memory import keep_only

#: Bytes of text whose suffixes are sorted at once, in some 40 times that memory; a longer text is handled alone.
SLICE_BYTES = 1 << 20
#: The counts and verdicts that ``repetition_rules`` adds.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_words", "longest_repeat")
VERDICTS = ("base_failed", "kept")
_SYMBOLS = b"[#*$%&|<>]".strip(b"[]")
_SPACES = b" \t\n\v\f\r"


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also begin at another place of the same text.

    ``words`` holds word codes of texts one after another and ``text`` the number of each word's text.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    # Ranks by the first word, then by twice as many words in each pass; suffixes that are alone in their rank are settled.
    first = text.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(first, kind="stable")
    rank = _ranks(first[order], np.zeros(n, np.int64), order, n)
    levels, width = [rank], 1
    while True:
        size = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(size[rank] > 1)
        if not len(open_):
            break
        # A suffix that ends within the prefix sorts first in its rank: another text follows, or nothing.
        after = np.full(len(open_), -1, np.int64)
        inside = open_ + width < n
        there = open_[inside] + width
        same = text[there] == text[open_[inside]]
        after[np.flatnonzero(inside)[same]] = rank[there[same]]
        key = rank[open_] * (n + 1) + after + 1
        turn = np.argsort(key, kind="stable")
        rank = rank.copy()
        _ranks(key[turn], rank[open_[turn]], open_[turn], n, rank)
        levels.append(rank)
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = _common_prefixes(suffixes, levels, text)
    best = np.zeros(n, np.int64)
    best[suffixes[1:]] = common
    np.maximum.at(best, suffixes[:-1], common)
    return best


def _ranks(key: np.ndarray, base: np.ndarray, at: np.ndarray, n: int, rank: np.ndarray | None = None) -> np.ndarray:
    """Give places ``at``, sorted by ``key``, ranks that count the suffixes before their group, from ``base`` on."""
    rank = np.empty(n, np.int64) if rank is None else rank
    place = np.arange(len(key))
    new_key, new_base = np.ones(len(key), bool), np.ones(len(key), bool)
    new_key[1:], new_base[1:] = key[1:] != key[:-1], base[1:] != base[:-1]
    group = np.maximum.accumulate(np.where(new_key, place, 0))
    block = np.maximum.accumulate(np.where(new_base, place, 0))
    rank[at] = base + group - block
    return rank


def _common_prefixes(suffixes: np.ndarray, levels: list[np.ndarray], text: np.ndarray) -> np.ndarray:
    """Length in words of the common prefix of each two neighbours in the suffix array."""
    n = len(suffixes)
    found = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    a, b = suffixes[live], suffixes[live + 1]
    for level in range(len(levels) - 1, -1, -1):
        ok = (a < n) & (b < n)
        ok[ok] = levels[level][a[ok]] == levels[level][b[ok]]
        step = ok * (1 << level)
        found[live] += step
        a, b = a + step, b + step
    return found


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a span."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def measure(texts: pa.Array, min_run: int) -> dict[str, np.ndarray]:
    """The counts of ``repetition_rules`` for an array of texts."""
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    split = [t.split() for t in raw]  # bytes split at ASCII white space only
    n_words = np.fromiter(map(len, split), np.int64, len(raw))
    codes = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    total = int(n_words.sum())
    words = np.fromiter(map(codes.__getitem__, chain.from_iterable(split)), np.int64, total)
    text = np.repeat(np.arange(len(raw)), n_words)
    best = longest_repeats(words, text)
    three, run = np.flatnonzero(best >= 3), np.flatnonzero(best >= min_run)
    longest = np.zeros(len(raw), np.int64)
    np.maximum.at(longest, text[run], best[run])
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in raw]
    return {
        "n_words": n_words,
        "word_chars": np.array([_code_points(t.translate(None, _SPACES)) for t in raw], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, _SYMBOLS)) for t in raw], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.bincount(text[_covered(three, np.full(len(three), 3), total)], minlength=len(raw)),
        "repeated_words": np.bincount(text[_covered(run, best[run], total)], minlength=len(raw)),
        "longest_repeat": longest,
    }


#: The bytes that continue a character in UTF-8.
_CONTINUATION = bytes(range(0x80, 0xC0))


def _code_points(text: bytes) -> int:
    return len(text.translate(None, _CONTINUATION))


def repetition_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_words: float = 0.5,
    min_run: int = 10,
    max_covered: float = 0.3,
    max_run: int = 100,
) -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` and ``VERDICTS``, which replace columns of the same names.

    ``base_failed``: under ``min_words`` words, or over ``max_repeat_words`` of them in repeated three-word
    windows.  ``kept``: not that, at most ``max_covered`` of the words in repeated runs of ``min_run`` words or
    more, and no such run longer than ``max_run`` words.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() in COUNTS + VERDICTS))
    schema = T.StructType(list(docs.schema))
    for name in COUNTS + VERDICTS:
        schema.add(name, "long" if name in COUNTS else "boolean")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_only()
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                found = measure(part.column(text), min_run)
                n = found["n_words"]
                failed = (n < min_words) | (found["n_repeat_words"] > max_repeat_words * n)
                found["base_failed"] = failed
                found["kept"] = ~failed & (found["repeated_words"] <= max_covered * n) & (found["longest_repeat"] <= max_run)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found.values())], [*part.schema.names, *found])

    return docs.mapInArrow(rows, schema)
