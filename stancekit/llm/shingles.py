"""Word shingles of whole texts as numbers, for comparing documents inside Python tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stancekit.llm.worker_memory import remembered

#: Words in a shingle; a shorter text that has words is one shingle.
WIDTH = 5
#: Bytes of text whose words are hashed at once, so that the tables for them stay small; a longer text is hashed alone.
HASHED_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits well spread (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, the same for both cases of a letter, and whether it is white space."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    space = np.zeros(256, bool)
    space[list(b" \t\n\v\f\r")] = True
    return values, space


@remembered(maxsize=2)
def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers, modulo 2**64, of the factor by which prefix hashes grow, or of its inverse."""
    steps = np.full(n, pow(int(_FACTOR), -1, 1 << 64) if inverse else int(_FACTOR), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << 21, 1 << (n - 1).bit_length() if n else 0)  # few sizes, so that the tables are kept
    return powers(size), powers(size, inverse=True)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (and the last ends); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of texts begin and end in their bytes, and how many words there are up to each text's end."""
    inside = np.concatenate(([False], ~_byte_values()[1][data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, stops, np.searchsorted(starts, offsets[1:])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, for which A-Z count as a-z, and where each text's words end; null has no words."""
    data, offsets = text_bytes(texts)
    hashes, ends, first, total = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + HASHED_BYTES, side="right")) - 1)
        own, own_ends = _hashed(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        hashes.append(own)
        ends.append(own_ends + total)
        first, total = last, total + len(own)
    return np.concatenate(hashes), np.concatenate(ends)


def _hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops, ends = word_bounds(data, offsets)
    rising, falling = power_tables(len(data))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[0][data] * rising[: len(data)], out=prefix[1:])
    return mixed((prefix[stops] - prefix[starts]) * falling[starts]), ends


def shingle_hashes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``WIDTH`` words, and the number of its text."""
    starts = np.concatenate(([0], ends[:-1]))
    lengths = ends - starts
    text = np.repeat(np.arange(len(ends)), lengths)
    total, place = np.zeros(len(words), np.uint64), np.arange(len(words))
    # A text shorter than a shingle has a single one, from its first word to its last.
    last = np.maximum(ends - WIDTH, starts)[text]
    for i in range(WIDTH):
        inside = place + i < ends[text]
        total = total * _FACTOR + np.where(inside, words[np.minimum(place + i, max(len(words) - 1, 0))] | np.uint64(1), np.uint64(0))
    chosen = place <= last
    return mixed(total[chosen]), text[chosen]


def weighted_shingles(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 32-bit values in ascending order: value, number of its text, occurrences."""
    both = np.sort((text.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(both)), bool), both[1:] != both[:-1])))
    return both[first].astype(np.uint32), (both[first] >> np.uint64(32)).astype(np.int64), np.diff(first, append=len(both))
