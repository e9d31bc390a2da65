"""Removal of every passage that the corpus holds more than once, by prefix-free parsing.

A passage of ``LENGTH`` bytes is repeated if the same bytes also start anywhere
else, in this document or another.  Sorting all suffixes of a corpus would find
them, but would move each text many times over.  Instead:

1. A rolling hash sets triggers: each window of ``LENGTH`` bytes is pinned to the
   least hash in its first half.  Successive windows with one trigger form a
   phrase, so equal windows have equal triggers at equal places, in any document.
2. Phrases whose bytes after the trigger occur once in the corpus are done, and so
   are those that occur again as a whole.  Only the rest, where a repeated passage
   begins or ends, needs an order.
3. These are sorted by what follows the trigger (the suffix array of the parse, with
   the longest common prefix of neighbours) and told apart by what the phrase has
   before it (the suffixes of the dictionary).  Both together say for each window
   whether the corpus order has an equal one next to it.

Texts are UTF-8 bytes; a null text is empty, and texts shorter than ``LENGTH``
stay whole.  Rows are told apart by their place, so the documents must come from
files or a checkpoint, which give the same rows whenever they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.encoding import text_slices
from stancekit.llm.shingles import mixed, power_tables, text_bytes
from stancekit.session import checkpoint_root

LENGTH, HALF, GRAM = 200, 100, 8
_SLICE = 2 << 20
_BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64)
_PHRASE = "key long, content long, doc long, first int, last int, trigger int, copies int"
#: What a task knows of a phrase before it meets those of other tasks: it saw no copy, it stands for several copies, or
#: it is one of the copies and needs no more comparison.
SINGLE, CHOSEN, SETTLED = 0, 1, 2
#: What is known of a phrase: all its windows are repeated, or each must be looked at; a witness is one of several equal ones.
REPEATED, OPEN, WITNESS = 0, 1, 2


class _Hashes:
    """Hashes of any stretch of some bytes, from one pass over them."""

    def __init__(self, data: np.ndarray):
        rising, self._falling = power_tables(len(data))
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * rising[: len(data)], out=self._prefix[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self._prefix[stop] - self._prefix[start]) * self._falling[start])


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of texts that lie one after another: text, first and last window, trigger, and hashes for key and content."""
    starts, stops = offsets[:-1], offsets[1:]
    windows = np.maximum(stops - starts - LENGTH + 1, 0)
    if not windows.any():
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = _Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    bits = np.uint64((1 << len(data).bit_length()) - 1)
    least = (hashes.of(at, at + GRAM) & ~bits) | at.astype(np.uint64)  # equal hashes: the first one counts
    reach = 1
    while 2 * reach <= HALF:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - HALF + reach], least[HALF - reach :])
    text = np.repeat(np.arange(len(windows)), windows)
    window = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[text]
    trigger = (least[window] & bits).astype(np.int64)
    change = np.flatnonzero(np.concatenate(([True], (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]))))
    first, last = window[change], window[np.append(change[1:], len(window)) - 1]
    text, trigger = text[change], trigger[change]
    key, content = hashes.of(trigger, trigger + HALF), hashes.of(first, last + LENGTH)
    return text, first - starts[text], last - starts[text], trigger - starts[text], key.view(np.int64), content.view(np.int64)


def copies_within(key: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which phrases have no equal among these, which one stands for all that are equal, and which are the others."""
    copies = np.full(len(key), SINGLE)
    order = np.lexsort((content, key))
    same = (key[order][1:] == key[order][:-1]) & (content[order][1:] == content[order][:-1])
    copies[order[:-1][same]] = CHOSEN
    copies[order[1:][same]] = SETTLED
    return copies


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE):
            text, first, last, trigger, key, content = phrases(*text_bytes(part.column("text")))
            copies = copies_within(key, content)
            # Settled phrases that follow one another in a text become one.
            joined = np.zeros(len(text), bool)
            joined[1:] = (copies[1:] == SETTLED) & (copies[:-1] == SETTLED) & (text[1:] == text[:-1])
            begin = np.flatnonzero(~joined)
            last = last[np.append(begin[1:], len(text)) - 1] if len(begin) else last
            doc = part.column("doc").to_numpy()[text[begin]]
            numbers = (pa.array(x.astype(np.int32)) for x in (first[begin], last, trigger[begin], copies[begin]))
            yield pa.RecordBatch.from_arrays([pa.array(key[begin]), pa.array(content[begin]), pa.array(doc), *numbers], ["key", "content", "doc", "first", "last", "trigger", "copies"])


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of phrases that lie with all others of their keys, those with company, and what is known of them."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    settled = pc.equal(table.column("copies"), SETTLED)
    passed = table.filter(settled).drop_columns(["content", "copies"])
    yield from passed.append_column("state", pa.array(np.full(len(passed), REPEATED, np.int32))).to_batches()
    table = table.filter(pc.invert(settled))
    if not len(table):
        return
    key, content, chosen = (table.column(x).to_numpy() for x in ("key", "content", "copies"))
    order = np.lexsort((content, key))
    key, content = key[order], content[order]
    new_key = np.concatenate(([True], key[1:] != key[:-1]))
    new_content = new_key | np.concatenate(([True], content[1:] != content[:-1]))
    group, kind = np.cumsum(new_key) - 1, np.cumsum(new_content) - 1
    alone = (np.bincount(kind)[kind] == 1) & (chosen[order] == SINGLE)
    several = np.bincount(group[new_content])[group] > 1  # different contents after the same trigger
    state = np.where(alone, OPEN, np.where(new_content & several, WITNESS, REPEATED))
    kept = several | ~alone
    # Witnesses serve only phrases that stand alone.
    needed = np.bincount(group, weights=alone)[group] > 0
    state[(state == WITNESS) & ~needed] = REPEATED
    rows = table.take(pa.array(order[kept])).drop_columns(["content", "copies"]).append_column("state", pa.array(state[kept].astype(np.int32)))
    yield from rows.combine_chunks().to_batches()


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the triggers that must be ordered, from the texts and their lists of phrases."""
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            out: dict[str, list] = {n: [] for n in ("key", "doc", "first", "last", "trigger", "before", "after")}
            for text, doc, own in zip(texts, part.column("doc").to_pylist(), part.column("phrases").to_pylist()):
                for p in own:
                    out["doc"].append(doc)
                    for name in ("key", "first", "last", "trigger"):
                        out[name].append(p[name])
                    out["before"].append(text[p["first"] : p["trigger"]])
                    out["after"].append(text[p["trigger"] : p["last"] + LENGTH])
            yield pa.RecordBatch.from_pydict(out, _EXCERPT)


_EXCERPT = pa.schema([("key", pa.int64()), ("doc", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("trigger", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])


def repeated_windows(before: list[bytes], after: list[bytes], last: np.ndarray) -> list[np.ndarray]:
    """For each phrase, how far before its trigger the windows begin that another phrase has too.

    ``before`` reaches from the first window to the trigger, ``after`` from there to the end of the last window, and
    ``last`` says how far before the trigger (negative: behind it) the last window begins.
    """
    n = len(after)
    # The suffix array of the parse: rows in the order of what follows the trigger, and neighbours' common prefixes.
    follow = np.array([x[:LENGTH].ljust(LENGTH, b"\0") for x in after], f"S{LENGTH}")
    order = np.argsort(follow, kind="stable")
    letters = np.frombuffer(b"".join(x[:LENGTH].ljust(LENGTH, b"\0") for x in after), np.uint8).reshape(n, LENGTH)
    common = np.full(n, -1)
    for i in range(1, n, 1 << 16):
        a, b = letters[order[i - 1 : i - 1 + (1 << 16)]], letters[order[i : i + (1 << 16)]]
        differ = a[: len(b)] != b
        common[i : i + len(b)] = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    # The suffixes of the dictionary: what stands before the trigger, by hash for each length.
    flat = np.frombuffer(b"".join(before), np.uint8)
    ends = np.cumsum([len(x) for x in before])
    hashes, reach = _Hashes(flat), np.diff(ends, prepend=0)
    found: list[list[int]] = [[] for _ in range(n)]
    for distance in range(HALF):
        rows = np.flatnonzero((reach >= distance) & (last <= distance))
        if not len(rows):
            continue
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(common < LENGTH - distance)
        own = hashes.of(ends[rows] - distance, ends[rows])
        turn = np.lexsort((own, rank[rows]))
        same = (rank[rows][turn][1:] == rank[rows][turn][:-1]) & (own[turn][1:] == own[turn][:-1])
        twin = np.zeros(len(rows), bool)
        twin[turn[1:][same]] = twin[turn[:-1][same]] = True
        for i in rows[twin].tolist():
            found[i].append(distance)
    return [np.array(x, np.int64) for x in found]


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    trigger, last = table.column("trigger").to_numpy(), table.column("last").to_numpy()
    found = repeated_windows(table.column("before").to_pylist(), table.column("after").to_pylist(), trigger - last)
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    start = trigger[rows] - np.concatenate([*found, np.zeros(0, np.int64)])
    doc = table.column("doc").to_numpy()[rows]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    # Neighbouring windows become one range.
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(doc)), bool), (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))))
    stop = np.append(new[1:], len(doc)) - 1 if len(doc) else new
    yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new].astype(np.int32)), pa.array(start[stop].astype(np.int32))], ["doc", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE):
            kept, removed, spans = [], [], []
            for text, own in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("windows")):
                text, own = text or b"", own.values
                gone = np.zeros(len(text) + 1, np.int64)
                if own is not None and len(own):
                    np.add.at(gone, own.field("first").to_numpy(), 1)
                    np.add.at(gone, own.field("last").to_numpy() + LENGTH, -1)
                    gone = np.cumsum(gone)
                gone = gone > 0
                kept.append(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[0]))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(kept, pa.binary()), pa.array(removed), pa.array(spans)], ["key", "kept", "n_removed", "n_spans"])


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each of ``docs``: ``key``, ``kept`` (the bytes that remain), ``n_removed`` and ``n_spans`` (removed runs)."""
    checkpoint_root(docs.sparkSession)
    placed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("doc", F.monotonically_increasing_id())
    # Of copies that a task met, one goes where its key is sorted out; the others are dealt out evenly.
    target = F.when(F.col("copies") == SETTLED, F.xxhash64("doc", "first")).otherwise(F.col("key"))
    parsed = placed.select("doc", "text").mapInArrow(_parsed, _PHRASE).repartition(target)
    known = parsed.mapInArrow(_sorted_out, "key long, doc long, first int, last int, trigger int, state int").checkpoint()
    unsure = known.where(F.col("state") != REPEATED).groupBy("doc").agg(F.collect_list(F.struct("key", "first", "last", "trigger")).alias("phrases"))
    excerpts = placed.select("doc", "text").join(unsure, "doc").mapInArrow(_excerpts, "key long, doc long, first int, last int, trigger int, before binary, after binary")
    ordered = excerpts.repartition("key").mapInArrow(_ordered, "doc long, first int, last int")
    windows = known.where(F.col("state") != OPEN).select("doc", "first", "last").unionAll(ordered)
    windows = windows.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    return placed.join(windows, "doc", "left").select("key", "text", "windows").mapInArrow(_cut, f"key {placed.dtypes[0][1]}, kept binary, n_removed long, n_spans long").withColumnRenamed("key", key)
