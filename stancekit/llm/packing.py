"""Packing tokenised documents into as few training sequences as possible.

``token_pieces`` encodes whole texts and cuts only what is longer than a
sequence.  ``pack`` then deals the pieces out to groups of bounded size.  Each
group starts with best fit and improves it by local search: documents are moved
or exchanged, one for one or two for one, out of the emptiest sequence into
underfull ones, which raises the sum of squared fills until it is empty.  The
emptiest sequences of all groups are then opened again and packed together, in
fewer groups each time, until one group has seen the last of them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.bounded import free_name
from stancekit.llm.encoding import encoder, text_slices
from stancekit.llm.worker_memory import keep_only
from stancekit.session import work_dir

#: Bytes of text encoded at once; what a task holds meanwhile is some 20 times as much.
SLICE_BYTES = 2 << 20
#: Sequences that one group fills, so what one task holds is bounded.
GROUP_SEQUENCES = 8192
#: The share of a group's sequences, emptiest first, that is packed again with those of other groups.
REOPENED = 0.125
#: Of a sequence with more documents, only so many are tried in pairs.
PAIRED = 24
#: How many sequences in a row may resist being emptied before the search ends.
PATIENCE = 8


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids of each of ``docs``, each text (null: empty) followed by ``end_id``.

    Columns: ``key``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_only(encoder)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, ends = encoder(tokenizer).encode(part.column("text"))
                lengths = np.diff(ends, prepend=0) + 1
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                first = (ends - lengths + 1)[row] + start
                last = np.minimum(first + length, ends[row])
                flat = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                own = [bytes(flat[4 * a : 4 * b]) + end * (b - a < n) for a, b, n in zip(first.tolist(), last.tolist(), length.tolist())]
                keys = part.column("key").take(pa.array(row))
                yield pa.RecordBatch.from_arrays([keys, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(own, pa.binary())], [key, "piece", "start", "length", "ids"])

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(rows, f"`{key}` {chosen.dtypes[0][1]}, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Documents, longest first, each into the fullest sequence that has room; returns their numbers by sequence."""
    found, by_room, rooms = [], [[] for _ in range(capacity + 1)], 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[i]
        enough = rooms >> length  # bit k: some sequence has room for exactly length + k
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, []
            found.append(own)
        own.append(i)
        by_room[room - length].append(own)
        rooms |= 1 << (room - length)
    return found


def _choices(own: list[int], lengths: list[int]) -> tuple[list[tuple], list[tuple]]:
    """Single documents and pairs of a sequence, each with its length, shortest first."""
    ones = sorted((lengths[i], (i,)) for i in own)
    return ones, sorted((a + b, i + j) for (a, i), (b, j) in combinations(ones[-PAIRED:], 2))


def _exchange(room: int, giver: tuple, taker: tuple) -> tuple[int, tuple, tuple]:
    """The exchange that fills most of ``room``: how much, what the giver gives and what it gets back."""
    best = (0, (), ())
    for size, back in [(0, ()), *taker[0], *taker[1]]:
        for offers in giver[: 2 if len(back) == 1 else 1]:  # two for one either way
            at = bisect_right(offers, room + size, key=lambda x: x[0])
            if at and offers[at - 1][0] - size > best[0]:
                best = (offers[at - 1][0] - size, offers[at - 1][1], back)
        if best[0] == room:
            break
    return best


def improve(sequences: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty one sequence after another into the room of the others, as far as exchanges allow."""
    least = -(-sum(lengths) // capacity)
    filled = {k: sum(lengths[i] for i in own) for k, own in enumerate(sequences)}
    stuck: set[int] = set()
    while len(filled) > max(least, 1) and len(stuck) < PATIENCE:
        source = min((k for k in filled if k not in stuck), key=filled.get, default=None)
        if source is None:
            break
        moved, giver = False, _choices(sequences[source], lengths)
        for k in sorted((k for k, fill in filled.items() if fill < capacity and k != source), key=filled.get, reverse=True):
            gain, given, back = _exchange(capacity - filled[k], giver, _choices(sequences[k], lengths))
            if not gain:
                continue
            sequences[k] = [i for i in sequences[k] if i not in back] + list(given)
            sequences[source] = [i for i in sequences[source] if i not in given] + list(back)
            filled[k] += gain
            filled[source] -= gain
            moved, giver = True, _choices(sequences[source], lengths)
            if not filled[source]:
                break
        if not filled[source]:
            del filled[source]
            sequences[source], empty = [], sequences[source]
            if empty:  # documents without length need no room
                sequences[next(iter(filled))] += empty
            stuck.clear()
        elif not moved:
            stuck.add(source)
    return [own for own in sequences if own]


def _packed(capacity: int, turn: int):
    def rows(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        lengths = table.column("length").to_pylist()
        if max(lengths) > capacity:
            raise ValueError(f"a document of {max(lengths)} does not fit a sequence of {capacity}")
        sequences = improve(best_fit(lengths, capacity), lengths, capacity)
        sequences.sort(key=lambda own: sum(lengths[i] for i in own))
        item = table.column("item").to_numpy()
        order = np.fromiter((i for own in sequences for i in own), np.int64, len(lengths))
        number = np.repeat(np.arange(len(sequences)), [len(own) for own in sequences])
        size = np.array(lengths, np.int64)[order]
        before = np.cumsum(size) - size
        offset = before - before[np.searchsorted(number, number)]
        group = table.column("part")[0].as_py()
        sequence = (turn << 56) + (group << 24) + number
        return pa.table({"item": item[order], "length": size, "sequence_id": sequence, "offset": offset, "emptiest": number < REOPENED * len(sequences)})

    return rows


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence, in place of columns of these names.

    A null ``length`` counts as 0; one over ``capacity`` fails.  Rows that are equal are packed separately.
    """
    path = work_dir(pieces.sparkSession, "packing")
    kept = pieces.drop("sequence_id", "offset")
    number = free_name(kept, "item_number")
    # Written once, so that each row keeps its number even if tasks are repeated.
    kept.withColumn(number, F.monotonically_increasing_id()).write.parquet(f"{path}/pieces")
    kept = pieces.sparkSession.read.parquet(f"{path}/pieces")
    waiting = kept.select(F.col(number).alias("item"), F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length"))
    turn, settled = 0, []
    while True:
        total = waiting.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
        groups = max(1, -(-total // (GROUP_SEQUENCES * capacity)))
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(groups)))
        placed = dealt.groupBy("part").applyInArrow(_packed(capacity, turn), "item long, length long, sequence_id long, offset long, emptiest boolean").checkpoint()
        if groups == 1:
            settled.append(placed)
            break
        settled.append(placed.where("not emptiest"))
        waiting, turn = placed.where("emptiest").select("item", "length"), turn + 1
    places = settled[0]
    for more in settled[1:]:
        places = places.unionAll(more)
    places = places.select(F.col("item").alias(number), "sequence_id", "offset")
    return kept.join(places, number).drop(number)
