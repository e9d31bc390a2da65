"""Aligning the tokens that two tokenizers give the same text, by the bytes that they cover.

For each document, a token on either side belongs with the token of the other side that covers its first byte; both
directions together give all overlaps.  Where two overlapping tokens end at the same byte, a group of tokens is complete on
both sides.  Documents are aligned batch by batch with one sorted merge for each direction.

Texts that are null or empty, and texts that a tokenizer doesn't give back byte for byte, have no tokens.  Repeated rows are
aligned each for itself, tables may be empty, and columns besides the key and the text are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancekit.llm.bounded import broadcast_if_small
from stancekit.llm.encoding import _BYTE_CHARACTERS, Encoder, text_slices
from stancekit.llm.worker_memory import keep_only, remembered

#: Bytes of text aligned at once; a longer text is aligned alone.
SLICE_BYTES = 1 << 20
#: Words whose ids a worker remembers for each tokenizer.
CACHED_WORDS = 250_000
#: Groups with more links than this are counted by their different ids, one by one.
PLAIN_LINKS = 256
#: Id pairs, of some 40 bytes each, that may be sent to every executor; beyond that they are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

ALIGNED = (
    "row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "pairs array<struct<a: int, b: int, links: bigint>>"
)


class _Side(Encoder):
    """Encodes texts that begin with a space, special strings inside them as plain text, and knows the bytes of each token."""

    def __init__(self, path: str):
        super().__init__(path, CACHED_WORDS)
        if self._piece:
            # Pieces never reach across single spaces, and the tokenizer itself puts a space before each text.
            self._by_word, self._special = True, []
            self._lone_space = np.array([self._tokenizer.piece_to_id("▁")], "<u4").tobytes()
            named = (self._tokenizer.id_to_piece(i) for i in range(self.vocabulary))
            tokens = [bytes([int(p[3:-1], 16)]) if self._tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(named)]
        else:
            self._tokenizer.encode_special_tokens = True
            byte_of = {chr(c): bytes([b]) for b, c in _BYTE_CHARACTERS.items()}
            in_bytes = lambda token: b"".join(byte_of.get(c) or c.encode("latin-1", "replace") for c in token)
            tokens = [in_bytes(self._tokenizer.id_to_token(i) or "") for i in range(self.vocabulary)]
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _whole(self, texts: list[str]) -> list[bytes]:
        if not self._piece:
            return super()._whole(texts)
        ids = super()._whole([t[1:] for t in texts])
        return [self._lone_space if t == " " else own for t, own in zip(texts, ids)]

    def _of_pieces(self, words: list[str]) -> Iterator[bytes]:
        return iter(self._whole(words)) if self._piece else super()._of_pieces(words)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens one after another."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self._bytes[np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ids) else 0)]


@remembered(maxsize=2)
def _side(path: str) -> _Side:
    return _Side(path)


def align(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of each document with ``row`` (a number of its own) and its tokens aligned.

    ``groups`` lists the groups of tokens as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the second.  A link is a
    token of either side in the same group; ``pairs`` counts the document's links by their ids.  Both tokenizers see the text with a
    space before it, which sentencepiece adds by itself.
    """
    schema = ", ".join([f"`{key}` {docs.schema[key].dataType.simpleString()}", ALIGNED])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_only(_side)
        sides, row = (_side(tokenizer_a), _side(tokenizer_b)), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                columns = {"key": part.column("key"), "row": rows, **_aligned(part.column("text"), *sides)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=[key, *list(columns)[1:]])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(of_batches, schema)


def _encoded(texts: pa.Array, *sides: _Side) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and their document for each side, without texts that are empty or not given back byte for byte."""
    spaced = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
    sizes = pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(pa.concat_arrays([spaced]).buffers()[2] or b"", np.uint8)[: sizes.sum()]
    sound, found = sizes > 1, []
    for side in sides:
        ids, ends = side.encode(spaced)
        document = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        sound &= np.bincount(document, side.lengths[ids], len(texts)).astype(np.int64) == sizes
        found.append((ids, document))
    for side, (ids, document) in zip(sides, found):
        whole = sound.copy()
        same = side.joined(ids[whole[document]]) == data[np.repeat(whole, sizes)]
        if not same.all():
            sound[np.repeat(np.flatnonzero(whole), sizes[whole])[~same]] = False
    return [(ids[sound[document]].astype(np.int64), document[sound[document]]) for ids, document in found]


def _aligned(texts: pa.Array, a: _Side, b: _Side) -> dict[str, pa.Array]:
    (ids_a, doc_a), (ids_b, doc_b) = _encoded(texts, a, b)
    end_a, end_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    tokens_a = pd.DataFrame({"start": end_a - a.lengths[ids_a], "document": doc_a, "a": np.arange(len(ids_a))})
    tokens_b = pd.DataFrame({"start": end_b - b.lengths[ids_b], "document": doc_b, "b": np.arange(len(ids_b))})
    # The token of the other side that covers each token's first byte; starts run on over the documents of a batch.
    over_a = pd.merge_asof(tokens_a, tokens_b, on="start", by="document")["b"].to_numpy(np.int64)
    over_b = pd.merge_asof(tokens_b, tokens_a, on="start", by="document")["a"].to_numpy(np.int64)
    # Of two overlapping tokens that end together, the one that starts later is covered by the other.
    last_a, last_b = end_a == end_b[over_a], end_b == end_a[over_b]
    met_a, met_b = over_b[last_b], over_a[last_a]
    last_a[met_a], last_b[met_b] = True, True
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    n_groups = int(last_a.sum())
    in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    doc_of_group = doc_a[last_a]
    count = lambda documents, weights=None: pa.array(np.bincount(documents, weights, len(texts)).astype(np.int64))
    return {
        "n_a": count(doc_a),
        "n_b": count(doc_b),
        "n_groups": count(doc_of_group),
        "n_links": count(doc_of_group, in_a * in_b),
        "groups": _written(len(texts), (ids_a, doc_a, last_a, group_a, in_a), (ids_b, doc_b, last_b, group_b, in_b)),
        "pairs": _pairs(len(texts), ids_a, ids_b, in_a, in_b, doc_of_group),
    }


def _written(n_texts: int, a: tuple, b: tuple) -> pa.Array:
    """All groups of each text as decimal ids."""
    (ids_a, doc_a, last_a, group_a, in_a), (ids_b, doc_b, last_b, group_b, in_b) = a, b
    n, width = len(ids_a) + len(ids_b), len(str(max(ids_a.max(initial=0), ids_b.max(initial=0))))
    ids, mark, document = np.empty(n, np.int64), np.empty(n, np.uint8), np.empty(n, np.int64)
    at_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
    at_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
    for at, own, doc, last, end in ((at_a, ids_a, doc_a, last_a, b"|"), (at_b, ids_b, doc_b, last_b, b";")):
        ids[at], document[at], mark[at] = own, doc, np.where(last, end[0], ord(","))
    table, used = _decimals(width)
    cells, kept = np.empty((n, width + 1), np.uint8), np.empty((n, width + 1), bool)
    cells[:, :width], cells[:, width] = table[ids], mark
    kept[:, :width] = used[ids]
    kept[:, width] = np.diff(document, append=-1) == 0  # nothing follows the last id of a text
    lengths = np.bincount(document, kept.sum(axis=1), n_texts).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return pa.LargeStringArray.from_buffers(n_texts, pa.py_buffer(ends), pa.py_buffer(cells[kept])).cast(pa.string())


@lru_cache(maxsize=4)
def _decimals(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all numbers of up to ``width`` digits, and which of them are digits."""
    numbers = np.arange(10**width)
    table = np.stack([numbers // 10**p % 10 for p in reversed(range(width))], axis=1).astype(np.uint8) + ord("0")
    first = np.stack([numbers >= 10**p for p in reversed(range(width))], axis=1)
    first[:, -1] = True
    return table, first


def _pairs(n_texts: int, ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, doc_of_group: np.ndarray) -> pa.Array:
    """The id pairs linked in each text, with their number of links."""
    start_a, start_b, links = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b, in_a * in_b
    size_a, size_b = ids_a.max(initial=0) + 1, ids_b.max(initial=0) + 1
    coded = lambda document, a, b: (document * size_a + a) * size_b + b
    plain = np.flatnonzero(links <= PLAIN_LINKS)
    group = np.repeat(plain, links[plain])
    place = np.arange(len(group)) - np.repeat(np.cumsum(links[plain]) - links[plain], links[plain])
    codes = np.sort(coded(doc_of_group[group], ids_a[start_a[group] + place // in_b[group]], ids_b[start_b[group] + place % in_b[group]]))
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    codes, numbers = codes[first], np.diff(first, append=len(codes))
    large = [(codes, numbers)]
    for g in np.flatnonzero(links > PLAIN_LINKS):
        own_a, times_a = np.unique(ids_a[start_a[g] : start_a[g] + in_a[g]], return_counts=True)
        own_b, times_b = np.unique(ids_b[start_b[g] : start_b[g] + in_b[g]], return_counts=True)
        large.append((coded(doc_of_group[g], own_a[:, None], own_b).ravel(), np.outer(times_a, times_b).ravel()))
    if len(large) > 1:
        codes, which = np.unique(np.concatenate([c for c, _ in large]), return_inverse=True)
        numbers = np.zeros(len(codes), np.int64)
        np.add.at(numbers, which, np.concatenate([n for _, n in large]))
    rest, b = np.divmod(codes, size_b)
    document, a = np.divmod(rest, size_a)
    fields = {"a": pa.array(a.astype(np.int32)), "b": pa.array(b.astype(np.int32)), "links": pa.array(numbers.astype(np.int64))}
    offsets = np.searchsorted(document, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))


def as_links(aligned: DataFrame) -> DataFrame:
    """One row for each id pair of each document: ``row, a, b, links``, and ``document`` with all other columns on one row each.

    Long lists read back from files take much memory; these rows don't.
    """
    others = F.struct(*[f"`{c}`" for c in aligned.columns if c not in ("row", "pairs")])
    rows = aligned.select("row", others.alias("document"), F.posexplode_outer("pairs").alias("place", "pair"))
    return rows.select("row", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("document")).alias("document"), "pair.a", "pair.b", "pair.links")


def pair_counts(links: DataFrame) -> DataFrame:
    """``a, b, documents, best``: in how many documents each id pair is linked, and whether no other pair of its ``a`` is in more.

    An ``a`` has at most as many rows as the other tokenizer has ids.
    """
    counted = links.where("links is not null").groupBy("a", "b").agg(F.count("*").alias("documents"))
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def link_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row``: ``n_best`` links whose pair is the best of its ``a``, and ``count_sum``, the documents of each link's pair summed.

    Both tables should come from files.  The counts are sent to all executors unless they are too many.
    """
    known = links.select("row", "a", "b", "links").join(broadcast_if_small(counts, BROADCAST_PAIRS), ["a", "b"])
    best = F.sum(F.when(F.col("best"), F.col("links")).otherwise(0))
    return known.groupBy("row").agg(best.alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
