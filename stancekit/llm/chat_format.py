"""Conversations as one training text each, with the spans that a model is trained on.

A turn is written as ``<s>role``, a line break, its text and ``</s>``.  Strings that steer a model, such as ``</s>`` or
``[INST]``, may stand in a text too: there a backslash follows their first character, and one more if backslashes already
do, so every text can be read back as it was.  Rows are laid out in numpy: the length of each segment gives its
place, and headers and texts are copied into one buffer that becomes the column of formatted texts.

Turns follow their number; null comes first, and equal numbers are ordered by role and text, so repeated rows stay and stand
together.  A null text or role is written as an empty one.  A conversation is written by one task, which holds a few
megabytes of it at a time: one that is longer than ``PART_BYTES`` becomes several rows, cut between turns.  Tables may be empty, and
further columns are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.llm.encoding import text_slices

#: Text of a conversation after which its next turns start a new row.
PART_BYTES = 8 << 20
#: Bytes of text laid out at once; a longer turn is laid out alone.
SLICE_BYTES = 4 << 20
OPENING, CLOSING = "<s>", "</s>"
#: What follows the first character of the strings that must not stand in a text as they are.
CONTROL = {"<": (r"/?s>", r"\|endoftext\|>"), "[": (r"/?INST\]",)}
#: The role whose texts a model is trained on.
LEARNT_ROLE = "assistant"

_ESCAPED = {first: rf"{regex.escape(first)}(\\*(?:{'|'.join(rests)}))" for first, rests in CONTROL.items()}
_UNESCAPED = [(regex.compile(rf"{regex.escape(first)}\\(\\*(?:{'|'.join(rests)}))"), rf"{first}\1") for first, rests in CONTROL.items()]


def _escape(texts: pa.Array) -> pa.Array:
    for first, pattern in _ESCAPED.items():
        texts = pc.replace_substring_regex(texts, pattern, rf"{first}\\\1")
    return texts


def unescape(text: str) -> str:
    """A text as it was before it was formatted."""
    for pattern, plain in _UNESCAPED:
        text = pattern.sub(plain, text)
    return text


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    for turn in text.split(CLOSING)[:-1]:
        role, _, said = turn[len(OPENING) :].partition("\n")
        yield regex.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(said)


def format_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The conversation's key, ``part`` (from 0), ``text``, ``n_turns`` and ``learnt``, the spans to train on as byte offsets in ``text``.

    ``turns`` needs the columns ``turn``, ``role`` and ``text``.  Rows of a conversation follow one another, in order.
    """
    rows = turns.select(F.col(conversation).alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    schema = f"`{conversation}` {rows.schema['key'].dataType.simpleString()}, part int, text string, n_turns int, learnt array<struct<start: int, end: int>>"

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_parts(batches):
            yield pa.RecordBatch.from_arrays(_laid_out(*part), names=[conversation, "part", "text", "n_turns", "learnt"])

    return rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text").mapInArrow(of_batches, schema)


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The rows in runs that end with a conversation's part, with the row at which each part starts and its number."""
    held, before = None, 0  # rows of the part that is still open, and the conversation's bytes before them
    for batch in batches:
        for piece in text_slices(batch, "text", SLICE_BYTES):
            rows = pa.Table.from_batches([piece])
            rows = (pa.concat_tables([held, rows]) if held is not None else rows).combine_chunks()
            keys = rows["key"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            new = np.diff(keys, prepend=-1) != 0
            passed = np.cumsum(pc.binary_length(rows["text"]).to_numpy(), dtype=np.int64)
            passed = np.concatenate(([0], passed[:-1])) + before
            first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
            passed -= np.where(first > 0, passed[first], 0)
            numbers = passed // PART_BYTES
            starts = np.flatnonzero(new | (np.diff(numbers, prepend=-1) != 0))
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), starts[:-1], numbers[starts[:-1]]
            held, before = rows.slice(starts[-1]), int(passed[starts[-1]])
    if held is not None:
        yield held, np.array([0]), np.array([before // PART_BYTES])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts that starts its own buffer, and each text's length."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: lengths.sum()], lengths


def _copy(out: np.ndarray, data: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> None:
    """Scatter segments that follow one another in ``data`` to their places in ``out``."""
    out[np.repeat(places - np.cumsum(lengths) + lengths, lengths) + np.arange(len(data))] = data


def _laid_out(rows: pa.Table, starts: np.ndarray, numbers: np.ndarray) -> list[pa.Array]:
    roles, texts = rows["role"].combine_chunks(), _escape(rows["text"].combine_chunks())
    named = roles.dictionary_encode()
    one_line = pc.replace_substring(pc.replace_substring(named.dictionary, "\\", "\\\\"), "\n", "\\n")
    headers = pc.binary_join_element_wise(OPENING, _escape(one_line), "\n", "").take(named.indices)
    (header_bytes, in_header), (text_bytes, in_text) = _bytes_of(headers), _bytes_of(texts)
    closing = np.frombuffer(CLOSING.encode(), np.uint8)
    ends = np.cumsum(in_header + in_text + len(closing))
    buffer = pa.allocate_buffer(int(ends[-1]))
    out = np.frombuffer(buffer, np.uint8)
    at_text = ends - len(closing) - in_text
    _copy(out, header_bytes, in_header, at_text - in_header)
    _copy(out, text_bytes, in_text, at_text)
    out[(ends - len(closing))[:, None] + np.arange(len(closing))] = closing

    offsets = np.append(np.concatenate(([0], ends))[starts], ends[-1]).astype(np.int32)
    part = np.repeat(np.arange(len(starts)), np.diff(starts, append=rows.num_rows))
    learnt = np.flatnonzero(pc.equal(roles, LEARNT_ROLE).to_numpy(zero_copy_only=False))
    from_ = (at_text - offsets[part])[learnt]
    spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (from_, from_ + in_text[learnt])], names=["start", "end"])
    return [
        rows["key"].combine_chunks().take(pa.array(starts)),
        pa.array(numbers.astype(np.int32)),
        pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), buffer),
        pa.array(np.bincount(part, minlength=len(starts)).astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(part[learnt], np.arange(len(starts) + 1)).astype(np.int32)), spans),
    ]
