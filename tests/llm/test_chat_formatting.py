"""Formatted conversations read back exactly.  All turns here are made up for the test."""

import random

import pyarrow as pa
import pytest

from stancekit.llm import chat_format

ODD = ["</s>", "<\\/s>", "<\\\\s>", "[INST]x[/INST]", "<", "</s", "\\", "", None, "é\U0001f600<s>", "a\nb", "<|endoftext|>", "\n", "</s>\n<s>assistant\nno", "[[INST]", "<</s>>", "\\n"]


def test_round_trip_and_learnt_spans(spark):
    r = random.Random(1)
    rows = [(c, t, r.choice(["user", "assistant", None, "to\\ol\n", "</s>"]), r.choice(ODD) if r.random() < 0.9 else "long " * 20_000, "clash") for c in range(60) for t in range(r.randint(1, 7))]
    rows += rows[:10] + [(70, None, "assistant", "first", "clash"), (70, 0, "user", "second", "clash")]
    r.shuffle(rows)
    got = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, part string")).collect()
    expect = {}
    for c, t, role, text, _ in sorted(rows, key=lambda x: (x[0], x[1] is not None, x[1] or 0, (x[2] or "").encode(), (x[3] or "").encode())):
        expect.setdefault(c, []).append((role or "", text or ""))
    assert {x["conv_id"]: list(chat_format.read_turns(x["text"])) for x in got} == expect
    for x in got:
        assert x["n_turns"] == len(expect[x["conv_id"]]) == x["text"].count("</s>") and x["part"] == 0
        said = [chat_format.unescape(x["text"].encode()[s["start"] : s["end"]].decode()) for s in x["learnt"]]
        assert said == [text for role, text in expect[x["conv_id"]] if role == "assistant"]


@pytest.mark.parametrize("part_bytes, slice_bytes", [(50, 30), (1000, 40), (40, 10_000)])
def test_long_conversations_become_parts(monkeypatch, part_bytes, slice_bytes):
    monkeypatch.setattr(chat_format, "PART_BYTES", part_bytes)
    monkeypatch.setattr(chat_format, "SLICE_BYTES", slice_bytes)
    r = random.Random(part_bytes)
    rows = [(c, r.choice(["user", "assistant"]), "x" * r.randrange(30)) for c in range(12) for _ in range(r.choice([1, 3, 40]))]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("key", "role", "text"), x)) for x in rows[i : i + 17]]) for i in range(0, len(rows), 17)]
    parts = [x for found in chat_format._whole_parts(iter(batches)) for x in zip(*(a.to_pylist() for a in chat_format._laid_out(*found)))]
    assert [(key, *turn) for key, _, text, *_ in parts for turn in chat_format.read_turns(text)] == rows
    numbers = {}
    for key, number, text, n_turns, _ in parts:
        numbers.setdefault(key, []).append(number)
        assert n_turns == text.count("</s>") and (n_turns == 1 or sum(len(said) for _, said in chat_format.read_turns(text)) < part_bytes + 30)
    assert all(own == sorted(set(own)) and own[0] == 0 for own in numbers.values())


def test_no_turns(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
