"""Aligned tokens against a plain alignment of each text."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stancekit.llm import alignment
from stancekit.llm.encoding import tokenizer_path

TEXTS = [
    "Hello world, this is a test.", "", None, " leading and trailing ", "two  spaces\n\nand lines\ttabs", "naïve café – 東京 \U0001f600\U0001f600 ok",
    "<|endoftext|> and </s> are <unk> plain text", "a\x00b", "holds ▁ itself", "x", "Hello world, this is a test.", "a" * 3000 + " " + "ab" * 700,
    "0123456789" * 40 + "́́", "word " * 4000,
]


def plainly_aligned(text):
    """Groups of ids of both tokenizers between common ends, or None where the tokens don't give the text back."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    if not text:
        return None
    encoded = a.encode(" " + text, add_special_tokens=False)
    # Byte-level tokens write each byte as one character.
    tokens_a = [(i, len(a.id_to_token(i))) for i in encoded.ids]
    tokens_b = [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)]
    given_back = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i, _ in tokens_b)
    if given_back != (" " + text).encode():
        return None
    ends = [{sum(n for _, n in side[: k + 1]) for k in range(len(side))} if len(side) < 50 else _ends(side) for side in (tokens_a, tokens_b)]
    groups, sides = [([], []) for _ in ends[0] & ends[1]], (tokens_a, tokens_b)
    common = sorted(ends[0] & ends[1])
    for which, side in enumerate(sides):
        at, group = 0, 0
        for i, n in side:
            at += n
            groups[group][which].append(i)
            group += at == common[group]
    return groups


def _ends(side):
    at, found = 0, set()
    for _, n in side:
        at += n
        found.add(at)
    return found


@pytest.fixture(scope="module")
def aligned(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)] + [(None, "Hello world", "clash", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, row int").repartition(3)
    return alignment.align(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def test_groups_and_pairs_equal_a_plain_alignment(aligned):
    rows = {r["doc_id"]: r for r in aligned.collect()}
    assert len(rows) == len(TEXTS) + 1 and len({r["row"] for r in rows.values()}) == len(rows)
    for i, text in enumerate(TEXTS):
        row, groups = rows[i], plainly_aligned(text) or []
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), text
        links = Counter((a, b) for in_a, in_b in groups for a in in_a for b in in_b)
        assert {(p["a"], p["b"]): p["links"] for p in row["pairs"]} == links
        counts = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values())
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == counts
    assert rows[8]["n_a"] == 0 and rows[3]["n_a"] > 0  # a text with the space's own sign isn't given back


def test_link_counts(spark, aligned, scratch):
    path = scratch("links")
    alignment.as_links(aligned).write.parquet(path)
    links = spark.read.parquet(path)
    rows = {r["row"]: r for r in aligned.collect()}
    in_documents = Counter((p["a"], p["b"]) for r in rows.values() for p in r["pairs"])
    best = {}
    for (a, _), n in in_documents.items():
        best[a] = max(best.get(a, 0), n)
    found = {r["row"]: (r["n_best"], r["count_sum"]) for r in alignment.link_counts(links, alignment.pair_counts(links)).collect()}
    for number, r in rows.items():
        each = [(p["links"], in_documents[p["a"], p["b"]], best[p["a"]]) for p in r["pairs"]]
        expect = sum(n for n, docs, most in each if docs == most), sum(n * docs for n, docs, _ in each)
        assert found.get(number, (0, 0)) == expect
    assert links.where("document is not null").count() == len(rows)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(none, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).count() == 0
