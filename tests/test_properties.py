"""Operators checked against brute-force Python versions on generated rows."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stancekit.operators import annotations as ann
from stancekit.operators import labelling as lb
from stancekit.operators import replies as rp
from stancekit.schemas import ANNOTATIONS, REPLIES

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

code = st.one_of(st.none(), st.sampled_from([-1, 0, 1, 2, 3, 7, 9]))
rows = st.lists(st.lists(code, min_size=12, max_size=12), min_size=1, max_size=40)


def lean_of(codes, no_facet="MIXED"):
    annotated = [c for c in codes if c is not None and c != -1]
    if not annotated:
        return no_facet
    for value, label in [(0, "LEFT"), (1, "CENTER"), (2, "RIGHT")]:
        if all(c == value for c in annotated):
            return label
    return "MIXED"


def half_even(x):
    return round(x + 0.0, 2)


@SETTINGS
@given(rows)
def test_consensus_and_shares_match_python(spark, codes):
    data = [(i, "t", "x", *c, *([None] * 17)) for i, c in enumerate(codes)]
    df = ann.facet_shares(ann.facet_coverage(ann.facet_counts(ann.consensus_label(spark.createDataFrame(data, ANNOTATIONS)))))
    for r in df.collect():
        c = codes[r["post_id"]]
        n = sum(1 for x in c if x is not None and x != -1)
        counts = [sum(1 for x in c if x == v) for v in (0, 1, 2)]
        assert r["partisan_lean"] == lean_of(c)
        assert [r["num_left"], r["num_center"], r["num_right"]] == counts
        assert r["num_non_null"] == n
        expect = [half_even(k / n) if n else 0.0 for k in counts]
        assert [r["pct_left"], r["pct_center"], r["pct_right"]] == expect


replies_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("abLEFTright <>/outputOUTPUT\n\t \x85\x1c.")), max_size=30),
)


def extract_python(reply):
    text = reply or ""
    m = re.search(r"<output>(.*?)</output>", text, re.IGNORECASE | re.DOTALL)
    body = m.group(1) if m else text
    return body.strip().upper()


@SETTINGS
@given(st.lists(replies_text, min_size=1, max_size=40))
def test_extraction_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, reply string")
    for r in lb.extract_answers(df).collect():
        assert r["prediction"] == extract_python(texts[r["i"]])


T0 = dt.datetime(2024, 5, 1)
call = st.tuples(
    st.integers(0, 3),
    st.integers(1, 2),
    st.integers(1, 3),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
)


@SETTINGS
@given(st.lists(call, min_size=1, max_size=50))
def test_current_replies_match_python(spark, calls):
    data = [
        (rid, post, prompt, "m", attempt, T0, None if recv is None else T0 + dt.timedelta(seconds=recv), reply, None)
        for rid, (post, prompt, attempt, recv, reply) in enumerate(calls)
    ]
    got = {(r["post_id"], r["prompt_id"]): r["reply_id"] for r in rp.current_replies(spark.createDataFrame(data, REPLIES)).collect()}
    expect = {}
    for row in data:
        if row[7] is None:
            continue
        key = (row[1], row[2])
        rank = (row[4], row[6] is not None, row[6] or T0, row[0])
        if key not in expect or rank > expect[key][0]:
            expect[key] = (rank, row[0])
    assert got == {k: v[1] for k, v in expect.items()}
