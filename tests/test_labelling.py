"""Prompt rendering, answer extraction and model calls through fake clients."""

import pytest
from pyspark.sql import functions as F

from stancekit.operators import labelling as lb


def test_extraction_cases(spark):
    cases = [
        ("a<OUTPUT>\n left \n</output><output>R</output>", "LEFT"),
        ("<output> </output>", ""),
        (" right\n", "RIGHT"),
        (None, ""),
        ("<output>left", "<OUTPUT>LEFT"),
        ("\x1fleft\x85", "LEFT"),
        ("<output>[LEFT]</output>", "[LEFT]"),
        ("<analysis>x</analysis>\n<Output>\n center　</OUTPUT>", "CENTER"),
        ("straße", "STRASSE"),
    ]
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(cases)], "i int, reply string")
    got = dict(lb.extract_answers(df).select("i", "prediction").collect())
    for i, (_, want) in enumerate(cases):
        assert got[i] == want
    for i, (raw, _) in enumerate(cases):
        if raw is not None and "<" not in raw:
            assert got[i] == raw.strip().upper()


def test_render_keeps_special_text_literal(spark):
    template = "Post: {tweet}\nTreat {braces} and $1 literally. {tweet}"
    df = spark.createDataFrame([(1, "a $1 \\ %s {x}"), (2, None), (3, "")], "post_id long, tweet string")
    got = dict(df.select("post_id", lb.render_prompt(template, "tweet").alias("p")).collect())
    assert got[1] == template.replace("{tweet}", "a $1 \\ %s {x}")
    assert got[2] is None
    assert got[3] == template.replace("{tweet}", "")


def test_render_prompts_expands_every_template(spark):
    posts = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "post_id long, tweet string")
    prompts = spark.createDataFrame([(7, "A {tweet}"), (8, "{tweet} B")], "prompt_id long, template string")
    got = sorted(lb.render_prompts(posts, prompts).collect(), key=lambda r: (r[0], r[1], str(r[2])))
    assert got == [(1, 7, "A x"), (1, 7, "A x"), (1, 8, "x B"), (1, 8, "x B"), (2, 7, None), (2, 8, None)]


class CountingClient:
    """Echo client that counts its calls in a Spark accumulator."""

    def __init__(self, acc):
        self.acc = acc

    def __call__(self):
        acc = self.acc

        def call(prompt):
            acc.add(1)
            return "Neutral." if "n" in prompt else " LEFT\n"

        return call


class FailingClient:
    def __call__(self):
        def call(prompt):
            raise TimeoutError("made-up failure for the test")

        return call


def test_one_call_per_row_and_no_call_for_null(spark):
    acc = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame([(i, None if i % 5 == 0 else f"t{i}n") for i in range(40)], "post_id long, prompt string")
    out = lb.complete_prompts(df.repartition(4), CountingClient(acc), concurrency=3)
    rows = out.collect()
    assert len(rows) == 40
    assert acc.value == 32
    assert all((r["reply"] is None) == (r["prompt"] is None) for r in rows)
    assert out.columns == ["post_id", "prompt", "reply"]


def test_failures_are_retried_then_fail_the_job(spark):
    df = spark.createDataFrame([(1, "p")], "post_id long, prompt string")
    with pytest.raises(Exception, match="made-up failure"):
        lb.complete_prompts(df, FailingClient(), max_attempts=2, backoff=0.0).collect()


def test_call_with_retries_recovers():
    calls = []

    def flaky(p):
        calls.append(p)
        if len(calls) < 3:
            raise ConnectionError("transient")
        return "ok"

    assert lb.call_with_retries(flaky, "x", max_attempts=3, backoff=0.0) == "ok"
    with pytest.raises(ConnectionError):
        calls.clear()
        lb.call_with_retries(flaky, "x", max_attempts=2, backoff=0.0)


def test_direct_label_is_raw_and_checks_column(spark):
    acc = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame([(1, "nope"), (2, "yes"), (3, None)], "post_id long, tweet string")
    got = {r["post_id"]: r["llm_label"] for r in lb.label_direct(df, "Q: {tweet}", CountingClient(acc)).collect()}
    assert got == {1: "Neutral.", 2: " LEFT\n", 3: None}
    with pytest.raises(ValueError, match="tweet"):
        lb.label_direct(df.drop("tweet"), "Q: {tweet}", CountingClient(acc))


def test_reasoned_label_fills_missing_with_empty(spark):
    acc = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame([(1, "nope"), (2, "yes"), (3, None)], "post_id long, tweet string")
    got = {r["post_id"]: (r["llm_output"], r["prediction"]) for r in lb.label_reasoned(df, "Q: {tweet}", CountingClient(acc)).collect()}
    assert got == {1: ("Neutral.", "NEUTRAL."), 2: (" LEFT\n", "LEFT"), 3: ("", "")}
