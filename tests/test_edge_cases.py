"""Edge cases of casts, time zones, exports, prompts and tables; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from stancekit.functions.codes import strict_smallint
from stancekit.operators import annotations as ann
from stancekit.operators import evaluation as ev
from stancekit.operators import human_labels as hl
from stancekit.operators import labelling as lb
from stancekit.operators import notes as no
from stancekit.plans.prepare import export_sample, prepare_annotations
from stancekit.schemas import IDEOLOGY_COLUMNS
from stancekit.sources.csv import read_csv
from stancekit.sources.notes_export import write_tsv
from stancekit.sources.tables import read_table


def test_cast_refuses_a_trailing_newline(spark):
    with pytest.raises(Exception, match="not a SMALLINT"):
        spark.createDataFrame([("12\n",)], "c string").select(strict_smallint("c")).collect()
    assert spark.createDataFrame([("-12",)], "c string").select(strict_smallint("c")).first()[0] == -12


def test_months_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1709251200000,), (1709251199999,)], "createdAtMillis long")  # 2024-03-01 00:00 UTC and just before
        assert [r[0] for r in df.select(no.month_of()).collect()] == ["2024-03", "2024-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_author_estimate_is_close_for_small_months(spark):
    rows = spark.range(40 * 15).select(
        F.col("id").alias("noteId"),
        F.concat(F.lit("author"), F.col("id")).alias("noteAuthorParticipantId"),
        (F.floor(F.col("id") / 15) * 86_400_000 * 31).cast("long").alias("createdAtMillis"),
    )
    for row in no.authors_per_month(rows).collect():
        assert abs(row.authors - row.notes) <= 0.05 * row.notes


def test_nul_text_is_not_exported(spark, scratch):
    with pytest.raises(Exception, match="NUL-only"):
        write_tsv(spark.createDataFrame([("\0",)], "summary string"), scratch("tsv"))


def test_post_consensus_with_another_word_for_no_facet(spark):
    rows = [(1, *([0, 2] + [-1] * 10)), (2, *([-1] * 12))]
    df = spark.createDataFrame(rows, "post_id long, " + ", ".join(f"{c} int" for c in IDEOLOGY_COLUMNS))
    got = {r.post_id: r.partisan_lean for r in ann.post_consensus(df, no_facet_label="NOT POLITICAL").collect()}
    assert got == {1: "MIXED", 2: "NOT POLITICAL"}


def test_any_number_of_prompts_is_rendered(spark):
    prompts = spark.range(1001).select(F.col("id").alias("prompt_id"), F.lit("say {tweet}").alias("template"))
    out = lb.render_prompts(spark.createDataFrame([(1, "a$1"), (2, None)], "post_id long, tweet string"), prompts)
    assert out.count() == 2002
    assert {r.prompt for r in out.select("prompt").distinct().collect()} == {"say a$1", None}


def test_every_prediction_seen_gets_a_column(spark):
    pairs = spark.createDataFrame([("LEFT", "LEFT"), ("LEFT", "no idea")], "truth string, prediction string")
    table = ev.confusion_table(ev.pair_counts(pairs))
    assert table.first().asDict() == {"actual_label": "actually_LEFT", "predicted_LEFT": 1, "predicted_no idea": 1}


def test_labellers_have_their_own_prompts(spark):
    posts = spark.createDataFrame([(1, "made-up post")], "post_id long, tweet string")
    client = lambda: lambda prompt: "<output>left</output>" if "<output>" in prompt and "made-up post" in prompt else "RIGHT"
    assert lb.label_reasoned(posts, None, client).first().prediction == "LEFT"
    assert lb.label_direct(posts, None, client).first().llm_label == "RIGHT"


def test_exported_sample_is_repeatable_and_whole(spark, data_dir, scratch):
    prepared = prepare_annotations(read_table(spark, f"{data_dir}/sf0.01", "annotations"))
    runs = []
    for name in ("first", "second"):
        out = scratch(name)
        rows = export_sample(spark, prepared, out).select("topic", "tweet", "partisan_lean")
        short = read_csv(spark, f"{out}/sample", schema=rows.schema)
        assert rows.count() == 100
        assert rows.exceptAll(short).isEmpty() and short.exceptAll(rows).isEmpty()
        assert rows.exceptAll(prepared.select(rows.columns)).isEmpty()
        runs.append(rows)
    assert runs[0].exceptAll(runs[1]).isEmpty()


def test_cited_sites_count_nested_links_and_each_note_once(spark):
    rows = [
        (1, "a", 7, no.MISLEADING, "see https://www.Archive.org/http://news.example.com. and https://archive.org"),
        (1, "a", 7, no.MISLEADING, "see https://www.Archive.org/http://news.example.com. and https://archive.org"),
        (2, "b", 7, "NOT_MISLEADING", "HTTP://archive.org... http://localhost"),
        (3, "b", 8, "NOT_MISLEADING", None),
    ]
    notes = spark.createDataFrame(rows, "noteId long, noteAuthorParticipantId string, tweetId long, classification string, summary string")
    assert {tuple(r) for r in no.cited_sites(notes).collect()} == {("archive.org", 2, 2, 1, 0.5), ("news.example.com", 1, 1, 1, 1.0)}


def test_coder_agreement_is_kappa_over_shared_posts(spark):
    given = {"ann_1": ["LEFT", "LEFT", " right", "NEUTRAL"], "ann_2": ["left", "RIGHT", "RIGHT", "unclear"]}  # made-up judgements
    rows = [(10 * len(c) + i + 100 * k, i, c, label) for k, (c, own) in enumerate(given.items()) for i, label in enumerate(own)]
    labels = spark.createDataFrame(rows, "label_id long, post_id long, annotator string, human_label string").withColumn("labelled_at", F.current_timestamp())
    assert [tuple(r) for r in hl.coder_agreement(labels).collect()] == [("ann_1", "ann_2", 3, 2, (3 * 2 - 4) / (9 - 4))]
