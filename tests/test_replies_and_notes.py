"""Current replies, merges, human labels and notes metrics on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stancekit.operators import human_labels as hl
from stancekit.operators import notes as nt
from stancekit.operators import replies as rp
from stancekit.schemas import HUMAN_LABELS, NOTES, REPLIES

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _reply(reply_id, post, prompt, attempt, received, reply, model="m"):
    recv = None if received is None else T0 + dt.timedelta(seconds=received)
    return (reply_id, post, prompt, model, attempt, T0, recv, reply, None if reply else "timeout")


def test_current_reply_order(spark):
    rows = [
        _reply(1, 10, 1, 1, 5, "first"),
        _reply(2, 10, 1, 2, None, "retry, time lost"),
        _reply(3, 10, 1, 2, 3, "retry"),
        _reply(3, 10, 1, 2, 3, "retry"),
        _reply(4, 11, 1, 1, 1, None),
        _reply(5, 12, 1, 1, 1, "a"),
        _reply(6, 12, 1, 1, 1, "b"),
    ]
    got = {(r["post_id"], r["prompt_id"]): r["reply_id"] for r in rp.current_replies(spark.createDataFrame(rows, REPLIES)).collect()}
    assert got == {(10, 1): 3, (12, 1): 6}


def test_merge_is_idempotent_and_order_free(spark):
    rows = [_reply(i, i % 4, 1 + i % 2, 1 + i % 3, i % 5 if i % 7 else None, None if i % 6 == 0 else f"r{i}") for i in range(60)]
    df = spark.createDataFrame(rows, REPLIES)
    whole = sorted(rp.current_replies(df).collect())
    a, b = df.where("reply_id < 30"), df.where("reply_id >= 30")
    once = rp.merge_replies(rp.current_replies(a), b)
    assert sorted(once.collect()) == whole
    assert sorted(rp.merge_replies(once, b).collect()) == whole
    assert sorted(rp.merge_replies(rp.current_replies(b), a).collect()) == whole


def test_call_summary(spark):
    rows = [_reply(1, 1, 1, 1, 1, None), _reply(2, 1, 1, 2, 2, "x"), _reply(2, 1, 1, 2, 2, "x"), _reply(3, 2, 1, 1, 1, "y")]
    r = rp.reply_call_summary(spark.createDataFrame(rows, REPLIES)).first()
    assert (r["calls"], r["failed"], r["retries"], r["duplicate_rows"], r["posts_answered"]) == (3, 1, 1, 1, 2)


def test_call_summary_matches_brute_force(spark):
    # Prompt 1 has rows from two models and a post answered under both; prompt 2 only failures.
    rows = [
        _reply(1, 1, 1, 1, 1, "x", model="a"),
        _reply(2, 1, 1, 2, 1, "y", model="b"),
        _reply(2, 1, 1, 2, 1, "y", model="b"),
        _reply(3, 2, 1, 1, None, None, model="a"),
        _reply(4, 3, 1, 1, 1, "z", model="a"),
        _reply(5, 3, 2, 1, None, None, model="c"),
        _reply(5, 3, 2, 1, None, None, model="c"),
    ]
    got = {r["prompt_id"]: tuple(r)[1:] for r in rp.reply_call_summary(spark.createDataFrame(rows, REPLIES)).collect()}
    expected = {}
    for prompt in {r[2] for r in rows}:
        mine = [r for r in rows if r[2] == prompt]
        calls = {r[0]: r for r in mine}
        expected[prompt] = (
            max(r[3] for r in mine),
            len(calls),
            sum(1 for r in calls.values() if r[7] is None),
            sum(1 for r in calls.values() if r[4] > 1),
            len(mine) - len(calls),
            len({r[1] for r in mine if r[7] is not None}),
        )
    assert got == expected


def test_latency_quantiles_within_rank_error(spark):
    rows = [_reply(i, i, 1, 1, (i * 37) % 1000 + 1, "x") for i in range(2000)]
    r = rp.latency_quantiles(spark.createDataFrame(rows, REPLIES)).first()
    lat = sorted(float((i * 37) % 1000 + 1) for i in range(2000))
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        lo, hi = lat[max(0, int((q - 0.01) * len(lat)) - 1)], lat[min(len(lat) - 1, int((q + 0.01) * len(lat)))]
        assert lo <= r[name] <= hi
    assert r["calls"] == 2000


def test_latest_per_coder_merge(spark):
    t = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, 10, "a", "LEFT", t(1)), (2, 10, "a", "RIGHT", t(5)), (3, 10, "a", "Neutral.", t(5)), (3, 10, "a", "Neutral.", t(5)), (4, 10, "b", None, t(2))]
    df = spark.createDataFrame(rows, HUMAN_LABELS)
    whole = sorted(hl.latest_per_coder(df).collect())
    assert [(r["annotator"], r["label_id"]) for r in whole] == [("a", 3), ("b", 4)]
    early = hl.latest_per_coder(df.where(F.col("labelled_at") < t(3)))
    late = df.where(F.col("labelled_at") >= t(3))
    merged = hl.latest_per_coder(late, early)
    assert sorted(merged.collect()) == whole
    assert sorted(hl.latest_per_coder(late, merged).collect()) == whole


def test_normalise_and_conflicts(spark):
    rows = [(1, 10, "a", " left\n", T0), (2, 10, "a", "Neutral.", T0), (3, 10, "b", "LEFT", T0), (4, 11, "a", None, T0), (5, 11, "b", "RIGHT", T0)]
    df = spark.createDataFrame(rows, HUMAN_LABELS)
    got = {r["label_id"]: (r["label"], r["valid"]) for r in hl.normalise_labels(df).collect()}
    assert got == {1: ("LEFT", True), 2: (None, False), 3: ("LEFT", True), 4: (None, False), 5: ("RIGHT", True)}
    conflicts = hl.label_conflicts(df).collect()
    assert [(r["post_id"], r["judgements"], r["labels"]) for r in conflicts] == [(10, 3, [" left\n", "LEFT", "Neutral."])]


def _note(note_id, author, millis, tweet, cls, flags):
    return (note_id, author, millis, tweet, cls, None, None, None, *flags, 0, "s", 0, 0)


def test_flag_issues_and_reason_totals(spark):
    mis = [1, 0, 0, 0, 0, 0, 0] + [0] * 5
    none = [0] * 12
    rows = [
        _note(1, "A", 0, 9, "MISINFORMED_OR_POTENTIALLY_MISLEADING", mis),
        _note(2, "A", 0, 9, "NOT_MISLEADING", mis),
        _note(3, "A", 0, 9, "MISINFORMED_OR_POTENTIALLY_MISLEADING", none),
        _note(3, "A", 0, 9, "MISINFORMED_OR_POTENTIALLY_MISLEADING", none),
        _note(4, "A", 0, 9, "OTHER", none),
    ]
    df = spark.createDataFrame(rows, NOTES)
    issues = sorted((r["noteId"], r["issue"]) for r in nt.flag_issues(df).collect())
    assert issues == [(2, "no_reason"), (2, "opposite_flags"), (3, "no_reason"), (4, "unknown_classification")]
    totals = {(r["flag"], r["classification"]): r["notes"] for r in nt.reason_totals(df).collect()}
    assert len(totals) == 12 * 3
    assert totals[("misleadingOther", "MISINFORMED_OR_POTENTIALLY_MISLEADING")] == 1
    assert totals[("notMisleadingOther", "OTHER")] == 0


def test_activity_trajectory_and_hot_post(spark):
    day = 86_400_000
    jan = 1704067200000  # 2024-01-01 UTC
    rows = [_note(i, "A" if i % 3 else "B", jan + (i % 90) * day, 7 if i % 10 else i, "NOT_MISLEADING", [0] * 7 + [1] + [0] * 4) for i in range(300)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, NOTES)
    top = nt.top_posts(df, 3).collect()
    assert top[0]["tweetId"] == 7 and top[0]["notes"] == 270 and [r["rank"] for r in top] == [1, 2, 3]
    act = {r["noteAuthorParticipantId"]: r for r in nt.author_activity(df).collect()}
    assert act["B"]["notes"] == 100 and act["A"]["notes"] == 200
    assert act["A"]["first_at"] == dt.datetime(2024, 1, 2) and act["B"]["first_at"] == dt.datetime(2024, 1, 1)
    assert act["A"]["active_days"] == 60 and act["B"]["active_days"] == 30
    traj = sorted((r["noteAuthorParticipantId"], r["month"], r["notes"], r["cumulative_notes"], r["months_since_first"]) for r in nt.author_trajectory(df).collect())
    b = [t for t in traj if t[0] == "B"]
    assert [t[1] for t in b] == ["2024-01", "2024-02", "2024-03"] and [t[4] for t in b] == [0, 1, 2]
    assert b[-1][3] == 100
    approx = nt.authors_per_month(df).collect()
    assert all(r["authors"] == pytest.approx(2, rel=0.05) for r in approx)


def test_lean_misleading_share_pooled_and_per_post(spark):
    mis, ok = "MISINFORMED_OR_POTENTIALLY_MISLEADING", "NOT_MISLEADING"
    flags = [0] * 12
    # Post 1 holds most notes (3 of 4 misleading, one note copied); post 2 has one NOT_MISLEADING note;
    # post 3 has no consensus lean; post 4 is not annotated.
    rows = [_note(i, "A", 0, 1, mis if i < 3 else ok, flags) for i in range(4)] + [_note(0, "A", 0, 1, mis, flags)]
    rows += [_note(10, "B", 0, 2, ok, flags), _note(11, "B", 0, 3, mis, flags), _note(12, "B", 0, 4, mis, flags)]
    notes = spark.createDataFrame(rows, NOTES)
    leans = spark.createDataFrame([(1, "LEFT"), (2, "LEFT"), (3, None)], "post_id bigint, partisan_lean string")
    out = nt.lean_misleading_share(notes, leans).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["partisan_lean"], r["notes"], r["posts"], r["misleading"]) == ("LEFT", 5, 2, 3)
    assert r["share_misleading"] == pytest.approx(3 / 5)
    assert r["mean_post_share"] == pytest.approx((3 / 4 + 0) / 2)
