"""Studies of posts, coders and note authors, held against plain Python on small invented tables."""

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stancekit.operators import bursts, coordination, evaluation as ev, intervals, judging, learned_labels, reliability, trajectories, viewpoints, words
from stancekit.operators.sampling import weighted_sample_n
from stancekit.operators.versions import compare_tables
from stancekit.schemas import HUMAN_LABELS, MISLEADING, NOT_MISLEADING, NOTES
from stancekit.streaming.bursts import stream_note_bursts

HOUR = 3_600_000
START = 1_704_067_200_000  # 2024-01-01 UTC


def note(i, author, millis, post, misleading=True):
    return (i, author, millis, post, MISLEADING if misleading else NOT_MISLEADING, None, None, None, *([0] * 13), "s", 0, 0)


# --- coders -------------------------------------------------------------------

def weigh_plainly(judged, rounds=20):
    """``judged``: (post, coder, label)."""
    labels = ["LEFT", "NEUTRAL", "RIGHT"]
    of_post = defaultdict(list)
    for post, coder, label in judged:
        of_post[post].append((coder, label))
    p = {post: {k: sum(l == k for _, l in own) / len(own) for k in labels} for post, own in of_post.items()}
    for _ in range(rounds):
        base = {k: sum(q[k] for q in p.values()) / len(p) for k in labels}
        named, every = defaultdict(float), defaultdict(float)
        for post, own in of_post.items():
            for coder, label in own:
                for k in labels:
                    named[coder, label, k] += p[post][k]
                    every[coder, k] += p[post][k]
        for post, own in of_post.items():
            q = {k: base[k] * math.prod(((4 if l == k else 1) + named[c, l, k]) / (6 + every[c, k]) for c, l in own) for k in labels}
            p[post] = {k: v / sum(q.values()) for k, v in q.items()}
    return p


@pytest.mark.parametrize("labels", [["LEFT", "NEUTRAL", "RIGHT"], ["LEFT", "RIGHT"]])
def test_weighed_labels_equal_a_plain_calculation(spark, labels):
    r = random.Random(5)
    coders = {"good": 0.95, "fair": 0.7, "poor": 0.3, "": 0.6}
    judged = []
    for post in range(60):
        truth = r.choice(labels)
        for coder in r.sample(list(coders), r.randint(1, 4)):
            judged.append((post, coder, truth if r.random() < coders[coder] else r.choice(labels)))
    expect = weigh_plainly(judged)
    got = reliability.weigh_judgements(spark.createDataFrame(judged, "post_id long, annotator string, label string")).collect()
    assert len(got) == 60
    for row in got:
        want = expect[row["post_id"]]
        assert row["judgements"] == sum(j[0] == row["post_id"] for j in judged)
        assert [row["p_left"], row["p_neutral"], row["p_right"]] == pytest.approx([want["LEFT"], want["NEUTRAL"], want["RIGHT"]], abs=1e-9)
        assert want[row["label"]] == pytest.approx(max(want.values()))


def test_only_latest_valid_judgements_count(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, "a", "left", at), (2, 1, "a", " RIGHT\n", at + dt.timedelta(1)), (2, 1, "a", " RIGHT\n", at + dt.timedelta(1)),
        (3, 2, "a", "LEFT", at), (4, 2, "a", "Neutral.", at + dt.timedelta(1)), (5, 3, "b", None, at),
    ]
    got = reliability.valid_judgements(spark.createDataFrame(rows, HUMAN_LABELS)).collect()
    assert [tuple(r) for r in got] == [(1, "a", "RIGHT")]
    assert reliability.weigh_judgements(spark.createDataFrame([], "post_id long, annotator string, label string")).count() == 0


# --- learnt labels --------------------------------------------------------------

def test_marker_words_decide_learnt_labels(spark):
    r = random.Random(3)
    filler = [f"w{i}" for i in range(3000)]
    sizes = {"LEFT": 200, "NEUTRAL": 900, "RIGHT": 250}
    text = lambda *own: " ".join(r.sample([*r.choices(filler, k=40), *own], 40 + len(own)))
    posts, labelled, truth = [], [], {}
    for label, size in sizes.items():
        for _ in range(size):
            posts.append((len(posts), text(f"Mark_{label}")))
            labelled.append((posts[-1][0], label))
    for label in list(sizes) * 100:
        posts.append((len(posts), text(f"mark_{label.lower()}!")))
        truth[posts[-1][0]] = label
    nothing = [(10_001, None), (10_002, " \n\t"), (10_003, ":)"), (10_003, None)]
    schema = "post_id long, tweet string"
    known = spark.createDataFrame(labelled, "post_id long, label string")
    model = learned_labels.learn_labels(spark.createDataFrame(posts, schema), known)
    rest = spark.createDataFrame([p for p in posts if p[0] in truth] + nothing, schema)
    got = {row["post_id"]: row for row in learned_labels.apply_labels(rest, model).collect()}
    assert len(got) == len(truth) + 3
    assert sum(got[p]["label"] == label for p, label in truth.items()) >= 0.95 * len(truth)
    assert all(0 <= got[p]["confidence"] <= 1 for p in truth)
    assert got[10_001]["label"] is None and got[10_002]["label"] is None and got[10_002]["confidence"] is None
    assert got[10_003]["label"] == "NEUTRAL"  # no words: the most common label
    part = known.where("post_id % 5 > 0")
    trial = learned_labels.held_out_accuracy(spark.createDataFrame(posts, schema), known, part, learned_labels.learn_labels(spark.createDataFrame(posts, schema), part)).first()
    assert trial["posts"] == 270 and trial["accuracy"] > 0.95 > trial["guessing"]


def test_nothing_learnt_gives_no_label(spark):
    posts = spark.createDataFrame([(1, "some words")], "post_id long, tweet string")
    model = learned_labels.learn_labels(posts, spark.createDataFrame([], "post_id long, label string"))
    assert [tuple(r) for r in learned_labels.apply_labels(posts, model).collect()] == [(1, None, None)]


# --- words, versions --------------------------------------------------------------

def test_distinctive_words(spark):
    texts = [
        (1, "#Tax, tax don't"), (1, "TAX été"), (1, "#Tax, tax don't"), (2, "tax \U0001f600 İx"), (3, None), (4, "rights9now"), (5, "tax"), (6, "tax"),
    ]
    leans = [(1, "LEFT"), (2, "RIGHT"), (3, "LEFT"), (4, "RIGHT"), (5, "MIXED"), (6, None)]
    got = words.distinctive_words(spark.createDataFrame(texts, "post_id long, tweet string"), spark.createDataFrame(leans, "post_id long, partisan_lean string"))
    rows = {r["word"]: (r["left_posts"], r["right_posts"], round(r["ratio"], 9)) for r in got.collect()}
    even, left, right = round(2 / 4 / (2 / 4), 9), 2.0, 0.5
    assert rows == {
        "tax": (1, 1, even), "don": (1, 0, left), "t": (1, 0, left), "été": (1, 0, left),
        "İx".lower(): (0, 1, right), "rights": (0, 1, right), "now": (0, 1, right),
    }


def test_versions_compared_column_by_column(spark):
    schema = "k long, a string, `b.c` int, B2 string"
    old = [(1, "x", 1, None), (2, "x", 1, None), (2, "x", 1, None), (3, "x", None, "q"), (4, "gone", 1, "q"), (6, "a ", 1, "q")]
    new = [(1, "x", 1, None), (2, "y", 1, ""), (3, "x", None, "q"), (5, "new", 1, "q"), (5, "new", 1, "q"), (6, "a", 2, "q")]
    got = compare_tables(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "k").collect()
    assert sorted((r["k"], r["status"], tuple(r["changed_columns"])) for r in got) == [
        (2, "changed", ("B2", "a")), (4, "removed", ()), (5, "added", ()), (6, "changed", ("a", "b.c")),
    ]
    with pytest.raises(ValueError):
        compare_tables(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema).drop("a"), "k")


# --- authors over time -------------------------------------------------------------

@pytest.fixture(scope="module")
def authors(spark):
    r = random.Random(11)
    leans = {p: r.choice(["LEFT", "RIGHT", "MIXED", None]) for p in range(40)}
    rows = [note(i, f"a{r.randrange(12)}", START + r.randrange(400 * 24) * HOUR, r.randrange(45), r.random() < 0.8) for i in range(900)]
    rows += rows[:30]
    used = defaultdict(Counter)
    for i, author, millis, post, kind in {x[:5] for x in rows}:
        if kind == MISLEADING and leans.get(post) in ("LEFT", "RIGHT"):
            month = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)).strftime("%Y-%m")
            used[author][month, leans[post]] += 1
    notes = spark.createDataFrame(rows, NOTES).repartition(5)
    return notes, spark.createDataFrame(list(leans.items()), "post_id long, partisan_lean string"), used


def test_lean_trajectory(authors):
    notes, leans, used = authors
    expect = set()
    for author, counts in used.items():
        left = right = 0
        for month in sorted({m for m, _ in counts}):
            l, r = counts[month, "LEFT"], counts[month, "RIGHT"]
            left, right = left + l, right + r
            expect.add((author, month, l, r, left, right, (right - left) / (right + left)))
    got = trajectories.lean_trajectory(notes, leans)
    assert got.columns == ["noteAuthorParticipantId", "month", "left_notes", "right_notes", "left_total", "right_total", "balance"]
    assert {tuple(r) for r in got.collect()} == expect and got.count() == len(expect)


def heaviest_turn(counts):
    """The exact heaviest split of (month, left, right) rows, the earliest among equals."""
    best = None
    for i in range(1, len(counts)):
        l0, r0 = (sum(c[j] for c in counts[:i]) for j in (1, 2))
        l1, r1 = (sum(c[j] for c in counts[i:]) for j in (1, 2))
        weight = Fraction((l0 * r1 - l1 * r0) ** 2, (l0 + r0) * (l1 + r1))
        if weight > 0 and (best is None or weight > best[0]):
            best = (weight, counts[i][0], l0, r0, l1, r1, r1 / (l1 + r1) - r0 / (l0 + r0))
    return best and best[1:]


def test_turning_points(spark, authors, monkeypatch):
    notes, leans, used = authors
    monthly = {a: [(m, c[m, "LEFT"], c[m, "RIGHT"]) for m in sorted({m for m, _ in c})] for a, c in used.items()}
    got = {r[0]: tuple(r[1:]) for r in trajectories.turning_points(notes, leans).collect()}
    assert got == {a: heaviest_turn(c) for a, c in monthly.items() if heaviest_turn(c)}
    # Many months with large and mirrored counts: ties and near ties that rounded numbers would confuse.
    r = random.Random(2)
    many = {}
    for a in range(60):
        half = [(r.randrange(1, 9_000), r.randrange(1, 9_000)) for _ in range(r.randint(1, 5))]
        many[f"b{a}"] = [(f"2024-{i + 1:02d}", *lr) for i, lr in enumerate(half + [(y, x) for x, y in reversed(half)])]
    rows = [(a, *c) for a, counts in many.items() for c in counts]
    table = spark.createDataFrame(rows, "noteAuthorParticipantId string, month string, left_notes long, right_notes long")
    monkeypatch.setattr(trajectories, "monthly_calls", lambda notes, leans: table)
    got = {r[0]: tuple(r[1:]) for r in trajectories.turning_points(None, None).collect()}
    assert got == {a: heaviest_turn(c) for a, c in many.items() if heaviest_turn(c)}


# --- viewpoints ---------------------------------------------------------------------

def test_viewpoints_part_two_camps(spark, scratch):
    r = random.Random(7)
    camp, side = lambda a: 1 if a % 2 else -1, lambda p: 1 if p % 2 else -1
    rows = []
    for a in range(200):
        for p in r.sample(range(400), 20):
            misleading = True if p >= 200 else camp(a) != side(p)
            rows.append(note(len(rows), f"a{a}", START + len(rows), p, misleading != (r.random() < 0.1)))
    rows.append(note(10**6, "a0", START - 5, rows[0][3], rows[0][4] != MISLEADING))  # outdated by a later note
    judged = viewpoints.judgements(spark.createDataFrame(rows, NOTES))
    out = scratch("viewpoints")
    found = {(x["kind"], x["id"]): x for x in viewpoints.learn_viewpoints(judged, out).collect()}
    assert sum(x["judgements"] for (kind, _), x in found.items() if kind == "author") == len(rows) - 1
    assert all(-1 <= x["viewpoint"] <= 1 for x in found.values())
    turned = 1 if found["author", "a1"]["viewpoint"] > 0 else -1
    sure = [found["author", f"a{a}"]["viewpoint"] * camp(a) * turned > 0 for a in range(200)]
    sure_posts = [found["post", str(p)]["viewpoint"] * side(p) * turned > 0 for p in range(200) if ("post", str(p)) in found]
    assert sum(sure) >= 190 and sum(sure_posts) >= 0.95 * len(sure_posts)
    error = spark.read.parquet(f"{out}/error").first()
    assert error["judgements"] > 250 and error["error"] < error["error_of_mean"]
    again = {(x["kind"], x["id"]): x["viewpoint"] for x in viewpoints.learn_viewpoints(judged.repartition(7), scratch("viewpoints")).collect()}
    assert all(abs(again[k] - x["viewpoint"]) < 0.001 for k, x in found.items())


def test_judgements_stay_in_place_while_viewpoints_are_learnt(spark, scratch, monkeypatch, capsys):
    sums, plans = viewpoints._sums, []

    def planned(*args):
        found = sums(*args)
        found.explain()
        plans.append(capsys.readouterr().out)
        return found

    monkeypatch.setattr(viewpoints, "_sums", planned)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = viewpoints.judgements(spark.createDataFrame([note(i, f"a{i % 7}", START, i % 11, i % 3 > 0) for i in range(70)], NOTES))
        viewpoints.learn_viewpoints(judged, scratch("viewpoints"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The numbers move to the judgements, and the sums to whom they belong to.
    first = plans[0].split("InMemoryRelation")[0]
    assert "InMemoryTableScan" in first and first.count("Exchange") == 1


def test_viewpoints_of_nothing_and_of_one_note(spark, scratch):
    none = viewpoints.judgements(spark.createDataFrame([], NOTES))
    assert viewpoints.learn_viewpoints(none, scratch("viewpoints")).count() == 0
    one = viewpoints.judgements(spark.createDataFrame([note(1, "a", START, 5)], NOTES))
    assert sorted((x["kind"], x["id"], x["viewpoint"]) for x in viewpoints.learn_viewpoints(one, scratch("viewpoints")).collect()) == [("author", "a", 0.0), ("post", "5", 0.0)]


# --- intervals ---------------------------------------------------------------------

def test_intervals_equal_those_of_plain_resampling(spark):
    import numpy as np

    r = np.random.default_rng(1)
    labels, posts = ["LEFT", "NEUTRAL", "RIGHT"], []
    for _ in range(300):
        truth = labels[r.integers(3)]
        says = truth if r.random() < 0.7 else str(r.choice([*labels, "neither of them", "` odd"]))
        posts.append([(truth if r.random() < 0.9 else labels[r.integers(3)], says) for _ in range(r.integers(1, 4))])

    def metrics(drawn):
        pairs = [p for post in drawn for p in post]
        f1 = 0.0
        for label in {t for t, _ in pairs}:
            tp, support, predicted = sum(t == label == p for t, p in pairs), sum(t == label for t, _ in pairs), sum(p == label for _, p in pairs)
            f1 += support * 2 * tp / (support + predicted)
        return sum(t == p for t, p in pairs) / len(pairs), f1 / len(pairs)

    drawn = np.array([metrics([posts[i] for i in r.integers(0, 300, 300)]) for _ in range(3000)])
    rows = [("g", i, *pair) for i, post in enumerate(posts) for pair in post]
    found = intervals.score_intervals(spark.createDataFrame(rows, "by string, post_id long, truth string, prediction string"), ["by"]).collect()
    assert len(found) == 2
    for row in found:
        column = ["accuracy", "weighted_f1"].index(row["metric"])
        low, high = np.percentile(drawn[:, column], [2.5, 97.5])
        assert row["value"] == pytest.approx(metrics(posts)[column])
        assert abs(row["low"] - low) < 0.1 * (high - low) and abs(row["high"] - high) < 0.1 * (high - low)


def test_intervals_cover_a_known_accuracy(spark):
    """Of 200 samples of 250 posts from a labeller that is right 80 % of the time, about 95 % must have 0.8 inside."""
    r = random.Random(4)
    rows = [(g, i, "LEFT", "LEFT" if r.random() < 0.8 else "RIGHT") for g in range(200) for i in range(250)]
    found = intervals.score_intervals(spark.createDataFrame(rows, "g long, post_id long, truth string, prediction string"), ["g"], ["accuracy"])
    assert 0.9 <= found.where("low <= 0.8 and high >= 0.8").count() / 200 <= 0.99


# --- bursts -------------------------------------------------------------------------

def plain_bursts(rows):
    of_post = defaultdict(list)
    for i, author, millis, post, kind in {x[:5] for x in rows}:
        of_post[post].append((millis, author, kind))
    found = set()
    for post, own in of_post.items():
        own.sort()
        runs = [[own[0]]]
        for before, this in itertools.pairwise(own):
            runs.append([this]) if this[0] - before[0] >= 6 * HOUR else runs[-1].append(this)
        for run in runs:
            if len(run) > 1:
                found.add((post, run[0][0], run[-1][0], len(run), len({a for _, a, _ in run}), sum(k == MISLEADING for *_, k in run)))
    return found


def as_millis(df):
    return {(r[0], r[1], r[2], *r[3:]) for r in df.select("tweetId", F.unix_millis("first_at"), F.unix_millis("last_at"), "notes", "authors", "misleading_notes").collect()}


def test_bursts_in_batch_and_stream(spark, scratch):
    r = random.Random(9)
    rows = [note(i, f"a{r.randrange(9)}", START + int(r.random() * 120 * HOUR), r.randrange(6), r.random() < 0.5) for i in range(150)]
    exact = [note(1000 + i, "b", START + i * 6 * HOUR - (i == 3), 77) for i in range(5)]  # six hours apart, once a millisecond less
    rows += exact + rows[:20] + [note(2000, "c", 5, 78), note(2001, "c", -5, 78)]
    expect = plain_bursts(rows)
    assert as_millis(bursts.note_bursts(spark.createDataFrame(rows, NOTES))) == expect
    base = scratch("bursts")
    r.shuffle(rows)
    for k in range(4):
        spark.createDataFrame(rows[k::4], NOTES).write.parquet(f"{base}/src/b{k}")
        streamed = stream_note_bursts(spark, f"{base}/src/b*", f"{base}/table", f"{base}/ckpt", files_per_batch=3)
        assert as_millis(streamed) == plain_bursts([x for part in range(k + 1) for x in rows[part::4]])


def test_bursts_read_notes_once_and_leave_out_notes_without_post_or_time(spark, scratch):
    rows = [note(1, "a", START, 1), note(2, None, START + 1, 1), note(3, None, START + 2, 1), note(3, None, START + 2, 1), note(4, "a", START + 9 * HOUR, 1)]
    rows += [note(5, "a", None, 1), note(6, "a", START, None), note(7, "b", START + 1, None), note(8, "b", None, 2), note(9, "c", None, 2)]
    path = scratch("burst-notes")
    spark.createDataFrame(rows, NOTES).write.parquet(path)
    found = bursts.note_bursts(spark.read.parquet(path))
    assert as_millis(found) == {(1, START, START + 2, 3, 2, 3)}
    assert as_millis(bursts.note_bursts(spark.read.parquet(path), least=1)) == {(1, START, START + 2, 3, 2, 3), (1, START + 9 * HOUR, START + 9 * HOUR, 1, 1, 1)}
    found.collect()
    ran = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert ran.count("FileScan") == 1


# --- posts to judge ---------------------------------------------------------------------

def test_weighted_sample_follows_the_weights(spark):
    rows = spark.createDataFrame([(i, 9 if i < 100 else 1) for i in range(1000)], "k long, w int")
    chosen = [{r["k"] for r in weighted_sample_n(rows.repartition(n), 50, seed, "k", "w").collect()} for seed, n in ((1, 1), (1, 6), (2, 3))]
    assert chosen[0] == chosen[1] != chosen[2] and all(len(c) == 50 for c in chosen)
    assert weighted_sample_n(rows, 5000, 1, "k", "w").count() == 1000
    # Half of all weight lies on the first hundred; drawing 50 of them takes a little of it away.
    heavy = sum(r["k"] < 100 for seed in range(40) for r in weighted_sample_n(rows, 50, seed, "k", "w").collect())
    assert 0.42 < heavy / 2000 < 0.52


def test_posts_to_judge_leaves_out_judged_and_blank_posts(spark):
    annotations = spark.createDataFrame([(1, "a"), (2, " \n"), (3, None), (4, "b"), (5, "c"), (5, "d")], "post_id long, tweet string")
    judged = spark.createDataFrame([(4, None)], "post_id long, human_label string")
    labels = spark.createDataFrame([(5, ["LEFT", "RIGHT"])], "post_id long, labels array<string>")
    got = judging.posts_to_judge(annotations, judged, labels, 100, 1).collect()
    assert sorted((r["post_id"], r["labels"]) for r in got) == [(1, []), (5, ["LEFT", "RIGHT"])]


# --- confusion tables and reports ------------------------------------------------------------

def test_any_answer_can_be_a_column(spark):
    answers = ["`LEFT`", "a.b", "", "predicted_x", "I would say: LEFT, or not", "left"]
    counts = spark.createDataFrame([("LEFT", a, i + 1) for i, a in enumerate(answers)], "truth string, prediction string, n long")
    row = ev.confusion_table(counts).first().asDict()
    assert row == {"actual_label": "actually_LEFT", **{f"predicted_{a}": i + 1 for i, a in enumerate(answers)}}


def test_stacked_reports_keep_equal_rows(spark):
    counts = spark.createDataFrame([("LEFT", "LEFT", 3), ("RIGHT", "LEFT", 1)], "truth string, prediction string, n long")
    report = ev.metrics_report(counts, "m")
    assert [r["Model"] for r in ev.stack_reports(report, report.select(*reversed(report.columns)), ev.metrics_report(counts, "n")).collect()] == ["m", "m", "n"]


# --- authors who act together ----------------------------------------------------

def together_plainly(notes):
    """``notes``: (author, millis, post)."""
    met = defaultdict(set)
    for (a, s, p), (b, t, q) in itertools.permutations(set(notes), 2):
        if a != b and p == q and abs(s - t) < 24 * HOUR:
            met[a, b].add(p)
    partners = defaultdict(set)
    for (a, b), posts in met.items():
        if len(posts) > 1:
            partners[a].add(b)
    found = set()
    for author in partners:
        group, ahead = {author}, [author]
        while ahead:
            new = partners[ahead.pop()] - group
            group |= new
            ahead += new
        found.add((author, min(group), len(group), len(partners[author])))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_authors_acting_together_equal_a_plain_search(spark, seed):
    """Half of all notes are about one post, and some times lie exactly a day apart or before 1970."""
    r = random.Random(seed)
    authors = [f"a{i}" for i in range(40)] + ["", "A1", "é", "😀"]
    rows = [(r.choice(authors), r.randint(-30, 60) * 8 * HOUR - r.randint(0, 1), r.choice([0, 0, 0, *range(1, 4), *range(1, 30)])) for _ in range(260)]
    notes = [note(i, author, millis, post) for i, (author, millis, post) in enumerate(rows)]
    got = coordination.authors_acting_together(spark.createDataFrame(notes + notes[:50], NOTES)).collect()
    expect = together_plainly(rows)
    assert len({group for _, group, _, _ in expect}) > 1 or len(expect) > 5
    assert len(got) == len(expect) and {tuple(row) for row in got} == expect


def test_long_chains_become_one_group(spark, scratch):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (9, 3), (5, 5)]
    got = coordination.connected(spark.createDataFrame(links, "a long, b long"), scratch("connected")).collect()
    assert sorted(map(tuple, got)) == [(3, 3), (7, 3), (9, 3), *[(i, 100) for i in range(100, 161)]]


def test_lone_authors_and_unknown_times_are_in_no_group(spark):
    rows = [note(1, "a", START, 1), note(2, "b", START, 1), note(3, "a", START, 2), note(4, "b", None, 2), note(5, None, START, 2)]
    assert coordination.authors_acting_together(spark.createDataFrame(rows, NOTES)).count() == 0
    assert coordination.authors_acting_together(spark.createDataFrame([], NOTES)).count() == 0
