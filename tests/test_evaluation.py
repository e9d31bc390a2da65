"""Scores from pair counts, checked against a worked example and MLlib."""

import pytest
from pyspark.sql import functions as F

from stancekit.operators import evaluation as ev
from stancekit.plans.scoring_jobs import compare_labellers

ROWS = [
    ("LEFT", "LEFT", "LEFT"),
    ("LEFT", "LEFT", "MIXED"),
    ("LEFT", "RIGHT", "LEFT"),
    ("RIGHT", "RIGHT", "RIGHT"),
    ("NEUTRAL", "LEFT", "CENTER"),
    ("NEUTRAL", "Neutral.", "MIXED"),
]


@pytest.fixture()
def labelled(spark):
    return spark.createDataFrame(ROWS, "human_label string, llm_label string, partisan_lean string")


def test_report_matches_worked_example(labelled):
    got = {r["Model"]: r.asDict() for r in compare_labellers(labelled).collect()}
    llm, lean = got["LLM Label"], got["Partisan Lean"]
    assert (llm["Accuracy"], llm["Precision"], llm["Recall"], llm["F1-Score"]) == ("50.00%", "41.67%", "50.00%", "44.44%")
    assert llm["Per-Label Accuracy"] == "LEFT: 66.67%, NEUTRAL: 0.00%, Neutral.: 0.00%, RIGHT: 100.00%"
    assert (lean["Accuracy"], lean["Precision"], lean["Recall"], lean["F1-Score"]) == ("83.33%", "88.89%", "83.33%", "83.33%")
    assert lean["Per-Label Accuracy"] == "LEFT: 66.67%, NEUTRAL: 100.00%, RIGHT: 100.00%"


def test_counts_pivot_and_matrix_shapes(labelled):
    counts = ev.pair_counts(labelled, "human_label", "llm_label")
    assert counts.count() == 5
    wide = ev.pivot_counts(counts, ["LEFT", "RIGHT", "Neutral."])
    assert wide.count() == 3
    nulls = sum(1 for r in wide.collect() for c in ["LEFT", "RIGHT", "Neutral."] if r[c] is None)
    assert nulls == 4
    m = ev.confusion_matrix(counts)
    cells = m.collect()
    assert len(cells) == 16 and sum(1 for r in cells if r["n"] == 0) == 11
    assert sum(r["n"] for r in cells) == 6
    assert sum(r["n"] for r in cells if r["actual"] == r["predicted"]) == 3


def test_confusion_table_prefixes(labelled):
    counts = ev.pair_counts(labelled, "partisan_lean", "llm_label")
    t = ev.confusion_table(counts, ["LEFT", "RIGHT"])
    assert t.columns == ["actual_label", "predicted_LEFT", "predicted_RIGHT"]
    assert sorted(r["actual_label"] for r in t.collect()) == ["actually_CENTER", "actually_LEFT", "actually_MIXED", "actually_RIGHT"]


def test_label_only_predicted_scores_zero(labelled):
    per = {r["label"]: r for r in ev.per_label_accuracy(ev.pair_counts(labelled, "human_label", "llm_label")).collect()}
    assert per["Neutral."]["support"] == 0 and per["Neutral."]["accuracy"] == 0.0
    assert per["Neutral."]["predicted"] == 1


def test_percent_rounds_like_python(spark):
    from stancekit.functions import percent_text

    vals = [(k, n) for n in range(1, 81) for k in range(0, n + 1)]
    df = spark.createDataFrame(vals, "k long, n long").select("k", "n", percent_text(F.col("k") / F.col("n")).alias("p"))
    for r in df.collect():
        assert r["p"] == "%.2f%%" % (100 * r["k"] / r["n"])


def test_scores_match_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    # Made-up labels for the check.
    rows = [(i % 4, (i * 7 + i // 3) % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "truth long, prediction long")
    s = ev.scores(ev.pair_counts(df.select(F.col("truth").cast("string"), F.col("prediction").cast("string")))).first()
    dd = df.select(F.col("truth").cast("double").alias("label"), F.col("prediction").cast("double"))
    for metric, ours in [
        ("accuracy", s["accuracy"]),
        ("weightedPrecision", s["weighted_precision"]),
        ("weightedRecall", s["weighted_recall"]),
        ("f1", s["weighted_f1"]),
    ]:
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(dd)
        assert ours == pytest.approx(theirs, abs=1e-12)
    assert s["weighted_recall"] == pytest.approx(s["accuracy"])


def test_null_label_fails_rather_than_dropping(spark):
    df = spark.createDataFrame([("LEFT", None)], "truth string, prediction string")
    with pytest.raises(Exception):
        ev.per_label_accuracy(ev.pair_counts(df)).collect()


def test_grouped_matrix_matches_brute_force_and_checks_size(spark):
    rows = [
        ("a", "LEFT", "LEFT"), ("a", "LEFT", "RIGHT"), ("a", "LEFT", "RIGHT"), ("a", "RIGHT", "x"),
        ("b", "NEUTRAL", "NEUTRAL"), ("b", "neutral ", "NEUTRAL"),
    ]
    df = spark.createDataFrame(rows, "model string, truth string, prediction string")
    counts = ev.pair_counts(df, by=["model"])
    got = {(r["model"], r["actual"], r["predicted"]): r["n"] for r in ev.confusion_matrix(counts, by=["model"]).collect()}
    expected = {}
    for model in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == model]
        labels = sorted({r[1] for r in mine} | {r[2] for r in mine})
        for a in labels:
            for p in labels:
                expected[(model, a, p)] = sum(1 for r in mine if r[1] == a and r[2] == p)
    assert got == expected


def test_null_label_fails_loudly(spark):
    df = spark.createDataFrame([("LEFT", None), ("LEFT", "LEFT")], "truth string, prediction string")
    with pytest.raises(Exception, match="null label"):
        ev.per_label_accuracy(ev.pair_counts(df)).collect()
