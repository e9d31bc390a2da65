"""Consensus, shares, decoding, validation and de-duplication on built rows."""

import pytest
from pyspark.sql import functions as F

from stancekit.operators import annotations as ann
from stancekit.operators.sampling import head, sample_n
from stancekit.plans.prepare import prepare_annotations
from stancekit.schemas import ANNOTATIONS, CODE_COLUMNS, IDEOLOGY_COLUMNS, READABLE_NAMES


def _row(post_id, ideology, topic="t", tweet="x", relevance=None):
    codes = list(ideology) + [None] * (12 - len(ideology))
    rel = relevance or [None] * 17
    return (post_id, topic, tweet, *codes, *rel)


def _df(spark, rows):
    return spark.createDataFrame(rows, ANNOTATIONS)


# (ideology codes, counts, coverage, shares, label)
CASES = [
    ([0], (1, 0, 0), 1, (1.0, 0.0, 0.0), "LEFT"),
    ([1, 1], (0, 2, 0), 2, (0.0, 1.0, 0.0), "CENTER"),
    ([2] * 12, (0, 0, 12), 12, (0.0, 0.0, 1.0), "RIGHT"),
    ([0] * 11 + [2], (11, 0, 1), 12, (0.92, 0.0, 0.08), "MIXED"),
    ([0, 2, 2, 2, 2, 2, 2, 2], (1, 0, 7), 8, (0.12, 0.0, 0.88), "MIXED"),
    ([], (0, 0, 0), 0, (0.0, 0.0, 0.0), "MIXED"),
    ([0, 7], (1, 0, 0), 2, (0.5, 0.0, 0.0), "MIXED"),
    ([-1, -1, 2, None], (0, 0, 1), 1, (0.0, 0.0, 1.0), "RIGHT"),
]


def test_consensus_edge_cases(spark):
    df = _df(spark, [_row(i, c[0]) for i, c in enumerate(CASES)])
    out = ann.consensus_label(ann.facet_shares(ann.facet_coverage(ann.facet_counts(df))))
    got = {
        r["post_id"]: r
        for r in out.select(
            "post_id", "num_left", "num_center", "num_right", "num_non_null", "pct_left", "pct_center", "pct_right", "partisan_lean"
        ).collect()
    }
    for i, (_codes, counts, cover, shares, label) in enumerate(CASES):
        r = got[i]
        assert (r["num_left"], r["num_center"], r["num_right"]) == counts
        assert r["num_non_null"] == cover
        assert (r["pct_left"], r["pct_center"], r["pct_right"]) == shares
        assert r["partisan_lean"] == label


def test_no_facet_label_only_changes_empty_rows(spark):
    df = _df(spark, [_row(i, c[0]) for i, c in enumerate(CASES)])
    a = dict(ann.consensus_label(df).select("post_id", "partisan_lean").collect())
    b = dict(ann.consensus_label(df, no_facet_label="NOT POLITICAL").select("post_id", "partisan_lean").collect())
    assert b[5] == "NOT POLITICAL"
    assert {k: v for k, v in a.items() if k != 5} == {k: v for k, v in b.items() if k != 5}


def test_decode_maps_unknown_codes_to_null(spark):
    rel = [1, 0, 2, None, -1] + [1] * 12
    df = _df(spark, [_row(1, [0, 1, 2, 3, -1, None], relevance=rel)])
    out = ann.decode_values(ann.rename_columns(df), ann.code_meanings()).first()
    assert out["ideology_political_regime"] == "left"
    assert out["ideology_state_structure"] == "center"
    assert out["ideology_economic_orientation"] == "right"
    assert out["ideology_economic_equality"] is None
    assert out["ideology_ethical_pursuit"] is None
    assert out["relevance_politics"] == "related"
    assert out["relevance_economy"] == "unrelated"
    assert out["relevance_culture"] is None


def test_rename_fails_on_missing_column(spark):
    df = _df(spark, [_row(1, [0])]).drop("r7_3_3")
    with pytest.raises(ValueError, match="r7_3_3"):
        ann.rename_columns(df)


def test_select_fails_before_reading(spark):
    df = _df(spark, [_row(1, [0])]).drop("tweet")
    with pytest.raises(ValueError, match="tweet"):
        ann.select_columns(df, ["post_id", "topic", "tweet"])


def test_strict_cast_accepts_integers_and_rejects_the_rest(spark):
    ok = spark.createDataFrame([("1", "-1", None)], "i1 string, i2 string, i3 string")
    assert ann.cast_codes(ok, ["i1", "i2", "i3"]).first() == (1, -1, None)
    for bad in [" 1", "1.0", "x", "40000", ""]:
        df = spark.createDataFrame([(bad,)], "i1 string")
        with pytest.raises(Exception):
            ann.cast_codes(df, ["i1"]).collect()


def test_invalid_cells_and_quarantine_split(spark):
    rows = [_row(1, [0, 3]), _row(1, [0, 3]), _row(2, [0], relevance=[2] + [None] * 16), _row(3, [1])]
    df = _df(spark, rows)
    cells = sorted(ann.invalid_code_cells(df).collect())
    assert cells == [(1, "i2", 3), (1, "i2", 3), (2, "r1", 2)]
    flagged = ann.flag_invalid_codes(df, "bad")
    assert flagged.where("bad").count() == 3 and flagged.where("not bad").count() == 1


def test_relevance_conflicts(spark):
    fr = [None] * 5 + [0, 1] + [None] * 10  # r1_1_1 = 0, r2_1_2 = 1
    df = _df(spark, [_row(1, [2, -1], relevance=fr), _row(2, [None, 7], relevance=fr)])
    got = sorted(ann.relevance_conflicts(df).collect())
    assert got == [(1, "ideology_political_regime", 2, 0), (1, "ideology_state_structure", -1, 1)]


def test_dedupe_keeps_conflicts_and_flags_them(spark):
    rows = [_row(1, [0]), _row(1, [0]), _row(1, [2]), _row(2, [0], topic="a"), _row(2, [0], topic="a "), _row(3, [1])]
    out = {(r["post_id"], r["topic"], r["i1"]): r["conflicting"] for r in ann.dedupe_rows(_df(spark, rows)).collect()}
    assert out == {(1, "t", 0): True, (1, "t", 2): True, (2, "a", 0): True, (2, "a ", 0): True, (3, "t", 1): False}


def test_post_consensus_ignores_exact_repeats(spark):
    rows = [_row(1, [0]), _row(1, [0]), _row(2, [0]), _row(2, [2]), _row(3, [0], topic="a"), _row(3, [0], topic="b")]
    got = {r["post_id"]: (r["n_rows"], r["partisan_lean"]) for r in ann.post_consensus(_df(spark, rows)).collect()}
    assert got == {1: (1, "LEFT"), 2: (2, None), 3: (2, "LEFT")}


def test_collapse_passes_other_values_through(spark):
    df = spark.createDataFrame([("CENTER",), ("MIXED",), ("LEFT",), (None,), ("NOT POLITICAL",)], "partisan_lean string")
    got = [r["collapsed"] for r in ann.collapse_labels(df).collect()]
    assert got == ["NEUTRAL", "NEUTRAL", "LEFT", None, "NOT POLITICAL"]


def test_prepare_is_one_stage_without_shuffle(spark):
    df = _df(spark, [_row(1, [0])])
    plan = prepare_annotations(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert prepare_annotations(df).columns[-1] == "partisan_lean"
    assert prepare_annotations(df).columns[3:-1] == [READABLE_NAMES[c] for c in CODE_COLUMNS]


def test_sample_is_exact_and_ignores_partitioning(spark):
    rows = [_row(i % 37, [i % 3], tweet=f"text {i}") for i in range(300)]
    df = _df(spark, rows)
    a = sorted(sample_n(df, 100, 195724, "post_id").collect())
    b = sorted(sample_n(df.repartition(7), 100, 195724, "post_id").collect())
    c = sorted(sample_n(df.coalesce(1), 100, 195724, "post_id").collect())
    assert len(a) == 100 and a == b == c
    assert sample_n(df, 1000, 1, "post_id").count() == 300
    assert sorted(sample_n(df, 100, 7, "post_id").collect()) != a


def test_head_keeps_repeats(spark):
    rows = [_row(5, [0]), _row(1, [0]), _row(1, [0]), _row(3, [1]), _row(2, [2]), _row(9, [2])]
    got = [r["post_id"] for r in head(_df(spark, rows), 5, "post_id").collect()]
    assert got == [1, 1, 2, 3, 5]


def test_distribution_laws(spark, data_dir):
    from stancekit.sources.tables import read_table

    df = read_table(spark, f"{data_dir}/sf0.001", "annotations")
    total = df.count()
    for r in ann.facet_lean_distribution(df).collect():
        assert r["n_left"] + r["n_center"] + r["n_right"] + r["n_unannotated"] + r["n_unknown"] == total
    laws = ann.facet_coverage(ann.facet_counts(df))
    valid = F.lit(True)
    for c in IDEOLOGY_COLUMNS:
        valid = valid & (F.col(c).isNull() | F.col(c).isin(-1, 0, 1, 2))
    bad = laws.where(valid & (F.col("num_non_null") != F.col("num_left") + F.col("num_center") + F.col("num_right")))
    assert bad.count() == 0
