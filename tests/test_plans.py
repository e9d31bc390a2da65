"""Plan shapes and call counts of the end-to-end jobs."""

import os
import re

import pytest

from stancekit.plans import annotation_jobs as aj
from stancekit.plans import label_jobs as lj
from stancekit.plans import notes_jobs as nj
from stancekit.plans import reply_jobs as rj
from stancekit.plans import retry_jobs
from stancekit.plans import scoring_jobs as sj

PYTHON_NODES = re.compile(r"MapInArrow|MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas")

NO_PYTHON = [
    aj.lean_by_topic, aj.post_consensus, aj.facet_lean_distribution, aj.decode_annotation_values,
    sj.pair_counts, sj.metrics_by_model, sj.confusion_table, sj.metrics_by_topic, sj.per_label_summary,
    rj.current_replies, rj.reply_call_summary, rj.model_latency_quantiles, rj.prediction_vocabulary_compliance,
    nj.noted_posts_lean, nj.top_noted_posts, nj.author_note_activity, nj.author_monthly_trajectory,
]


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda j: j.__name__)
def test_no_python_stage_outside_labelling(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not PYTHON_NODES.search(plan)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = sj.pair_counts(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(prompt_id,2)" in text
    assert "ReadSchema: struct<label_id:bigint,post_id:bigint,human_label:string>" in text


def test_sample_is_a_bounded_top_n(spark, data_dir):
    df = aj.sample_annotations(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


class Counting:
    def __init__(self, acc, reply="LEFT"):
        self.acc, self.reply = acc, reply

    def __call__(self):
        acc, reply = self.acc, self.reply

        def call(prompt):
            acc.add(1)
            return f"<output>{reply}</output>"

        return call


def test_label_and_tabulate_calls_once_per_row(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    acc = spark.sparkContext.accumulator(0)
    out = lj.label_and_tabulate(spark, tables, Counting(acc), out_dir=scratch("tabulate"))
    rows = out.collect()
    annotations = spark.read.parquet(f"{tables}/annotations.parquet")
    with_text = annotations.where("tweet is not null").count()
    assert acc.value == with_text
    assert sum(r["n"] for r in rows) == annotations.count()
    assert {r["predicted_label"] for r in rows} <= {"predicted_LEFT", "predicted_"}


class AlwaysFails:
    def __call__(self):
        def call(prompt):
            raise TimeoutError("made-up outage for the test")

        return call


def test_retry_rounds_stop_at_the_limit(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    replies = spark.read.parquet(f"{tables}/replies.parquet")
    pending = retry_jobs.pending_calls(replies, 3).count()
    ok_acc = spark.sparkContext.accumulator(0)
    healed = retry_jobs.retry_failed_calls(spark, tables, Counting(ok_acc), out_dir=scratch("retry-ok"))
    assert healed.where("reply is null and error <> 'no_text'").count() == 0
    assert ok_acc.value == healed.where("reply is not null").count()
    failed = retry_jobs.retry_failed_calls(spark, tables, AlwaysFails(), out_dir=scratch("retry-fail"))
    last = failed.groupBy("post_id", "prompt_id").agg({"attempt": "max"}).collect()
    assert len(last) == pending and all(r[2] == 3 for r in last)
    assert failed.where("reply is not null").count() == 0
