"""Run a job from the command line: ``python -m stancekit [job] TABLES [--output DIR]``.

With ``spark-submit`` the session comes from the submit settings; run
directly, a local session is started.  The job reads its tables from the
folder ``TABLES`` and either prints its first rows or, with ``--output``,
writes its whole result as Parquet.  The default job is ``lean_by_topic``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stancekit.plans import annotation_jobs as aj
from stancekit.plans import notes_jobs as nj
from stancekit.plans import reply_jobs as rj
from stancekit.plans import scoring_jobs as sj
from stancekit.plans import study_jobs as st

# Jobs that need nothing but a session and a table folder.
JOBS = {
    "lean_by_topic": aj.lean_by_topic,
    "prepare_annotations": aj.prepare_annotations_job,
    "post_consensus": aj.post_consensus,
    "facet_lean_distribution": aj.facet_lean_distribution,
    "domain_relevance_rates": aj.domain_relevance_rates,
    "validate_annotation_codes": aj.validate_annotation_codes,
    "annotation_relevance_conflicts": aj.annotation_relevance_conflicts,
    "dedupe_annotations": aj.dedupe_annotations,
    "export_annotation_sample": aj.export_annotation_sample,
    "current_replies": rj.current_replies,
    "reply_call_summary": rj.reply_call_summary,
    "prediction_vocabulary_compliance": rj.prediction_vocabulary_compliance,
    "model_latency_quantiles": rj.model_latency_quantiles,
    "human_label_conflicts": rj.human_label_conflicts,
    "validate_human_labels": rj.validate_human_labels,
    "confusion_table": sj.confusion_table,
    "confusion_matrix": sj.confusion_matrix,
    "per_label_summary": sj.per_label_summary,
    "metrics_by_model": sj.metrics_by_model,
    "metrics_by_topic": sj.metrics_by_topic,
    "compare_labellers": sj.compare_labellers_job,
    "dedupe_notes": nj.dedupe_notes,
    "notes_flag_consistency": nj.notes_flag_consistency,
    "notes_by_month_classification": nj.notes_by_month_classification,
    "misleading_reason_totals": nj.misleading_reason_totals,
    "top_noted_posts": nj.top_noted_posts,
    "author_note_activity": nj.author_note_activity,
    "author_monthly_trajectory": nj.author_monthly_trajectory,
    "distinct_note_authors_approx": nj.distinct_note_authors_approx,
    "noted_posts_lean": nj.noted_posts_lean,
    "labeller_reports": sj.labeller_reports,
    "score_intervals": st.score_intervals,
    "reliability_weighted_labels": st.reliability_weighted_labels,
    "label_rest_by_learning": st.label_rest_by_learning,
    "post_study_table": st.post_study_table,
    "posts_to_judge_next": st.posts_to_judge_next,
    "lean_distinctive_words": st.lean_distinctive_words,
    "author_lean_trajectory": st.author_lean_trajectory,
    "author_turning_points": st.author_turning_points,
    "author_post_viewpoints": st.author_post_viewpoints,
    "authors_acting_together": st.authors_acting_together,
    "note_bursts": st.note_bursts,
}


def session() -> SparkSession:
    """The active session, else one from spark-submit settings, else a local one."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from pyspark import SparkConf

    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("stancekit").getOrCreate()
    from stancekit.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stancekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", default="lean_by_topic", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the Parquet tables")
    parser.add_argument("--output", help="write the whole result here as Parquet instead of printing")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    result = JOBS[args.job](session(), args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
