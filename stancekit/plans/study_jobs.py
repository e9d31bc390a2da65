"""Jobs that study posts, their coders and the authors of notes about them, each over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions import strip_text
from stancekit.operators import bursts, coordination, judging, learned_labels, reliability, trajectories, viewpoints, words
from stancekit.operators.annotations import post_consensus
from stancekit.operators.intervals import score_intervals as intervals
from stancekit.operators.replies import current_replies
from stancekit.operators.study_table import study_table
from stancekit.plans.scoring_jobs import DIRECT_PROMPT, REASONED_PROMPT, scored_pairs
from stancekit.schemas import DIRECT_LABELS
from stancekit.session import work_dir
from stancekit.sources.tables import read_table

#: Of so many labelled posts one is kept out of training, to measure how far learnt labels can be trusted.
TRIED_ONE_IN = 5


def _leans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_consensus(read_table(spark, tables_dir, "annotations")).select("post_id", "partisan_lean")


def author_lean_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, whether each note author calls left-leaning or right-leaning posts misleading."""
    return trajectories.lean_trajectory(read_table(spark, tables_dir, "notes"), _leans(spark, tables_dir))


def author_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month in which that balance changed most, for each author for whom it did."""
    return trajectories.turning_points(read_table(spark, tables_dir, "notes"), _leans(spark, tables_dir))


def authors_acting_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of note authors who keep writing about the same posts within a day; studies of single authors may leave them out."""
    return coordination.authors_acting_together(read_table(spark, tables_dir, "notes"))


def lean_distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each word marks left-leaning or right-leaning posts."""
    return words.distinctive_words(read_table(spark, tables_dir, "annotations").select("post_id", "tweet"), _leans(spark, tables_dir))


def reliability_weighted_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per judged post, with coders trusted as far as they agree with the others."""
    return reliability.weigh_judgements(reliability.valid_judgements(read_table(spark, tables_dir, "human_labels")))


def label_rest_by_learning(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels for the posts that the direct prompt has not labelled, learnt from those that it has.

    ``<out_dir>/model`` keeps the trained model, for ``learned_labels.apply_labels`` on later posts, and ``<out_dir>/accuracy``
    how it does on labelled posts kept out of training.
    """
    out_dir = out_dir or work_dir(spark, "learned-labels")
    posts = read_table(spark, tables_dir, "annotations").select("post_id", "tweet")
    replies = read_table(spark, tables_dir, "replies").where((F.col("prompt_id") == DIRECT_PROMPT) & F.col("reply").isNotNull())
    answers = current_replies(replies.withColumn("reply", F.upper(strip_text("reply")))).select("post_id", F.col("reply").alias("label"))
    answers.where(F.col("label").isin(DIRECT_LABELS)).write.parquet(f"{out_dir}/labelled")
    labelled = spark.read.parquet(f"{out_dir}/labelled")

    part = labelled.where(F.pmod(F.xxhash64("post_id"), F.lit(TRIED_ONE_IN)) != 0)
    learned_labels.learn_labels(posts, part).write.parquet(f"{out_dir}/model-of-part")
    trial = learned_labels.held_out_accuracy(posts, labelled, part, spark.read.parquet(f"{out_dir}/model-of-part"))
    trial.write.parquet(f"{out_dir}/accuracy")
    learned_labels.learn_labels(posts, labelled).write.parquet(f"{out_dir}/model")
    rest = posts.join(labelled.select("post_id"), "post_id", "left_anti")
    return learned_labels.apply_labels(rest, spark.read.parquet(f"{out_dir}/model"))


def author_post_viewpoints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where each note author and each noted post stands, learnt from who calls which post misleading."""
    judged = viewpoints.judgements(read_table(spark, tables_dir, "notes"))
    return viewpoints.learn_viewpoints(judged, out_dir or work_dir(spark, "viewpoints"))


def score_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each direct prompt, with the range in which chance alone could have put them."""
    prompts = read_table(spark, tables_dir, "prompts").where(F.col("kind") == "direct").select("prompt_id")
    replies = read_table(spark, tables_dir, "replies").join(prompts, "prompt_id", "left_semi")
    found = intervals(scored_pairs(read_table(spark, tables_dir, "human_labels"), replies), ["prompt_id"])
    wanted = prompts.select("prompt_id", F.explode(F.array(F.lit("accuracy"), F.lit("weighted_f1"))).alias("metric"))
    return wanted.join(found, ["prompt_id", "metric"], "left").select("prompt_id", "metric", F.coalesce("value", F.lit(0.0)).alias("value"), "low", "high")


def note_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of notes on one post, each less than six hours after the one before."""
    return bursts.note_bursts(read_table(spark, tables_dir, "notes"))


def posts_to_judge_next(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 195724) -> DataFrame:
    """The next posts for human coders, favouring those on which annotations and models disagree."""
    annotations = read_table(spark, tables_dir, "annotations")
    given = judging.labels_given(annotations, read_table(spark, tables_dir, "replies"), [REASONED_PROMPT], [2, 3])
    return judging.posts_to_judge(annotations, read_table(spark, tables_dir, "human_labels"), given, n, seed)


def post_study_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All that is known about each post, written to ``out_dir`` for later analyses."""
    out_dir = out_dir or work_dir(spark, "post-study")
    tables = [read_table(spark, tables_dir, name) for name in ("annotations", "human_labels", "replies", "notes")]
    study_table(*tables, REASONED_PROMPT, [2, 3]).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
