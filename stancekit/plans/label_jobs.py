"""Jobs that label posts through a model client.

Every job writes the model's replies to storage before anything reads them
again, so evaluation never repeats a (paid, non-deterministic) call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.operators import labelling as lb
from stancekit.operators.annotations import require_columns
from stancekit.plans.prepare import prepare_annotations
from stancekit.session import work_dir
from stancekit.sources.csv import read_csv, write_csv
from stancekit.sources.tables import read_table

REASONED_PROMPT = 1
DIRECT_PROMPT = 2


def prompt_template(spark: SparkSession, tables_dir: str, prompt_id: int) -> str:
    """The template text of one prompt."""
    rows = read_table(spark, tables_dir, "prompts").where(F.col("prompt_id") == prompt_id).select("template").collect()
    if len(rows) != 1:
        raise ValueError(f"prompt {prompt_id}: expected one template, found {len(rows)}")
    return rows[0]["template"]


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post text put into every prompt template."""
    return lb.render_prompts(read_table(spark, tables_dir, "annotations"), read_table(spark, tables_dir, "prompts"))


def complete_prompts(spark: SparkSession, tables_dir: str, client_factory: lb.ClientFactory, prompt_id: int = DIRECT_PROMPT, out_dir: str | None = None) -> DataFrame:
    """Rendered prompts of one template with the client's replies, written and read back."""
    out_dir = out_dir or work_dir(spark, "completions")
    prompts = read_table(spark, tables_dir, "prompts").where(F.col("prompt_id") == prompt_id)
    rendered = lb.render_prompts(read_table(spark, tables_dir, "annotations"), prompts)
    lb.complete_prompts(rendered, client_factory).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def label_posts_reasoned(spark: SparkSession, tables_dir: str, client_factory: lb.ClientFactory, out_dir: str | None = None) -> DataFrame:
    """Every post labelled with the reasoned prompt; predictions written, then read back."""
    out_dir = out_dir or work_dir(spark, "reasoned-labels")
    posts = read_table(spark, tables_dir, "annotations").select("post_id", "topic", "tweet")
    template = prompt_template(spark, tables_dir, REASONED_PROMPT)
    lb.label_reasoned(posts, template, client_factory).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def label_posts_direct(spark: SparkSession, tables_dir: str, client_factory: lb.ClientFactory, out_dir: str | None = None, posts: DataFrame | None = None) -> DataFrame:
    """Every post labelled with the direct prompt, written as headered CSV and read back."""
    out_dir = out_dir or work_dir(spark, "direct-labels")
    if posts is None:
        posts = read_table(spark, tables_dir, "annotations")
        require_columns(posts, ["post_id", "topic", "tweet"])
        posts = posts.select("post_id", "topic", "tweet")
    require_columns(posts, ["tweet"])
    template = prompt_template(spark, tables_dir, DIRECT_PROMPT)
    labelled = lb.label_direct(posts, template, client_factory)
    write_csv(labelled, out_dir)
    return read_csv(spark, out_dir, schema=labelled.schema)


def tabulate_labelled(
    spark: SparkSession,
    df: DataFrame,
    template: str,
    client_factory: lb.ClientFactory,
    store: str,
    truth: str = "partisan_lean",
) -> DataFrame:
    """Label ``df`` with a reasoned prompt, store the predictions, then count (truth, prediction) pairs.

    The counts are read from the stored predictions, so each row is sent to
    the model once.
    """
    lb.label_reasoned(df, template, client_factory).write.mode("overwrite").parquet(store)
    stored = spark.read.parquet(store)
    return stored.groupBy(
        F.concat(F.lit("actually_"), F.col(truth)).alias("actual_label"),
        F.concat(F.lit("predicted_"), F.col("prediction")).alias("predicted_label"),
    ).agg(F.count(F.lit(1)).alias("n"))


def label_and_tabulate(spark: SparkSession, tables_dir: str, client_factory: lb.ClientFactory, out_dir: str | None = None) -> DataFrame:
    """Label prepared posts with the reasoned prompt, store them, then count lean/prediction pairs."""
    out_dir = out_dir or work_dir(spark, "label-and-tabulate")
    prepared = prepare_annotations(read_table(spark, tables_dir, "annotations"))
    template = prompt_template(spark, tables_dir, REASONED_PROMPT)
    return tabulate_labelled(spark, prepared, template, client_factory, out_dir)


def label_posts_default_prompts(spark: SparkSession, tables_dir: str, reasoned_client: lb.ClientFactory, direct_client: lb.ClientFactory, out_dir: str | None = None) -> DataFrame:
    """Every post labelled with both built-in prompts: one row for each, with the prompt, the reply and the label."""
    out_dir = out_dir or work_dir(spark, "default-prompts")
    posts = read_table(spark, tables_dir, "annotations").select("post_id", "tweet")
    for kind, template, client in (("reasoned", lb.REASONED_TEMPLATE, reasoned_client), ("direct", lb.DIRECT_TEMPLATE, direct_client)):
        prompted = posts.select("post_id", F.lit(kind).alias("kind"), "tweet", lb.render_prompt(template, "tweet").alias("prompt"))
        replied = lb.complete_prompts(prompted, client)
        if kind == "reasoned":
            replied = lb.extract_answers(replied.fillna("", ["reply"]), out="label")
        else:
            replied = replied.withColumn("label", F.col("reply"))
        replied.write.mode("append").parquet(out_dir)
    return spark.read.parquet(out_dir)
