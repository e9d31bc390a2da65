"""Labelling a table through a language-model client.

A *client factory* is a picklable, argument-free callable that returns a
function ``prompt -> reply``.  It is called once per partition on the
executor, so credentials are read from the executor's environment and never
travel in rows or closures.  Only ``complete_prompts`` leaves the JVM: it
runs as ``mapInArrow`` over Arrow record batches, which keeps 64-bit ids
exact, and issues the calls of a batch concurrently.

Spark may re-run a task after a failure, so a call can be repeated
(at-least-once).  Pipelines therefore write replies to storage before any
further use, so evaluation never triggers the calls again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.functions import extract_tagged
from stancekit.operators.annotations import require_columns

ClientFactory = Callable[[], Callable[[str], str]]

# Prompts for callers who bring none of their own.
REASONED_TEMPLATE = """Decide which way the post below leans politically.

Inside <analysis></analysis>, set out the argument that it makes, the context that it belongs to and the direction that it pushes in.
Then give one word inside <output></output>: LEFT, CENTER, RIGHT or MIXED, or NONE if the post is not political.

Post:
{tweet}"""
DIRECT_TEMPLATE = """LEFT means progressive or socialist views, RIGHT conservative or nationalist ones, NEUTRAL neither of them.
Judge the disposition of whoever wrote the post below, tone and coded language included, and answer with one of these words only: LEFT, RIGHT, NEUTRAL.

Post:
{tweet}"""


def render_prompt(template: Column | str, text: Column | str, placeholder: str = "{tweet}") -> Column:
    """The template with every literal ``placeholder`` replaced by the text.

    Nothing else is interpreted: ``$1``, ``%s``, backslashes and braces in the
    template or the text stay as they are.  A null text gives a null prompt.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    return F.when(text_col.isNotNull(), F.replace(F.lit(template) if isinstance(template, str) else template, F.lit(placeholder), text_col))


def render_prompts(
    df: DataFrame,
    prompts: DataFrame,
    text_col: str = "tweet",
    keep: Sequence[str] = ("post_id",),
    placeholder: str = "{tweet}",
) -> DataFrame:
    """One row per (input row, prompt) with the rendered ``prompt``.

    Every row meets every prompt, which is the result's own size, so the two
    tables are cross-joined; Spark broadcasts the prompts where they are small.
    """
    require_columns(df, [*keep, text_col])
    rows = df.select(*keep, F.col(text_col).alias("_text"))
    templates = prompts.select("prompt_id", F.col("template").alias("_template"))
    return rows.crossJoin(templates).select(*keep, "prompt_id", render_prompt(F.col("_template"), "_text", placeholder).alias("prompt"))


def call_with_retries(call: Callable[[str], str], prompt: str, max_attempts: int = 3, backoff: float = 0.5) -> str:
    """Call the model, retrying a failure up to ``max_attempts`` times in total.

    The last error is raised: a failure is never turned into a reply.
    """
    for attempt in range(1, max_attempts + 1):
        try:
            return call(prompt)
        except Exception:
            if attempt == max_attempts:
                raise
            time.sleep(backoff * 2 ** (attempt - 1))
    raise RuntimeError("unreachable")


def complete_prompts(
    df: DataFrame,
    client_factory: ClientFactory,
    prompt_col: str = "prompt",
    reply_col: str = "reply",
    max_attempts: int = 3,
    concurrency: int = 8,
    backoff: float = 0.5,
) -> DataFrame:
    """Add the model's reply for every row; input columns pass through unchanged.

    A null prompt makes no call and gives a null reply.  Row count in equals
    row count out.  Repartition the input first to set how many partitions
    (and so clients) run at once; project and filter before this step, since
    Spark cannot push either through a Python stage.
    """
    require_columns(df, [prompt_col])
    out_schema = T.StructType(df.schema.fields + [T.StructField(reply_col, T.StringType())])

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        call = client_factory()
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                prompts = batch.column(prompt_col).to_pylist()

                def one(p):
                    return None if p is None else call_with_retries(call, p, max_attempts, backoff)

                replies = list(pool.map(one, prompts))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(replies, type=pa.string())],
                    names=[*batch.schema.names, reply_col],
                )

    return df.mapInArrow(run, out_schema)


def extract_answers(df: DataFrame, col: str = "reply", out: str = "prediction", tag: str = "output") -> DataFrame:
    """Add the tagged answer of each reply, upper-cased, or ``""`` for no reply."""
    return df.withColumn(out, extract_tagged(col, tag))


def label_reasoned(
    df: DataFrame,
    template: str | None,
    client_factory: ClientFactory,
    text_col: str = "tweet",
    **call_options,
) -> DataFrame:
    """Add ``llm_output`` (the raw reply, ``""`` when missing) and ``prediction``; no template means the built-in one."""
    require_columns(df, [text_col])
    prompted = df.withColumn("_prompt", render_prompt(template or REASONED_TEMPLATE, text_col))
    replied = complete_prompts(prompted, client_factory, "_prompt", "_reply", **call_options)
    return (
        replied.withColumn("llm_output", F.coalesce(F.col("_reply"), F.lit("")))
        .withColumn("prediction", extract_tagged("llm_output"))
        .drop("_prompt", "_reply")
    )


def label_direct(
    df: DataFrame,
    template: str | None,
    client_factory: ClientFactory,
    text_col: str = "tweet",
    out: str = "llm_label",
    **call_options,
) -> DataFrame:
    """Add the raw one-word reply as ``llm_label``, with no clean-up.

    No template means the built-in one.  Fails with ``ValueError`` before any call when ``text_col`` is missing.  A
    null text makes no call and gives a null label.
    """
    require_columns(df, [text_col])
    prompted = df.withColumn("_prompt", render_prompt(template or DIRECT_TEMPLATE, text_col))
    return complete_prompts(prompted, client_factory, "_prompt", out, **call_options).drop("_prompt")
