"""Labelling posts that arrive as a stream, resumable without repeated calls."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.operators.labelling import DIRECT_TEMPLATE, ClientFactory, call_with_retries, render_prompt
from stancekit.schemas import ANNOTATIONS
from stancekit.sources.snapshots import path_exists

_ANSWERS = "file string, row long, answer string"


def _ask_and_save(client_factory: ClientFactory, folder: str, concurrency: int, max_attempts: int, backoff: float):
    """Task that sends prompts, ``concurrency`` at a time, and saves each lot of answers before it sends the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = client_factory()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        with ThreadPoolExecutor(concurrency) as pool:
            for batch in batches:
                for start in range(0, len(batch), concurrency):
                    part = batch.slice(start, concurrency)
                    sent = [pool.submit(call_with_retries, call, p, max_attempts, backoff) for p in part.column("prompt").to_pylist()]
                    errors = [x.exception() for x in sent]  # waits for every call
                    good = [i for i, e in enumerate(errors) if e is None]
                    if good:
                        rows = pa.Table.from_batches([part]).select(["file", "row"]).take(good)
                        rows = rows.append_column("answer", pa.array([sent[i].result() for i in good], pa.string()))
                        # Readers skip names that begin with an underscore, so they never see half a file.
                        name = f"{uuid.uuid4().hex}.parquet"
                        pq.write_table(rows, f"{path}/_{name}", filesystem=store)
                        store.move(f"{path}/_{name}", f"{path}/{name}")
                    for error in errors:
                        if error is not None:
                            raise error
                yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["answered"])

    return run


def stream_label_direct(
    spark: SparkSession,
    source: str,
    template: str | None,
    client_factory: ClientFactory,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    concurrency: int = 8,
    max_attempts: int = 3,
    backoff: float = 0.5,
) -> DataFrame:
    """Label posts arriving as Parquet files with a direct prompt; no template means the built-in one.

    Answers are saved as they arrive, by source file and row, under
    ``<output>/_answers``, which must be storage that Arrow can write to (a
    shared folder, HDFS, S3 or GCS).  A batch that was stopped midway sends only
    the rows without a saved answer when it is run again; only the up to
    ``concurrency`` calls that a task had under way when its machine died are
    repeated.  Finished batches are written to ``<output>/batch=<id>``, so every
    input row appears in the output exactly once.  A post without text makes no
    call and gets a null label.
    """
    output = output.rstrip("/")

    def label_batch(batch: DataFrame, batch_id: int) -> None:
        target, saved = f"{output}/batch={batch_id}", f"{output}/_answers/batch={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return

        def answers() -> DataFrame:
            if not path_exists(spark, saved):
                return spark.createDataFrame([], _ANSWERS)
            return spark.read.schema(_ANSWERS).parquet(saved).groupBy("file", "row").agg(F.min("answer").alias("answer"))

        prompts = batch.select("file", "row", render_prompt(template or DIRECT_TEMPLATE, "tweet").alias("prompt")).where("prompt IS NOT NULL")
        waiting = prompts.join(answers(), ["file", "row"], "left_anti").select("file", "row", "prompt")
        task = _ask_and_save(client_factory, saved, concurrency, max_attempts, backoff)
        waiting.mapInArrow(task, "answered long").agg(F.sum("answered")).collect()
        labelled = batch.join(answers().withColumnRenamed("answer", "llm_label"), ["file", "row"], "left")
        labelled.select("post_id", "topic", "tweet", "llm_label").write.mode("overwrite").parquet(target)

    reader = spark.readStream.schema(ANNOTATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    query = (
        reader.parquet(source)
        .select("post_id", "topic", "tweet", *place)
        .writeStream.foreachBatch(label_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, output):
        return spark.createDataFrame([], "post_id bigint, topic string, tweet string, llm_label string")
    return spark.read.parquet(output).select("post_id", "topic", "tweet", "llm_label")
