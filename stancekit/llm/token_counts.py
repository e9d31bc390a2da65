"""Token counts of whole texts, with a cache keyed by content and tokenizer.

Each text is known by the SHA-256 digest of its normalised content and each
tokenizer by that of its file.  Counts already in the cache are joined to the
documents; of the texts that are missing, each distinct one is encoded once
and its count appended to the cache, a Parquet folder partitioned by tokenizer.

A null text counts as empty.  Repeated rows each get their count.  An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.llm.encoding import encoder, text_slices
from stancekit.session import checkpoint_root

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
#: Up to so many missing texts are looked up by a broadcast (under 2 MB); more are joined by a shuffle.
BROADCAST_ROWS = 20_000


def same_text(text: Column) -> Column:
    """The normalisation for tokenizers that read every character: null becomes empty, nothing else changes."""
    return F.coalesce(text, F.lit(""))


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer's file, which changes with its version."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The counts stored for one tokenizer, one row for each content; none if the folder is not there yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, ends = encoder(path).encode(part.column("text"))
                counts = pa.array(np.diff(ends, prepend=0), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("content"), counts], ["content", "n_tokens"])

    return rows


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    cache: str,
    limit: int,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = same_text,
) -> DataFrame:
    """One row for each of ``docs``: its ``key``, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``).

    ``tokenizer`` is the path of a .json or .model file.  ``normalise`` may only change what the tokenizer ignores.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    checkpoint_root(spark)
    content = F.unhex(F.sha2(normalise(F.col(text)), 256))
    # One row stands for all copies of a text, so that only digests and keys are compared with the cache.
    known = read_cache(spark, cache, version)
    missing = (
        docs.select(F.col(key).alias("key"), content.alias("content"))
        .groupBy("content")
        .agg(F.min("key").alias("key"))
        .join(known, "content", "left_anti")
        .checkpoint()
    )
    n_missing = missing.count()
    if n_missing:
        chosen = F.broadcast(missing) if n_missing <= BROADCAST_ROWS else missing
        texts = docs.select(F.col(key).alias("own"), content.alias("digest"), normalise(F.col(text)).alias("text"))
        (
            texts.join(chosen, F.col("own").eqNullSafe(F.col("key")) & (F.col("digest") == F.col("content")))
            .select("content", "text")
            .mapInArrow(_count(tokenizer), "content binary, n_tokens long")
            .withColumn("tokenizer", F.lit(version))
            .write.mode("append")
            .partitionBy("tokenizer")
            .parquet(cache)
        )
    return (
        docs.select(F.col(key), content.alias("content"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
        .join(read_cache(spark, cache, version), "content", "left")
        .select(key, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
