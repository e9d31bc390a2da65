"""Token ids of a corpus in files that give quick access to short documents.

``write_tokens`` encodes every whole text, ends it with ``end_id`` and compresses
its ids on their own, with one zstandard dictionary that all documents share, so
that a reader can decompress one short document without its neighbours.  The
files are two Parquet tables, which Spark commits as a whole even if tasks are
lost and repeated:

- ``dictionary``: the trained dictionary and its SHA-256, the only row.
- ``blocks``: runs of documents in ascending key order.  ``payload`` holds their
  compressed ids one after another, ``offsets`` where each begins (and where the
  last ends), ``keys`` and ``lengths`` their keys and numbers of ids, and
  ``dictionary`` the digest of the dictionary they need.  ``part`` and ``before``
  place a block: the ids before it are those of earlier parts and ``before``.

A null text counts as empty and consists of ``end_id`` alone.  Null keys come
first; rows with equal keys are ordered by text and stay separate documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm.encoding import encoder, text_slices

#: Ids in a block, unless one document has more.
BLOCK_IDS = 1 << 20
#: Documents whose ids train the dictionary, and the most bytes that each gives.
SAMPLE_DOCS, SAMPLE_BYTES = 1000, 16_000
DICTIONARY_BYTES = 64_000
LEVEL = 3


def _stored_type(vocabulary: int) -> str:
    """Ids are stored in two bytes each where the vocabulary allows it."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialised ids; of too few samples, their plain content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        content = b"".join(samples)[:DICTIONARY_BYTES]
        return content if len(content) >= 8 else bytes(8)


def _sampled_ids(docs: DataFrame, tokenizer: str, key: str, text: str) -> list[bytes]:
    """Serialised ids of the documents whose keys have the lowest hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coder = encoder(tokenizer)
            ids, ends = coder.encode(batch.column("text"))
            own = np.split(ids.astype(_stored_type(coder.vocabulary)), ends[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()[:SAMPLE_BYTES] for x in own], pa.binary())], ["ids"])

    turn = F.xxhash64(F.col(key), F.lit(7))
    drawn = docs.where(F.octet_length(text) > 0).select(F.col(text).alias("text")).orderBy(turn, text).limit(SAMPLE_DOCS)
    return [bytes(row.ids) for row in drawn.mapInArrow(rows, "ids binary").collect()]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all ``docs`` to folder ``path``, which must not exist yet."""
    spark = docs.sparkSession
    content = train_dictionary(_sampled_ids(docs, tokenizer, key, text))
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "dictionary string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(tokenizer), TaskContext.get().partitionId()
        kind = _stored_type(coder.vocabulary)
        shared = zstandard.ZstdCompressionDict(content)
        shared.precompute_compress(level=LEVEL)
        frames = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        before, held = 0, 0
        keys, packed, lengths = [], [], []

        def block() -> pa.RecordBatch:
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in packed]))).tolist()
            row = {"part": part, "before": before, "keys": keys, "lengths": lengths, "offsets": offsets, "width": int(kind[-1]), "dictionary": digest, "payload": b"".join(packed)}
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        for batch in batches:
            arrow_schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("width", pa.int32()), ("dictionary", pa.string()), ("payload", pa.binary())])
            for piece in text_slices(batch, "text"):
                ids, ends = coder.encode(piece.column(1))
                ids, start = ids.astype(kind), 0
                for own_key, end in zip(piece.column(0).to_pylist(), ends.tolist()):
                    keys.append(own_key)
                    packed.append(frames.compress(ids[start:end].tobytes() + end_id.to_bytes(int(kind[-1]), "little")))
                    lengths.append(end - start + 1)
                    held += end - start + 1
                    start = end
                    if held >= BLOCK_IDS:
                        yield block()
                        before, held = before + held, 0
                        keys, packed, lengths = [], [], []
        if keys:
            yield block()

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"part int, before long, keys array<{chosen.dtypes[0][1]}>, lengths array<long>, offsets array<long>, width int, dictionary string, payload binary"
    chosen.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(rows, schema).write.parquet(f"{path}/blocks")


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    found = {row.dictionary: bytes(row.content) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    for digest, content in found.items():
        if hashlib.sha256(content).hexdigest() != digest:
            raise ValueError(f"the dictionary in {path} does not have the digest that it is stored with")
    return found


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id", wanted: Column | None = None) -> DataFrame:
    """One row for each document in ``path``: its ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.  ``wanted``, a condition on the array
    ``keys``, limits which blocks are decompressed.
    """
    dictionaries = _dictionaries(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each part that was written, so the running total is over few rows.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(F.broadcast(parts.select("part", before.alias("earlier"))), "part")
    placed = placed.withColumn("first", F.col("earlier") + F.col("before"))
    if wanted is not None:
        placed = placed.where(wanted)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {d: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(c)) for d, c in dictionaries.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                keys, lengths, offsets, first, width, digest, payload = (column[i] for column in batch.columns)
                lengths, payload = lengths.values.to_numpy(), memoryview(payload.as_buffer())
                cut = offsets.values.to_numpy()
                frames = (readers[digest.as_py()].decompress(payload[a:b]) for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()))
                ids = [np.frombuffer(x, f"<u{width.as_py()}").astype("<u4").tobytes() for x in frames]
                starts = first.as_py() + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(starts), pa.array(ids, pa.binary())], [key, "start", "ids"])

    schema = T.StructType([T.StructField(key, blocks.schema["keys"].dataType.elementType), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])
    return placed.select("keys", "lengths", "offsets", "first", "width", "dictionary", "payload").mapInArrow(rows, schema)
